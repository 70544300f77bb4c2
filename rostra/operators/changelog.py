"""Changelog entries: a title and labels summarizing one upload's diff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostra.functions.stamps import day_stamp, short_revision

BASE_LABEL = "data-update"


def entries(summary: DataFrame, uploads: DataFrame) -> DataFrame:
    """One entry per upload whose diff has a change or a warning.

    ``summary`` has one row per upload (``pair_id``) with ``n_new``,
    ``n_removed``, ``n_updated``, ``n_collisions``, ``is_empty`` and
    ``has_warnings``; ``uploads`` supplies ``landed_at`` and ``revision``.
    The title lists the non-zero counts (or ``no changes``) after the UTC
    landing day and ends in ``!`` on a collision; labels name each non-zero
    change kind and ``needs-review`` on a collision.
    """
    parts = F.array_compact(
        F.array(
            F.when(F.col("n_new") > 0, F.format_string("+%d new", F.col("n_new"))),
            F.when(F.col("n_removed") > 0, F.format_string("-%d removed", F.col("n_removed"))),
            F.when(F.col("n_updated") > 0, F.format_string("~%d updated", F.col("n_updated"))),
        )
    )
    body = F.when(F.size(parts) > 0, F.array_join(parts, ", ")).otherwise(F.lit("no changes"))
    labels = F.array_compact(
        F.array(
            F.lit(BASE_LABEL),
            F.when(F.col("n_new") > 0, F.lit("new-partnerships")),
            F.when(F.col("n_removed") > 0, F.lit("removed-partnerships")),
            F.when(F.col("n_updated") > 0, F.lit("updated-partnerships")),
            F.when(F.col("n_collisions") > 0, F.lit("needs-review")),
        )
    )
    return (
        summary.where(~F.col("is_empty") | F.col("has_warnings"))
        .join(uploads.select(F.col("upload_id").alias("pair_id"), "export_id", "landed_at", "revision"), "pair_id")
        .select(
            F.col("pair_id").alias("upload_id"),
            "export_id",
            F.concat(
                F.lit("Data update "),
                day_stamp("landed_at"),
                F.lit(" — "),
                body,
                F.when(F.col("n_collisions") > 0, F.lit("!")).otherwise(F.lit("")),
            ).alias("title"),
            labels.alias("labels"),
            "n_new",
            "n_removed",
            "n_updated",
            short_revision("revision").alias("short_revision"),
        )
    )
