"""The science taxonomy: lookup, ordered catalog and record enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostra.functions.text import strip_ws
from rostra.sources.storage import materialize

UNCATEGORIZED = "Uncategorized"


def _clean(tax_rows: DataFrame) -> DataFrame:
    return tax_rows.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        strip_ws("category").alias("category"),
        strip_ws("field").alias("field"),
    )


def lookup(tax_rows: DataFrame) -> DataFrame:
    """Field → category; when a field is listed twice the later line wins."""
    t = _clean(tax_rows).where(F.col("category").isNotNull() & F.col("field").isNotNull())
    return t.groupBy("field").agg(F.max_by("category", "line_no").alias("category"))


def catalog(tax_rows: DataFrame) -> DataFrame:
    """Ordered ``(line_no, category, field)`` entries, duplicates kept."""
    t = _clean(tax_rows)
    ok = (
        F.col("category").isNotNull()
        & F.col("field").isNotNull()
        & (F.col("category") != "")
        & (F.col("field") != "")
    )
    return t.where(ok)


def enrich(records: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add ``categories`` and ``n_uncategorized`` to every record row.

    ``categories`` lists the distinct categories of the record's fields in
    order of first appearance, ``Uncategorized`` standing for any field the
    lookup does not know (exact, case-sensitive match); it is null for a
    record without fields.
    """
    # Lines are exact copies when export_id and line_no agree, so the
    # categories are worked out once per distinct line and joined back.
    keyed = records.select("export_id", "line_no", "fields").dropDuplicates(["export_id", "line_no"])
    items = keyed.select("export_id", "line_no", F.posexplode("fields").alias("pos", "field"))
    hit = items.join(lookup_df, "field", "left")
    per_line = hit.groupBy("export_id", "line_no").agg(
        F.array_sort(F.collect_list(F.struct("pos", F.coalesce("category", F.lit(UNCATEGORIZED)).alias("c")))).alias("_cats"),
        F.count_if(F.col("category").isNull()).alias("_unknown"),
    )
    out = records.join(per_line, ["export_id", "line_no"], "left")
    return out.withColumn(
        "categories", F.when(F.size("fields") > 0, F.array_distinct(F.transform("_cats", lambda s: s["c"])))
    ).withColumn("n_uncategorized", F.coalesce("_unknown", F.lit(0)).cast("bigint")).drop("_cats", "_unknown")


def uncategorized(records: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Records with at least one field the lookup does not know.

    ``unknown_fields`` keeps those items in order, with repeats.
    """
    # Copies of a line agree in export_id and line_no: work per distinct line.
    keyed = records.select("export_id", "line_no", "fields").dropDuplicates(["export_id", "line_no"])
    items = keyed.select("export_id", "line_no", F.posexplode("fields").alias("pos", "field"))
    missing = items.join(lookup_df.select("field"), "field", "left_anti")
    per_line = missing.groupBy("export_id", "line_no").agg(
        F.array_sort(F.collect_list(F.struct("pos", "field"))).alias("_u")
    )
    return records.join(per_line, ["export_id", "line_no"]).select(
        "export_id", "line_no", "id", F.transform("_u", lambda s: s["field"]).alias("unknown_fields")
    )


def additions(records: DataFrame, lookup_df: DataFrame, folder: str) -> DataFrame:
    """Categories that fields unknown to the lookup are listed with.

    A listing is a distinct pair of an ID and its set of fields. Per unknown
    ``field`` and ``category``: listings with the field (``n_listings``), those
    that also hold a known field of the category (``n_together``), their ``share``,
    and the category's share of all listings (``usual_share``). Listings are
    written below ``folder``, as several counts read them.
    """
    spark = records.sparkSession
    listings = (
        records.where(F.col("id").isNotNull() & (F.size("fields") > 0))
        .select("id", F.array_sort(F.array_distinct("fields")).alias("fields"))
        .distinct()
        .select("id", "fields", F.explode("fields").alias("field"))
        .join(lookup_df, "field", "left")
        .groupBy("id", "fields")
        .agg(
            F.collect_list(F.when(F.col("category").isNull(), F.col("field"))).alias("unknown"),
            F.collect_set("category").alias("categories"),
        )
        .select("unknown", "categories")
    )
    listings = materialize(spark, listings, f"{folder}/listings")
    unknown = listings.select("categories", F.explode("unknown").alias("field"))
    n_listings = unknown.groupBy("field").agg(F.count("*").alias("n_listings"))
    together = (
        unknown.select("field", F.explode("categories").alias("category"))
        .groupBy("field", "category")
        .agg(F.count("*").alias("n_together"))
    )
    usual = (
        listings.select(F.explode("categories").alias("category"))
        .groupBy("category")
        .agg((F.count("*") / F.lit(listings.count())).alias("usual_share"))
    )
    return (
        together.join(n_listings, "field")
        .join(usual, "category")
        .select("field", "category", "n_listings", "n_together", (F.col("n_together") / F.col("n_listings")).alias("share"), "usual_share")
    )
