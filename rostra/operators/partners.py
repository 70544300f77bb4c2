"""Who shares partners, and whose partners hang on one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostra.functions.text import strip_sql
from rostra.operators.skew import join_spread


def division_overlap(links: DataFrame) -> DataFrame:
    """Pairs of divisions with common organizations.

    ``links`` has a row per linked ``division`` and ``org``. Returns ``division_a``
    (the first in code point order), ``division_b``, the organizations linked to
    both (``n_shared``) and to at least one (``n_either``), and their ratio
    ``overlap``. Divisions meet through their common organizations only, and an
    organization of very many divisions is spread over several tasks.
    """
    links = links.select("division", "org").distinct()
    first, second = (links.withColumnRenamed("division", f"division_{side}") for side in "ab")
    shared = (
        join_spread(first, second, ["org"])
        .where(F.col("division_a") < F.col("division_b"))
        .groupBy("division_a", "division_b")
        .agg(F.count("*").alias("n_shared"))
    )
    for side in "ab":
        sizes = links.groupBy(F.col("division").alias(f"division_{side}")).agg(F.count("*").alias(f"n_{side}"))
        shared = shared.join(sizes, f"division_{side}")
    either = F.col("n_a") + F.col("n_b") - F.col("n_shared")
    return shared.select(
        "division_a", "division_b", "n_shared", either.alias("n_either"), (F.col("n_shared") / either).alias("overlap")
    )


def single_contacts(records: DataFrame) -> DataFrame:
    """Organizations and science fields whose records all name one contact.

    A person is the contact up to its first ``@``, trimmed; records without one
    are ignored. Returns ``kind`` (``organization`` or ``field``), ``name``,
    ``contact`` and the number of record lines.
    """
    person = F.expr(strip_sql("substring_index(contact, '@', 1)"))
    items = [
        F.transform(F.array_distinct(column), lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("name")))
        for kind, column in (("organization", "orgs"), ("field", "fields"))
    ]
    lines = (
        records.withColumn("person", person)
        .where(F.col("person") != "")
        .select("line_no", "person", F.explode(F.concat(*items)).alias("item"))
        .groupBy("item", "line_no")  # copies of a line count once
        .agg(F.first("person").alias("person"))
    )
    return (
        lines.groupBy("item")
        .agg(F.min("person").alias("contact"), F.max("person").alias("other"), F.count("*").alias("n_records"))
        .where(F.col("contact") == F.col("other"))
        .select("item.kind", "item.name", "contact", "n_records")
    )
