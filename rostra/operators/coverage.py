"""Taxonomy coverage: mention counts per catalog entry and what is built on them.

Mentions are counted before anything is joined: the record side is exploded,
filtered to catalog fields through a broadcast of the (small, checked)
catalog field set and aggregated with map-side partial counts, so a field
mentioned by a third of all records costs no more than any other. Every
table from :func:`coverage` on is catalog-sized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Share of the mean covered count that a coverage gap is drawn with.
GAP_WEIGHT_FACTOR = 0.18
# Category shading: base intensity plus the scaled share of the largest total.
CATEGORY_INTENSITY_BASE = 0.55
CATEGORY_INTENSITY_SPAN = 0.45


def field_counts(records: DataFrame) -> DataFrame:
    """Mentions of every distinct field item; repeats in one record count."""
    return (
        records.select(F.explode("fields").alias("field"))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _catalog_mentions(records: DataFrame, catalog: DataFrame, keys: list[str]) -> DataFrame:
    fields = catalog.select("field").distinct()
    items = records.select(*keys, F.explode("fields").alias("field"))
    return (
        items.join(fields, "field", "left_semi")
        .groupBy(*keys, "field")
        .agg(F.count(F.lit(1)).alias("n_mentions"))
    )


def coverage(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every catalog line with its mention count; 0 marks a coverage gap.

    Duplicate catalog lines each get the full count; items outside the
    catalog are not counted.
    """
    counts = _catalog_mentions(records, catalog, [])
    out = catalog.join(counts, "field", "left").select(
        "line_no",
        "category",
        "field",
        F.coalesce("n_mentions", F.lit(0)).cast("bigint").alias("n_mentions"),
    )
    return out.withColumn("is_gap", F.col("n_mentions") == 0)


def coverage_by_export(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """:func:`coverage` of every export present in ``records`` at once.

    The short list of exports is shipped as one array value and exploded over
    the catalog lines; a single aggregation then counts mentions for all exports.
    """
    ids = records.select("export_id").distinct().agg(F.collect_list("export_id")).scalar()
    grid = catalog.select(F.explode(ids).alias("export_id"), "line_no", "category", "field")
    counts = _catalog_mentions(records, catalog, ["export_id"])
    out = grid.join(counts, ["export_id", "field"], "left").select(
        "export_id",
        "line_no",
        "category",
        "field",
        F.coalesce("n_mentions", F.lit(0)).cast("bigint").alias("n_mentions"),
    )
    return out.withColumn("is_gap", F.col("n_mentions") == 0)


def _category_order(cov: DataFrame) -> DataFrame:
    firsts = cov.groupBy("category").agg(F.min("line_no").alias("_first"))
    return firsts.select(
        "category",
        (F.row_number().over(Window.orderBy("_first")) - 1).cast("int").alias("cat_ord"),
    )


def coverage_tree(cov: DataFrame) -> DataFrame:
    """One row per category, in sheet order, nesting its entries' counts."""
    nested = cov.groupBy("category").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "field", "n_mentions"))).alias("_lines")
    )
    subfields = F.transform(
        "_lines", lambda s: F.struct(s["field"].alias("name"), s["n_mentions"].alias("count"))
    )
    return nested.join(_category_order(cov), "category").select(
        "category", "cat_ord", subfields.alias("subfields")
    )


def category_totals(cov: DataFrame) -> DataFrame:
    """Per category: total mentions, entries and gaps."""
    return cov.groupBy("category").agg(
        F.sum("n_mentions").cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(F.col("n_mentions") == 0).alias("n_gaps"),
    )


def coverage_summary(cov: DataFrame) -> DataFrame:
    """Headline figures in one row."""
    zero = F.lit(0).cast("bigint")
    s = cov.agg(
        F.coalesce(F.sum("n_mentions"), zero).cast("bigint").alias("n_mentions"),
        F.count_distinct("category").alias("n_categories"),
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(F.col("n_mentions") > 0).alias("n_covered"),
        F.max("n_mentions").alias("max_count"),
    )
    return s.select(
        "n_mentions",
        "n_categories",
        "n_entries",
        "n_covered",
        (F.col("n_entries") - F.col("n_covered")).alias("n_gaps"),
        "max_count",
    )


def gap_weights(cov: DataFrame) -> DataFrame:
    """Display weights that keep gaps visible beside covered entries.

    A covered entry weighs its count; a gap weighs
    ``max(1, GAP_WEIGHT_FACTOR × m)`` where ``m`` is the mean covered count,
    over the whole catalog (``weight``) or the entry's category
    (``weight_in_category``), and 0 when nothing is covered.
    """
    covered = F.when(F.col("n_mentions") > 0, F.col("n_mentions"))
    by_cat = Window.partitionBy("category")
    m_all = F.coalesce(F.avg(covered).over(Window.partitionBy()), F.lit(0.0))
    m_cat = F.coalesce(F.avg(covered).over(by_cat), F.lit(0.0))

    def weight(m):
        return F.when(F.col("n_mentions") > 0, F.col("n_mentions").cast("double")).otherwise(
            F.greatest(F.lit(1.0), F.lit(GAP_WEIGHT_FACTOR) * m)
        )

    out = cov.select(
        "line_no", "category", "field", "n_mentions",
        weight(m_all).alias("weight"), weight(m_cat).alias("weight_in_category"),
    )
    # Counts plus equal gap weights: the same sum whatever the order of the rows.
    gaps = F.count_if(F.col("n_mentions") == 0).over(by_cat)
    gap_weight = F.coalesce(F.max(F.when(F.col("n_mentions") == 0, F.col("weight"))).over(by_cat), F.lit(0.0))
    return out.withColumn("category_weight", F.sum("n_mentions").over(by_cat) + gaps * gap_weight)


def coverage_intensity(cov: DataFrame) -> DataFrame:
    """Field and category shading ratios, both in [0, 1]."""
    total = F.sum("n_mentions").over(Window.partitionBy("category"))
    with_total = cov.withColumn("_t", total)
    every = Window.partitionBy()
    max_n = F.greatest(F.lit(1), F.max("n_mentions").over(every))
    max_t = F.greatest(F.lit(1), F.max("_t").over(every))
    return with_total.select(
        "line_no",
        "category",
        F.when(F.col("n_mentions") > 0, F.col("n_mentions") / max_n).alias("field_intensity"),
        (F.lit(CATEGORY_INTENSITY_BASE) + F.lit(CATEGORY_INTENSITY_SPAN) * F.col("_t") / max_t).alias(
            "category_intensity"
        ),
    )


def coverage_rank(cov: DataFrame) -> DataFrame:
    """Categories and entries ordered by descending weight, ties in sheet order."""
    w = gap_weights(cov)
    cats = (
        w.groupBy("category").agg(F.first("category_weight").alias("cw"))
        .join(_category_order(cov), "category")
        .select(
            "category",
            F.row_number().over(Window.orderBy(F.desc("cw"), "cat_ord")).cast("int").alias("category_rank"),
        )
    )
    field_rank = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("weight"), "line_no"))
    return w.join(cats, "category").select(
        "line_no", "category", "category_rank", field_rank.cast("int").alias("field_rank")
    )


def count_labels(cov: DataFrame) -> DataFrame:
    """Label text per category (mentions and gaps) and for the whole coverage."""

    def plural(n, word):
        return F.concat(n.cast("string"), F.lit(" " + word), F.when(n != 1, F.lit("s")).otherwise(F.lit("")))

    t = category_totals(cov)
    gaps = F.when(F.col("n_gaps") > 0, F.concat(F.lit(" · "), plural(F.col("n_gaps"), "gap"))).otherwise(F.lit(""))
    per_cat = t.select("category", F.concat(plural(F.col("total"), "partnership"), gaps).alias("label"))
    whole = coverage_summary(cov).select(
        F.lit(None).cast("string").alias("category"),
        F.concat(F.col("n_covered").cast("string"), F.lit("/"), F.col("n_entries").cast("string")).alias("label"),
    )
    return per_cat.unionByName(whole)
