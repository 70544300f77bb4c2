"""Exact token budgets for every context limit from one length histogram.

Documents are tokenized once and counted by encoded length. All questions
about context limits (how many documents fit, how many tokens remain after
truncation, which length is a given quantile) are sums over the histogram from
one side, so the table answers them exactly without reading a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lengths are summed in bands of this many, so no task holds the whole histogram.
BAND = 4096


def length_histogram(docs: DataFrame, n_tokens: Column) -> DataFrame:
    """Number of documents (``n_docs``) per encoded length (``n_tokens``)."""
    return docs.select(n_tokens.alias("n_tokens")).groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def limits(histogram: DataFrame) -> DataFrame:
    """Answers for every context limit at which they change.

    One row per distinct length, taken as the limit ``n_tokens``:

    - ``n_docs``: documents of just this length;
    - ``docs_fitting``: documents of at most this length;
    - ``quantile``: their share of all documents, so the q-quantile is the
      smallest length whose ``quantile`` is at least q;
    - ``tokens_fitting``: tokens of the fitting documents, kept whole;
    - ``tokens_truncated``: tokens left when longer documents are cut here.

    Between two rows the first three stay as in the lower row and
    ``tokens_truncated`` grows by the number of longer documents per token.
    """
    bands = (
        histogram.withColumn("band", F.floor(F.col("n_tokens") / BAND))
        .groupBy("band")
        .agg(F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens"))
    )
    # One row per band: as many as the longest document has thousands of tokens.
    lower = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select(
        "band",
        F.coalesce(F.sum("docs").over(lower), F.lit(0)).alias("docs_below"),
        F.coalesce(F.sum("tokens").over(lower), F.lit(0)).alias("tokens_below"),
        F.sum("docs").over(Window.partitionBy(F.lit(1))).alias("all_docs"),
    )
    upto = Window.partitionBy("band").orderBy("n_tokens")
    return (
        histogram.withColumn("band", F.floor(F.col("n_tokens") / BAND))
        .join(bands, "band")
        .withColumn("docs_fitting", F.col("docs_below") + F.sum("n_docs").over(upto))
        .withColumn(
            "tokens_fitting",
            F.col("tokens_below") + F.sum(F.col("n_docs") * F.col("n_tokens")).over(upto),
        )
        .select(
            "n_tokens",
            "n_docs",
            "docs_fitting",
            (F.col("docs_fitting") / F.col("all_docs")).alias("quantile"),
            "tokens_fitting",
            (
                F.col("tokens_fitting") + (F.col("all_docs") - F.col("docs_fitting")) * F.col("n_tokens")
            ).alias("tokens_truncated"),
        )
    )
