"""Prepare the documents for language-model training, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. Its
result is written as Parquet under the shared checkpoint folder and read again
as the documents of the next stage, so each works on what its predecessor kept
and a lost executor never repeats a finished stage. All stages but the last
return the columns of the documents; ``n_chars`` follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostra.llm import bpe, decontamination, language_id, line_dedup, simhash
from rostra.llm.queries import tokenizer_path
from rostra.sources.storage import materialize, work_dir
from rostra.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    model = language_id.learn(docs)
    return docs.where(language_id.predict(F.col("text"), model)["accepted"])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep each line, or one of several similar ones, once in the corpus."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, shingle=3, max_distance=2)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"), window=10)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    path = tokenizer_path()
    encoded = docs.select("doc_id", "lang", "source", "text", bpe.encode("text", path).alias("ids"))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "ids",
        F.size("ids").alias("n_tokens"),
        (bpe.decode("ids", path) == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES = [
    ("language ID", identify_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = read_table(spark, tables_dir, "documents"), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(spark, stage(spark, docs, tables_dir), f"{folder}/stage-{i}")
    return docs
