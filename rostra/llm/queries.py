"""Corpus queries over the standard tables, each through its operator.

Every function takes the session and the folder that holds the Parquet
tables, and reads the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostra.llm import (
    bpe,
    credentials,
    decontamination,
    embedding_dedup,
    language_id,
    line_dedup,
    simhash,
    suffix_dedup,
    token_counts,
    vector_search,
    whitening,
)
from rostra.sources.storage import materialize, work_dir
from rostra.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token digests of every document, and of the text its tokens decode to."""
    path = tokenizer_path()
    encoded = read_table(spark, tables_dir, "documents").select("doc_id", bpe.encode("text", path).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", path), 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, max_distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_budgets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens that fit or remain at every context limit."""
    docs = read_table(spark, tables_dir, "documents")
    lengths = token_counts.length_histogram(docs, bpe.count_tokens("text", tokenizer_path()))
    # The limits read the histogram several times; the texts are encoded once.
    return token_counts.limits(materialize(spark, lengths, f"{work_dir(spark, 'token-counts')}/lengths"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark."""
    found = decontamination.contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), window=10
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def credential_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of secrets in every document, linked parts included."""
    found = credentials.find_credentials(read_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        index = credentials.KINDS.index(kind)
        return F.size(F.filter("reported", lambda s: s["kind"] == index)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in credentials.REPORTED],
        F.sha2(credentials.show(F.col("reported")), 256).alias("base_sha256"),
        credentials.show(F.concat("reported", "linked")).alias("spans"),
    )


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding at cosine 0.95."""
    return embedding_dedup.near_duplicates(read_table(spark, tables_dir, "embeddings"), least_cosine=0.95)


def whole_numbers(vector: str, scale: int) -> Column:
    """Every component times ``scale``, rounded down; null unless all are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def best_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners by inner product for every fiftieth embedding."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    vectors = embeddings.select(F.col("vec_id").alias("id"), whole_numbers("embedding", 256).alias("vector"))
    found = vector_search.largest_products(vectors, vectors.where(F.col("id") % 50 == 0), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    grid = F.transform(whole_numbers("embedding", 64), lambda x: x + 1_000_000)
    found = whitening.whiten(embeddings.select(F.col("vec_id").alias("id"), grid.alias("vector")), components=32)
    return found.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").cast("bigint"))


def held_out(id_col: str) -> Column:
    """A fixed quarter of the documents that no language model learns from."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.learn(docs.where(~held_out("doc_id")))
    return docs.select(
        "doc_id", held_out("doc_id").alias("held_out"), language_id.predict(F.col("text"), model).alias("p")
    ).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"), F.col("p.accepted").alias("accepted")
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every document with the line that is kept for it."""
    found = line_dedup.line_classes(read_table(spark, tables_dir, "documents"))
    own = F.col("doc").eqNullSafe(F.col("kept_doc")) & (F.col("line_no") == F.col("kept_line_no"))
    return found.select(
        F.col("doc").alias("doc_id"), "line_no", F.col("kept_doc").alias("kept_doc_id"), "kept_line_no", own.alias("kept")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes seen before."""
    found = suffix_dedup.remove_repeats(read_table(spark, tables_dir, "documents"), length=50)
    gone = F.aggregate("removed", F.lit(0), lambda n, r: n + r[1] - r[0])
    return found.select(
        "doc_id",
        "n_bytes",
        gone.cast("bigint").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
