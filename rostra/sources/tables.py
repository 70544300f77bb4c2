"""Readers for the raw record tables and for CSV exports.

All readers are lazy: they return DataFrames whose scans carry column pruning
and filter pushdown down to Parquet.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostra.sources.storage import if_exists

# Headers of the partnership export sheet, in file order, with the column
# name each one lands under in the raw record table.
EXPORT_HEADERS = [
    ("ID", "id"),
    ("Partnership Organization Name", "org_name"),
    ("Department, Center, Institute Name of the Partnership Organization", "org_department"),
    ("Organization Type", "org_type"),
    ("Description of Partnership Activity", "activity_description"),
    ("Partner's website and/or contact information", "partner_contact_info"),
    ("DWR Division/ Office/ Branch", "division"),
    ("Relevant DWR Program(s) and/ or Project(s)", "programs"),
    ("Main DWR Point of Contact", "contact"),
    ("Partnership Type", "partnership_type"),
    ("How actively is DWR engaged in this partnership?", "engagement_level"),
    ("Status of Partnership", "status"),
    ("Relevant Contract/ Agreement", "contract_ref"),
    ("Total Contract Amount", "contract_amount"),
    ("Total Contract Amount v2", "contract_amount_v2"),
    ("DWR Investments", "investments"),
    ("Science and Technology Fields", "science_fields"),
    ("Link to Main Product(s)", "product_link"),
    ("Link to Secondary Product", "secondary_product_link"),
    ("DWR Strategic Plan Alignment", "plan_alignment"),
    ("Has this partnership had any challenges or barriers?", "challenges"),
    (
        "Are there opportunities to expand or improve this partnership? If so, what would be needed?",
        "opportunities",
    ),
    ("Modified", "modified"),
    ("Modified By", "modified_by"),
]

# Headers of the taxonomy sheet and the column each lands under.
TAXONOMY_HEADERS = [
    ("1st Level (Science Category)", "category"),
    ("2nd level (Science Field)", "field"),
    ("Description", "description"),
]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def export_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "export_rows")


def taxonomy_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "taxonomy_rows")


def office_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "office_rows")


def uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "uploads")


def normalize_header(name: str) -> str:
    """Trim a header and collapse inner runs of white space to one space."""
    return " ".join(str(name).split())


def _count_lines(df: DataFrame, first_line: int) -> DataFrame:
    """Add ``line_no``, counted through the files of each folder in name order.

    The files are read once more to count their lines.
    """
    placed = df.withColumn("_file", F.input_file_name()).withColumn("_at", F.monotonically_increasing_id())
    before = Window.partitionBy(F.regexp_extract("_file", "^(.*)/", 1)).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = placed.groupBy("_file").agg(F.min("_at").alias("_start"), F.count("*").alias("_n"))  # one row per file
    files = files.select("_file", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_start")).alias("_shift"))
    counted = placed.join(F.broadcast(files), "_file").withColumn("line_no", F.col("_at") + F.col("_shift") + first_line)
    return counted.drop("_file", "_at", "_shift")


def read_csv_export(
    spark: SparkSession,
    path: str,
    export_id: int | None = None,
    multi_line: bool = True,
    first_line: int = 1,
) -> DataFrame:
    """Read a headed CSV export as all-text columns named like ``export_rows``.

    ``path`` is a file or a folder of files, one task each; folders named
    ``export_id=N`` inside it tell the export. Only ``.csv`` paths (any case) are
    accepted, and a missing one is an error. Headers are normalized first; known headers (matched ignoring
    case) are renamed to the raw table's column names and unknown ones are
    kept as they are. ``line_no`` increases through each file, and counts the data
    lines from ``first_line`` if its task reads no other file before. If a folder holds
    an export in several files, its lines are counted through them in name order. With
    ``multi_line=False`` large files are split, and then it is unique no more.
    """
    if not re.search(r"\.csv$", path, flags=re.IGNORECASE):
        raise ValueError(f"not a CSV file: {path}")
    df = if_exists(
        lambda: spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .csv(path)
    )
    if df is None:
        raise FileNotFoundError(path)
    rename = {normalize_header(h).lower(): name for h, name in EXPORT_HEADERS + TAXONOMY_HEADERS}
    names = [rename.get(normalize_header(c).lower(), normalize_header(c)) for c in df.columns]
    df = df.toDF(*names)
    folders = [file.rsplit("/", 1)[0] for file in df.inputFiles()]
    if multi_line and len(set(folders)) < len(folders):
        df = _count_lines(df, first_line)
    else:
        # The upper bits of the generated number tell the task, the lower 33 the line in it.
        df = df.withColumn("line_no", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + first_line)
    if export_id is not None:
        df = df.withColumn("export_id", F.lit(export_id))
    if "export_id" in df.columns:
        df = df.withColumn("export_id", F.col("export_id").cast("bigint"))
    return df


def read_csv_taxonomy(spark: SparkSession, path: str) -> DataFrame:
    """Read the taxonomy sheet exported as CSV into the ``taxonomy_rows`` shape.

    Lines are numbered as in the sheet: the header is line 1, so the first
    entry is line 2.
    """
    return read_csv_export(spark, path, first_line=2)
