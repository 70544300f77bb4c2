"""Jobs that bring differently typed names together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostra.operators import names
from rostra.sources import storage, tables


def org_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Organization names that differ only by case, spacing or punctuation."""
    listed = [t.select("export_id", "org_name") for t in (tables.export_rows(spark, base_dir), tables.office_rows(spark, base_dir))]
    found = names.organization_names(listed[0].union(listed[1]))
    # The distinct names are read twice, the raw lines once.
    return names.variants(storage.materialize(spark, found, f"{storage.work_dir(spark, 'org_name_variants')}/names"))


def office_partner_match(spark: SparkSession, base_dir: str, least_similarity: float = names.LEAST_SIMILARITY) -> DataFrame:
    """The partners of the office lists, matched with the record list."""
    known = names.organization_names(tables.export_rows(spark, base_dir))
    known = storage.materialize(spark, known, f"{storage.work_dir(spark, 'office_partner_match')}/names")
    return names.match_partners(tables.office_rows(spark, base_dir), known, least_similarity)


def field_alias_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unknown science fields that the taxonomy has in another case or padding."""
    return names.field_aliases(tables.export_rows(spark, base_dir), tables.taxonomy_rows(spark, base_dir))
