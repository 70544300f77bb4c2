"""Shared schema checks for operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    """Fail before any job starts when ``df`` lacks a needed column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: unknown column(s) {missing}; have {df.columns}")
