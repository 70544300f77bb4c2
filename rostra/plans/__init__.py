"""Jobs of (spark, tables_dir, ...) that read the record tables and return DataFrames."""
