"""Readers and writers: record tables, CSV exports, the diff document, shared output folders."""
