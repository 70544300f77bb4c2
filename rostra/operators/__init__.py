"""DataFrame operators: ingest, taxonomy, coverage, diff, hierarchy, graphs, numbering."""
