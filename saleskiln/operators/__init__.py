"""Generic operators: change capture, data quality, aggregation helpers and audits."""
