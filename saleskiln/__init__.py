"""saleskiln: turn landed sales-transaction files into analysis-ready tables on Spark.

Layers follow the usual medallion split: bronze keeps every landed field as text with
file lineage, silver types and cleans it under one of seven cleaning profiles, and gold
publishes slowly changing dimensions, facts, aggregates, audits and reports.  Every job
is a DataFrame plan; no table's rows are collected to the driver, only bounded
metadata (touched bucket ids, one summary row, the run ids of a schedule).
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
