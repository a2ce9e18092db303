"""Aggregates over current dimensions and refreshed tables, on small rows and against their queries."""

import datetime as dt

from saleskiln.plans import  valid_sales
from saleskiln.session import new_run_dir

DAY = dt.date(2024, 3, 5)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_valid_sales_refresh_writes_rejected_lines_beside_silver(spark, odd):
    out = new_run_dir(spark, "test_valid_sales_refresh")
    valid_sales.run_refresh(spark, odd, out)
    bronze, silver, rejected = (spark.read.parquet(f"{out}/{name}_sales_transactions")
                                for name in ("bronze", "silver", "quarantine"))
    assert rejected.count() > 0
    assert silver.count() + rejected.count() == bronze.count()
