"""Quality reports and dashboard queries against reference SQL and brute-force checks."""

import pytest
from saleskiln.plans import quality_reports as Q
from saleskiln.plans import valid_sales as V


def test_quarantine_plus_silver_is_input(spark, sf001):
    from saleskiln.sources.landing import Landing
    n_in = Landing(spark, sf001).current_lines().count()
    n_q = Q.quarantine_rejects(spark, sf001).count()
    n_s = V.clean_valid_sales(spark, sf001).count()
    assert n_q + n_s == n_in


def test_column_profile_quartiles_within_one_percent_rank(spark, sf001):
    prof = {r["column_name"]: r for r in Q.column_profile(spark, sf001).collect()}
    silver = V.clean_valid_sales(spark, sf001)
    for col in Q.NUMERIC_COLUMNS:
        vals = sorted(float(r[0]) for r in silver.select(col).collect() if r[0] is not None)
        n = len(vals)
        row = prof[col]
        assert row["non_null"] == n
        assert row["distinct_values"] == len(set(vals))
        assert row["min_value"] == vals[0] and row["max_value"] == vals[-1]
        assert abs(row["mean"] - sum(vals) / n) < 1e-6 * max(1.0, abs(row["mean"]))
        for q, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            target = q * n
            v = row[name]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (col, name)
