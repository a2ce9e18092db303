"""Plan shape: built-in expressions only, no all-pairs joins, pruned and filtered scans."""

import contextlib
import io

import pytest

from saleskiln.plans import audits, known_age, quality_reports, valid_sales

QUERIES = [
    valid_sales.category_month_sales, valid_sales.state_status_sales, valid_sales.customer_latest,
     known_age.customer_history,
    known_age.fact_star_keys, known_age.customer_lifetime_metrics,
    quality_reports.value_frequencies,
    quality_reports.column_profile,
    audits.orphan_facts,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_and_no_all_pairs(spark, data_root_small, query):
    text = plan_text(query(spark, data_root_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_scan_reads_only_needed_columns(spark, data_root_small):
    text = plan_text(valid_sales.category_month_sales(spark, data_root_small))
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema: struct<transaction_id")][0]
    for unused in ("ship_date", "city", "state", "payment_type", "gender", "coupon_code"):
        assert unused not in schema
    # older file versions are removed by an anti join, not by joining every line to its file
    assert "LeftAnti" in text and "Inner" not in text
