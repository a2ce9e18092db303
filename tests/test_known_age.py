"""The known-age star schema and reports against reference SQL and invariants."""

import pytest
from pyspark.sql import functions as F

from saleskiln.plans import known_age as K
from saleskiln.plans import known_age_sql as S
from tests.conftest import assert_same_rows

CASES = [
    (K.clean_known_age, S.CLEAN_KNOWN_AGE_SQL),
    (K.customer_history, S.CUSTOMER_HISTORY_SQL),
    (K.product_history, S.PRODUCT_HISTORY_SQL),
    (K.date_dimension, S.DATE_DIMENSION_SQL),
    (K.location_numbering, S.LOCATION_NUMBERING_SQL),
    (K.fact_star_keys, S.FACT_STAR_KEYS_SQL),
    (K.daily_category_sales, S.DAILY_CATEGORY_SALES_SQL),
    (K.customer_lifetime_metrics, S.CUSTOMER_LIFETIME_METRICS_SQL),
    (K.revenue_reconciliation, S.REVENUE_RECONCILIATION_SQL),
    (K.gender_summary, S.GENDER_SUMMARY_SQL),
    (K.monthly_category_report, S.MONTHLY_CATEGORY_REPORT_SQL),
    (K.latest_daily_sales_top, S.LATEST_DAILY_SALES_TOP_SQL),
    (K.top_customers, S.TOP_CUSTOMERS_SQL),
    (K.customer_as_of, S.CUSTOMER_AS_OF_SQL),
    (K.customer_version_list, S.CUSTOMER_VERSION_LIST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, query, sql):
    assert_same_rows(query(spark, sf001), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, query, sql):
    assert_same_rows(query(spark, odd), duck_odd, sql)


def test_histories_are_intact(spark, sf001):
    hist = K.customer_history(spark, sf001)
    assert hist.select("customer_key").distinct().count() == hist.count()
    per_key = hist.groupBy("customer_id").agg(F.count_if(F.col("__END_AT").isNull()).alias("open"))
    assert per_key.filter(F.col("open") != 1).count() == 0


def test_revenue_reconciles(spark, sf001):
    assert all(r["matches"] for r in K.revenue_reconciliation(spark, sf001).collect())


def test_ordered_outputs_keep_their_order(spark, sf001, duck):
    got = [tuple(r) for r in K.latest_daily_sales_top(spark, sf001).collect()]
    want = [tuple(r) for r in duck.execute(S.LATEST_DAILY_SALES_TOP_SQL).fetchall()]
    assert [g[:2] for g in got] == [w[:2] for w in want]


def test_repeated_surrogate_keys_fail_the_refresh(spark):
    keys = spark.createDataFrame([(1,), (2,), (2,)], "customer_key bigint")
    assert K.require_unique(keys.distinct(), "customer_key").count() == 2
    with pytest.raises(ValueError, match="1 versions share a customer_key"):
        K.require_unique(keys, "customer_key")
