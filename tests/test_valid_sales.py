"""The default profile against its reference SQL, on the regular and the odd tables."""

import pytest
from pyspark.sql import functions as F

from saleskiln.plans import valid_sales as V
from saleskiln.plans import valid_sales_sql as S
from tests.conftest import assert_same_rows

CASES = [
    (V.clean_valid_sales, S.CLEAN_VALID_SALES_SQL),
    (V.fact_sales_rows, S.FACT_SALES_ROWS_SQL),
    (V.category_month_sales, S.CATEGORY_MONTH_SALES_SQL),
    (V.state_status_sales, S.STATE_STATUS_SALES_SQL),
    (V.customer_latest, S.CUSTOMER_LATEST_SQL),
    (V.product_latest, S.PRODUCT_LATEST_SQL),
    (V.location_history, S.LOCATION_HISTORY_SQL),
    (V.category_history, S.CATEGORY_HISTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, query, sql):
    assert_same_rows(query(spark, sf001), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, query, sql):
    assert_same_rows(query(spark, odd), duck_odd, sql)


def test_net_total_law(spark, sf001):
    agg = V.category_month_sales(spark, sf001).agg(F.sum("total_net")).first()[0]
    fact = V.fact_sales_rows(spark, sf001).agg(F.sum("net_amount")).first()[0]
    assert agg == fact
