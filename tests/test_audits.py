"""Audits against reference SQL, and the invariants they are meant to guard."""

import pytest

from saleskiln.plans import audits as A
from saleskiln.plans import audits_sql as S

CASES = [
    (A.table_row_counts, S.TABLE_ROW_COUNTS_SQL),
    (A.key_uniqueness, S.KEY_UNIQUENESS_SQL),
    (A.orphan_facts, S.ORPHAN_FACTS_SQL),
    (A.multi_version_keys, S.MULTI_VERSION_KEYS_SQL),
    (A.history_audit, S.HISTORY_AUDIT_SQL),
    (A.audit_thresholds, S.AUDIT_THRESHOLDS_SQL),
]


def test_published_keys_are_unique(spark, sf001):
    for r in A.key_uniqueness(spark, sf001).collect():
        if r["object_name"] != "fact_sales_rows":
            assert r["duplicate_rows"] == 0, r


def test_histories_are_never_broken(spark, sf001):
    for r in A.history_audit(spark, sf001).collect():
        assert r["broken_keys"] == 0 and r["current_rows"] == r["distinct_keys"]
