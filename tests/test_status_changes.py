"""Status histories ordered by several columns, against reference SQL and made-up ties."""

import datetime as dt

import pytest

from saleskiln.plans.status_changes import ORDER_STATUS_CHANGES_SQL, build_status_changes, order_status_changes
from saleskiln.sources.landing import Landing


def listed(rows):
    flat = lambda s: (s["order_date"], s["arrived_at"].replace(tzinfo=None), s["file_id"]) if s else None
    return sorted((t, p, status, flat(start), flat(end) or ()) for t, p, status, start, end in rows)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, tables):
    con = request.getfixturevalue({"sf001": "duck", "odd": "duck_odd"}[tables])
    got = order_status_changes(spark, request.getfixturevalue(tables))
    want = con.execute(ORDER_STATUS_CHANGES_SQL)
    assert got.columns == [c[0] for c in want.description]
    assert listed(got.collect()) == listed(want.fetchall())


def test_corrections_on_one_date_follow_arrival(spark, odd):
    day = lambda n: dt.datetime(2024, 5, n)
    landing = Landing(spark, odd)
    names = landing.lines.columns
    made_up = [("2024-05-01", " delivered", 1, day(2), "a.csv"), ("2024-05-01", "Returned", 2, day(4), "b.csv"),
               ("2024-05-01", "RETURNED", 3, day(5), "c.csv"), ("2024-05-01", "Delivered", 4, day(5), "d.csv"),
               ("2024-05-01", "Cancelled", 5, day(6), "e_resend.csv"), ("2024-04-30", "Cancelled", 6, day(9), "f.csv"),
               ("2024-05-01", "  ", 7, day(9), "g.csv")]
    rows = [{**dict.fromkeys(names), "transaction_id": "7", "product_id": "P1", "n_fields": 17, "order_date": date,
             "order_status": status, "file_id": file} for date, status, file, _, _ in made_up]
    lines = spark.createDataFrame([tuple(r[c] for c in names) for r in rows], landing.lines.schema)
    files = spark.createDataFrame([r[2:] for r in made_up], "file_id long, _ingested_at timestamp, _source_file string")
    got = [(r["order_status"], r["__START_AT"]["file_id"], r["__END_AT"] and r["__END_AT"]["file_id"])
           for r in build_status_changes(lines.join(files, "file_id")).orderBy("__START_AT").collect()]
    assert got == [("Cancelled", 6, 1), ("Delivered", 1, 2), ("Returned", 2, 4), ("Delivered", 4, None)]
