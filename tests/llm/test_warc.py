"""Archives give back every page, whole or through the record it revisits."""

import hashlib
from collections import Counter

from saleskiln.llm import warc
from saleskiln.session import new_run_dir
from tests.llm.helpers import rows_of


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 3000)
    monkeypatch.setattr(warc, "BUNDLE_FRAMES", 3)
    long_, short = "é<p>\r\n\r\nWARC/1.1 " * 90, "<p>short"
    pages = [(i, f"http://e.example/{i}\r\nx", f"{i} " * 400) for i in range(40)]
    pages += [(50, None, long_), (51, "u", long_), (52, "u", long_), (53, "u", short), (54, "u", short),
              (55, "u", None), (56, "u", ""), (None, "u", "no id")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    folder = f"file://{new_run_dir(spark, 'warc_test').removeprefix('file:')}"
    index = warc.write_archives(table, folder)
    want = Counter()
    for page, _, html in pages:
        body = (html or "").encode()
        again = page in (50, 51)
        want[page, len(body), hashlib.sha1(body).hexdigest(), "revisit" if again else "response", 52 if again else None] += 1
    assert rows_of(warc.read_archives(index)) == want
    assert warc.read_page(index, 50) == long_.encode() and warc.read_page(index, 7) == pages[7][2].encode()
    assert warc.read_page(index, 999) is None


def test_records_hold_every_field_the_standard_requires():
    page = "é<p>\r\n\r\n".encode()
    for refers_to in (None, 4):
        record = warc._record(3, None, page, "0" * 40, len(page), refers_to)
        headers, payload, end = warc.parse_record(record)
        assert record.startswith(b"WARC/1.1\r\n") and end == len(record) and record.endswith(b"\r\n\r\n")
        assert all(headers[f] for f in ("WARC-Type", "WARC-Record-ID", "WARC-Date", "WARC-Target-URI", "Content-Length"))
        assert payload == (page if refers_to is None else b"")
        block = record[record.index(b"\r\n\r\n") + 4: -4]
        assert len(block) == int(headers["Content-Length"])
        if refers_to is None:
            assert headers["Content-Type"].startswith("application/http") and block.startswith(b"HTTP/1.1 200")
        else:
            assert headers["WARC-Profile"].endswith("/revisit/identical-payload-digest")


def test_empty_table(spark):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    folder = f"file://{new_run_dir(spark, 'warc_test').removeprefix('file:')}"
    assert warc.read_archives(warc.write_archives(table, folder)).count() == 0
