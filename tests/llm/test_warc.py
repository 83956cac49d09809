"""Web archives: round trips, revisits, index order and merging. All pages are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starlayer.config import new_work_dir
from starlayer.llm import warc
from starlayer.llm.warc import capture_index, merge_runs, parse_record, read_captures, url_key, warc_record, write_archives

SHARED = "<html>" + "é shared\r\n\r\n" * 20
SCHEMA = "page_id long, url string, html string, digest string, original string"


def _pages() -> list[tuple]:
    rows = [(i, f"https://h{i % 7}.example.com/{i % 3}", f"<p>{i}</p>" * 30) for i in range(40)]
    rows += [(i, "http://copies.example.org/", SHARED) for i in range(100, 160)]
    rows += [(100, "http://other.example.org/", SHARED), (100, "http://copies.example.org/", SHARED), (None, "http://no.example/", SHARED)]
    rows += [(200, None, None), (201, "not an address", ""), (202, "http://a b.example/ü#x", "short"), (203, "http://a.example", "short"), rows[0]]
    return [(*row, "x", "y") for row in rows]


@pytest.mark.parametrize("captures_a_range", [50_000, 10])
def test_archives_read_back(spark, monkeypatch, captures_a_range):
    monkeypatch.setattr(warc, "RANGE_CAPTURES", captures_a_range)
    rows, folder = _pages(), new_work_dir(spark, "warc-test")
    pages = spark.createDataFrame(rows, SCHEMA).repartition(4)
    taken = F.timestamp_seconds(F.coalesce("page_id", F.lit(0)) % 5 * 86_400)
    write_archives(pages, folder, taken, archive_bytes=2_000)
    index = capture_index(spark, folder)
    found = read_captures(index, folder).collect()
    assert len(found) == len(rows)
    whole = Counter((r.page_id, bytes(r.payload).decode()) for r in found if r.record_type == "response")
    revisits = Counter((r.page_id, r.refers_to, r.payload_bytes) for r in found if r.record_type == "revisit")
    copies = Counter(i for i, _, html, *_ in rows if html == SHARED and i is not None) - Counter([100])
    assert revisits == Counter({(i, 100, len(SHARED.encode())): n for i, n in copies.items()}) + Counter({(0, 0, 240): 1})
    others = Counter((i, html or "") for i, _, html, *_ in rows if html != SHARED) - Counter([(0, rows[0][2])])
    assert whole == others + Counter({(100, SHARED): 1, (None, SHARED): 1})
    ordered = [(r.url_key, r.captured, -1 if r.page_id is None else r.page_id) for r in index.orderBy("key_range", "position").collect()]
    assert ordered == sorted(ordered) and len(ordered) == len(rows)
    one = read_captures(index.where("url_key = 'com,example,h1)/1'"), folder, payloads=False)
    assert {(r.url, r.payload) for r in one.collect()} == {("https://h1.example.com/1", None)}


def test_no_pages(spark):
    folder = new_work_dir(spark, "warc-empty")
    write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert read_captures(capture_index(spark, folder), folder).isEmpty()


def test_damaged_records_are_noticed():
    good = warc_record(1, "http://a.example/", b"content", "2020-01-01T00:00:00Z", "0" * 64, None, unique=False)
    with pytest.raises(ValueError, match="damaged"):
        parse_record(good)


def test_loser_tree_merges_any_number_of_runs():
    draw = random.Random(6)
    for count in (0, 1, 2, 3, 7, 40):
        runs = [sorted(draw.choices(range(50), k=draw.randrange(20))) for _ in range(count)]
        assert list(merge_runs(runs, lambda n: (n,))) == sorted(n for run in runs for n in run)


def test_url_keys(spark):
    urls = ["http://User@WWW.Example.com:80/a?b#c", "https://example.com", "https://example.com?q", "mailto:x", None]
    keys = spark.createDataFrame([(u,) for u in urls], "u string").select(url_key(F.col("u"))).collect()
    assert [k[0] for k in keys] == ["com,example,www)/a?b", "com,example)/", "com,example)/?q", "mailto:x", ""]
