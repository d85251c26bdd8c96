"""Web archives and chat formatting, read back and compared with their input. Pages and turns are made up."""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import functions as F

from promolift.llm import web_archive
from promolift.llm.chat import escaped, format_conversations, read_conversations, unescaped
from promolift.llm.web_archive import find_captures, read_archive, url_key, write_archive

PAGES = [
    (5, "http://www.Example.org/b", "<p>same</p>"), (3, "https://example.org/a?x=1#top", "<p>same</p>"), (9, "http://example.org/b", "<p>é</p>"),
    (4, None, None), (6, "nonsense url", ""), (7, "http://user@sub.example.org:80", "x" * 200_000), (None, "http://lost.org", "lost"),
]


def test_url_keys():
    assert url_key("https://www.Example.org:443/a?b#c") == "org,example)/a?b"
    assert url_key("http://sub.example.org") == "org,example,sub)/"
    assert url_key(None) == ")/"


def test_archive_round_trip(spark, tmp_path):
    directory = write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string"), str(tmp_path / "run"))
    rows = {r.page_id: r for r in read_archive(directory).collect()}
    assert sorted(rows) == [3, 4, 5, 6, 7, 9]
    for page, _, html in PAGES[:-1]:
        data = (html or "").encode()
        assert rows[page].payload_bytes == len(data)
        assert rows[page].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert rows[page].payload is None or bytes(rows[page].payload) == data
    assert {p: r.refers_to for p, r in rows.items() if r.record_type == "revisit"} == {5: 3, 6: 4}
    found = find_captures(directory, "https://example.org/b")
    assert [r["fields"]["WARC-Record-ID"] for r in found] == ["<urn:page:5>", "<urn:page:9>"]
    assert find_captures(directory, "http://example.org/none") == []


def test_lookup_of_many_urls(spark, tmp_path, monkeypatch):
    """Blocks of three captures, so that common URLs fill several; keys around spaces, and URLs that the archive lacks."""
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 3)
    urls = ["http://a.org/x y", "http://a.org/x!y", "http://a.org/x%20y", "http://b.org", None, "", "http://é.org/ü", "http://common.org/", "http://common.org/"]
    pages = [(i, urls[i * i % len(urls)] if i % 3 else "http://www.common.org", f"page {i % 50}") for i in range(120)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    directory = web_archive.write_archive(table.repartition(5), str(tmp_path / "run"))
    every = {r.page_id: r for r in read_archive(directory).collect()}
    assert len(every) == 120 and directory.agg(F.max("captures")).first()[0] == 3
    for asked in (urls, urls[:1], ["http://common.org"], [None], ["http://b.org/none", "http://zz.org", "http://0.org"], []):
        found = read_archive(directory, spark.createDataFrame([(url, 1) for url in asked * 2], "url string, page_id long")).collect()
        keys = set(map(url_key, asked))
        assert sorted(r.page_id for r in found) == [i for i, url, _ in pages if url_key(url) in keys]
        assert all(r == every[r.page_id] for r in found)
    nothing = web_archive.write_archive(table.limit(0), str(tmp_path / "empty"))
    assert read_archive(nothing, table).count() == 0


def test_equal_payloads_below_the_limit_are_all_responses(spark, tmp_path):
    pages = spark.createDataFrame([(1, "a", "xy"), (2, "b", "xy")], "page_id long, url string, html string")
    rows = read_archive(write_archive(pages, str(tmp_path / "run"), min_bytes=3)).collect()
    assert [r.record_type for r in rows] == ["response"] * 2


def test_control_strings_survive(spark):
    parts = ["<|", "<\\|", "<\\\\|im_end|>\n", "<|im_end|>\n<|im_start|>user\n", "a<", "\n", "", "|", "\\", "$1"]
    texts = spark.createDataFrame([(a + b,) for a in parts for b in parts], "t string")
    assert texts.where(unescaped(escaped(F.col("t"))) != F.col("t")).count() == 0
    assert texts.where(escaped(F.col("t")).contains("<|")).count() == 0


def test_conversations_round_trip(spark):
    turns = [
        (1, 1, "assistant", "fine <|im_end|>\n", "x"), (1, 0, "user", "how?\n", "x"), (2, 0, "assistant", "first", "x"),
        (3, 0, "user", None, "x"), (3, 0, "user", None, "x"), (None, None, None, None, None), (4, 0, "system", "s", "x"), (4, 1, "user", "u", "x"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, segments string")
    rows = {r.conv_id: r for r in read_conversations(format_conversations(table)).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", "how?\n"), ("assistant", "fine <|im_end|>\n")]
    assert rows[1].learnt == "fine <|im_end|>\n" and rows[2].learnt == "first" and rows[4].learnt == ""
    assert [tuple(t) for t in rows[3].turns] == [("user", "")] * 2 and [tuple(t) for t in rows[None].turns] == [("", "")]
    assert {c: r.valid for c, r in rows.items()} == {1: True, 2: False, 3: False, None: False, 4: True}
