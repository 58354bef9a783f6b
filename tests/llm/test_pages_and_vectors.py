"""Web archives, URL rules and exact vector search on small tables."""

import hashlib
import io

import numpy as np
import pytest

from basketlens.llm import suffix_dedup, topk, url_filter, warc


def test_archives_round_trip(spark):
    big, other = "<p>é</p>" * 200, "x" * 1500
    pages = [(1, "http://a/ b", big), (2, None, big), (3, "http://c/é", other), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (None, "u", ""), (2, None, big)]
    manifest = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    rows = warc.read_archives(manifest).collect()
    assert len(rows) == len(pages)
    html = {p[0]: (p[2] or "").encode() for p in pages}
    for r in rows:
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page_id]), hashlib.sha1(html[r.page_id]).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if r.page_id == 1 else ("response", None))
        assert r.payload is None if r.page_id == 1 else bytes(r.payload) == html[r.page_id]


def test_damaged_archives_are_noticed():
    data = warc.record(1, "u", b"content") + warc.record(2, "u", b"", refers_to=1)
    assert [warc.parse(m)["record_type"] for m in warc.members(io.BytesIO(data))] == ["response", "revisit"]
    with pytest.raises(EOFError):
        list(warc.members(io.BytesIO(data[:-4])))
    with pytest.raises(ValueError, match="damaged"):
        warc.parse(next(warc.members(io.BytesIO(data))).replace(b"content\r\n\r\n", b"kontent\r\n\r\n"))


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("shop.com", "/en/", "block"), ("www.shop.com", "/en/", "allow"), ("net", "/es/", "block")], "host string, path string, verdict string")
    urls = {"http://shop.com/en/1": "shop.com/en/", "HTTP://WWW.Shop.com/en/1?x=/": "www.shop.com/en/", "https://a.shop.com/EN/": "com/", "http://x.net/es/": "net/es/", "http://x.net/es": None,
            "http://com": None, "http://com/": "com/", "http://telecom/": None, "no url": None, "http://": None, None: None, "http://a?b://x.com/": None, "x://a.com#/y": None}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, "http://com/"])], "page_id long, url string, rule string")
    rows = url_filter.filter_urls(pages, rules, default="allow").collect()
    assert len(rows) == len(urls) + 1 and {r.url: r.rule for r in rows} == urls
    assert {r.verdict for r in rows if r.rule in ("shop.com/en/", "net/es/")} == {"block"}
    assert url_filter.filter_urls(pages.where("page_id < 0"), rules).count() == 0
    with pytest.raises(Exception, match="a rule needs"):
        url_filter.filter_urls(pages, rules.selectExpr("host", "'en' path", "verdict")).collect()


@pytest.mark.parametrize("block", [7, 8192])
def test_search_matches_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "BLOCK", block)
    draw = np.random.default_rng(1).integers(-9, 9, (60, 6)) * np.r_[np.ones(50, int), np.full(10, 4)][:, None]
    draw[20] = draw[21] = draw[22]
    rows = [(i, x) for i, x in enumerate(draw.tolist())]
    items = spark.createDataFrame([*rows, rows[0], (70, None), (71, [1, None]), (None, [1])], "vec_id long, vector array<long>")
    found = topk.largest_products(items.where("vec_id % 5 = 0"), items, k=4).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    want = {(q, k + 1): (i, s) for q in range(0, 60, 5) for k, (s, i) in enumerate(sorted(((int(draw[q] @ draw[i]), i) for i in range(60) if i != q), key=lambda x: (-x[0], x[1]))[:4])}
    assert got == want
    assert topk.largest_products(items, items.where("vec_id = 1"), k=4).count() == 59
    assert topk.largest_products(items, items.where("vec_id < 0")).count() == 0


def test_given_columns_may_have_any_name(spark):
    pages = spark.createDataFrame([("https://a.net/x/y", "mine", "too")], "url string, best string, page string")
    rules = spark.createDataFrame([("net", "/x/", "block")], "host string, path string, verdict string")
    assert url_filter.filter_urls(pages, rules).select("best", "page", "rule", "verdict").first()[:] == ("mine", "too", "net/x/", "block")
    texts = spark.createDataFrame([(1, "ab" * 600, 7, 8, 9), (2, None, 7, 8, 9)], "doc_id long, text string, spans int, Row int, _row int")
    rows = {r.doc_id: r for r in suffix_dedup.remove_repeats(texts).collect()}
    assert (rows[1].n_removed, rows[1].spans, rows[1].Row, rows[1]._row, rows[2].n_bytes) == (1200, 7, 8, 9, 0)
