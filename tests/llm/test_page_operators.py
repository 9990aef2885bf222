"""Archives and host verdicts on small made-up pages."""

from __future__ import annotations

import gzip
import hashlib
import re

import numpy as np
import pytest

from agora.llm import host_trust, warc
from agora.llm.files import NewFile, read_file


@pytest.fixture(scope="module")
def pages(spark):
    long = "<p>é" * 30_000
    rows = [(1, "http://a.org/x y", long), (2, None, long), (3, "no scheme", "short"), (4, "http://b.org", "short"), (5, "", None), (6, "http://c.org/", ""), (7, "http://A.org/?q", "z" * 1000), (8, "x", "z" * 1000), (9, "x", "z" * 999), (10, "x", "z" * 999)]
    return spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3).cache()


def test_archives_read_back_every_page(pages):
    got = {r["page_id"]: r for r in warc.archived_pages(pages).collect()}
    for page_id, _, html in pages.collect():
        data, r = (html or "").encode(), got[page_id]
        assert (r["payload_bytes"], r["payload_digest"], r["state"]) == (len(data), hashlib.sha1(data).hexdigest(), "complete")
    assert {i: r["refers_to"] for i, r in got.items() if r["record_type"] == "revisit"} == {1: 2, 7: 8}


def test_segments_are_joined_across_archives_and_gaps_are_reported(spark, pages, scratch):
    captures = pages.selectExpr("page_id record_key", "url target_uri", "html payload", "cast(null as long) refers_to")
    archives = [r["uri"] for r in warc.write_archives(captures, f"{scratch}/whole", segment_bytes=5000).collect()]
    # Deal the records of all archives out to two new ones, and lose one segment of page 1.
    files = [NewFile(f"{scratch}/dealt", f"part{i}", ".warc.gz") for i in range(2)]
    records = [r for uri in archives for r in gzip.decompress(read_file(uri)).split(b"WARC/1.1\r\n")[1:]]
    origin = next(r for r in records if b"urn:key:1:" in r and b"WARC-Type: response" in r).split(b"WARC-Record-ID: ")[1].split(b"\r\n")[0]
    lost = next(r for r in records if b"Segment-Origin-ID: " + origin in r and b"Segment-Number: 3" in r)
    for i, record in enumerate(reversed(records)):
        if record is not lost:
            files[i % 2].write(gzip.compress(b"WARC/1.1\r\n" + record))
    for f in files:
        f.close()
    got = warc.read_payloads(spark.createDataFrame([(f.uri,) for f in files], "uri string")).collect()
    states = {r["record_id"].split(":")[2]: r["state"] for r in got}
    assert states == {str(i): "segment missing" if i == 1 else "complete" for i in range(1, 11)}
    assert next(r["payload"] for r in got if ":key:2:" in r["record_id"]) == bytearray(("<p>é" * 30_000).encode())


def test_every_record_has_a_date_and_every_revisit_names_a_record(pages, scratch):
    archives = [r["uri"] for r in warc.write_archives(warc.with_revisits(pages), f"{scratch}/dated", segment_bytes=5000).collect()]
    records = [r.split(b"\r\n\r\n")[0].decode() for uri in archives for r in gzip.decompress(read_file(uri)).split(b"WARC/1.1\r\n")[1:]]
    fields = [dict(line.split(": ", 1) for line in r.split("\r\n")) for r in records]
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", f["WARC-Date"]) for f in fields)
    responses = {f["WARC-Record-ID"]: f["WARC-Payload-Digest"] for f in fields if f["WARC-Type"] == "response"}
    revisits = [f for f in fields if f["WARC-Type"] == "revisit"]
    assert len(revisits) == 2 and all(responses[f["WARC-Refers-To"]] == f["WARC-Payload-Digest"] for f in revisits)
    assert len({f["WARC-Record-ID"] for f in fields}) == len(fields)


def test_archives_of_odd_pages(spark):
    # Made-up pages: repeated rows and ids, null ids, and a column whose name the operator uses itself.
    a, b = "a" * 70_000, "b" * 2000
    rows = [(1, a), (2, a), (2, a), (3, b), (4, b), (None, b), (None, b), (5, None), (5, None)]
    pages = spark.createDataFrame([(i, "http://x.org/", t, "clash") for i, t in rows], "page_id long, url string, html string, digest string")
    got = sorted(((r["page_id"] or 0, r["payload_bytes"], r["record_type"], r["refers_to"], r["state"]) for r in warc.archived_pages(pages).collect()), key=str)
    want = [(0, 2000, "response", None, "complete")] * 2 + [(1, 70_000, "response", None, "complete")] + [(2, 70_000, "response", None, "complete")] * 2
    want += [(3, 2000, "revisit", 4, "complete"), (4, 2000, "response", None, "complete")] + [(5, 0, "response", None, "complete")] * 2
    assert got == want


def test_chunked_framing():
    for data in (b"", b"a", b"\r\n0\r\n\r\n" * 3000):
        assert warc.dechunked(warc.chunked(data, 7)) == data
    with pytest.raises(ValueError):
        warc.dechunked(warc.chunked(b"abc" * 10)[:12])


def test_longest_rule_wins(spark):
    urls = {
        "http://example.com/en/a": "block", "http://www.example.com/en/a": "allow", "http://WWW.Example.com/fr/": "allow", "http://x.net/es/1?q": "block",
        "http://x.net/de/": None, "http://notexample.com/en/": "allow", "http://com/": "allow", "http://com": None, "x.net/es/": None, None: None,
    }
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r["page_id"]: r for r in host_trust.judge_pages(pages).collect()}
    assert [got[i]["verdict"] if got[i]["rule"] else None for i in range(len(urls))] == list(urls.values())
    assert (got[3]["host"], got[3]["path"], got[3]["rule"]) == ("x.net", "/es/1", "net/es/")
    assert (got[9]["host"], got[9]["path"], got[9]["verdict"]) == ("", "", "allow")


def test_trust_follows_links_and_distrust_returns(spark):
    link = lambda *hosts: " ".join(f'<a href="http://{h}/">x</a>' for h in hosts)
    rows = [
        (1, "http://good.com/", link("friend.org")), (2, "http://bad.net/es/", link("other.org")), (3, "http://friend.org/", ""),
        (4, "http://fan.org/", link("bad.net", "bad.net")), (5, "http://fanfan.org/", link("fan.org")), (6, "http://other.org/", None), (None, "http://alone.org/", ""),
    ]
    got = {r["page_id"]: r["verdict"] for r in host_trust.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "allow", 2: "block", 3: "allow", 4: "block", 5: "block", 6: "allow", None: "allow"}


def test_scores_equal_a_dense_walk(spark):
    draw = np.random.default_rng(5)
    n, damping = 14, 0.85
    weights = draw.integers(1, 4, (n, n)) * (draw.random((n, n)) < 0.15)
    np.fill_diagonal(weights, 0)
    start = np.zeros((n, 2))
    start[:3, 0], start[3:5, 1] = 0.2, 0.2
    edges = spark.createDataFrame([(str(i), str(j), int(weights[i, j])) for i, j in zip(*np.nonzero(weights), strict=True)], "src string, dst string, weight long")
    seeds = spark.createDataFrame([(str(i), *map(float, start[i])) for i in range(5)], "host string, trust double, distrust double")
    want = start.copy()
    for _ in range(300):
        moved = np.zeros_like(want)
        for side, w in enumerate((weights, weights.T)):
            out = w.sum(axis=1)
            moved[:, side] = np.divide(want[:, side], out, out=np.zeros(n), where=out > 0) @ w
            moved[:, side] += want[out == 0, side].sum() * start[:, side] / start[:, side].sum()
        want = damping * moved + (1 - damping) * start
    got = {int(r["host"]): (r["trust"], r["distrust"]) for r in host_trust.spread(edges, seeds, damping).collect()}
    assert np.allclose([got.get(i, (0, 0)) for i in range(n)], want, atol=1e-5)


def test_many_trusted_links_outweigh_a_bad_one(spark):
    # Made-up sites: a hub that 20 of 60 trusted sites link to, with one bad link among 50, and a site with mostly bad ones.
    link = lambda *hosts: " ".join(f'<a href="http://{h}/">x</a>' for h in hosts)
    rows = [(i, f"http://site{i}.com/", link("hub.org") if i < 20 else "") for i in range(60)]
    bad = [f"bad{i}.net" for i in range(5)]
    rows += [(100 + i, f"http://{h}/es/", "") for i, h in enumerate(bad)]
    rows += [(200, "http://hub.org/", link(bad[0], *[f"other{i}.org" for i in range(49)])), (201, "http://shady.org/", link(*bad, "other1.org"))]
    rows += [(200, "http://hub.org/", link(bad[0]))]
    pages = spark.createDataFrame([(*r, "clash", 1.0) for r in rows], "page_id long, url string, html string, host string, trust double")
    got = host_trust.judge_pages(pages).collect()
    assert len(got) == len(rows)
    assert {r["verdict"] for r in got if r["host"] == "hub.org"} == {"allow"}
    assert {r["verdict"] for r in got if r["host"] == "shady.org"} == {"block"}


def test_no_pages(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert host_trust.judge_pages(empty).count() == 0
    assert warc.archived_pages(empty).count() == 0
