"""Archives, extracted texts and URL verdicts of web pages."""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import random
import re

import pytest

from carestar.llm import html_text, url_filter, warc
from carestar.llm.common import table
from carestar.llm.jobs import SITE_RULES
from tests.conftest import data_dir


#: What lies between two records; payloads may hold it as well.
BOUNDARY = b"\r\n\r\nWARC/1.1\r\n"


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up payloads: empty, repeated, longer than a segment, and with record boundaries inside."""
    rng = random.Random(7)
    boundary = BOUNDARY.decode()
    long = "".join(rng.choice("abcé😀\r\n<>") for _ in range(300_000))
    payloads = [None, "", "<p>x</p>", "<p>x</p>", "é" * 40_000, long, long, boundary * 3, "WARC-Segment-Number: 5\r\n\r\n0\r\n", boundary[3:]]
    rows = [(i, None if i == 2 else f"https://a.example/{i}\r\nX: y", p, "z") for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, record string")


def plain_archive(rows):
    digest = lambda r: base64.b32encode(hashlib.sha1((r["html"] or "").encode()).digest()).decode()
    latest = {}
    for r in rows:
        latest[digest(r)] = max(latest.get(digest(r), r["page_id"]), r["page_id"])
    return {
        (r["page_id"], len((r["html"] or "").encode()), digest(r), *(
            ("response", None) if latest[digest(r)] == r["page_id"] else ("revisit", latest[digest(r)])))
        for r in rows
    }


def test_archives_give_back_every_page(spark, pages, tmp_path):
    real = table(spark, data_dir("odd"), "pages")
    for name, df in (("made", pages), ("real", real), ("none", pages.limit(0)), ("repeated", pages.unionAll(pages))):
        folder = str(tmp_path / name)
        got = warc.archive_round_trip(df, folder, "2025-01-01T00:00:00Z").collect()
        assert {tuple(r) for r in got} == plain_archive(df.collect()) and len(got) == df.distinct().count()
    payloads = {r["page_id"]: bytes(r["payload"]).decode() for r in warc.read_archives(spark, str(tmp_path / "made")).where("payload is not null").collect()}
    assert payloads == {str(r["page_id"]): r["html"] or "" for r in pages.collect() if r["page_id"] not in (0, 2, 5)}


def test_files_larger_than_a_read_split_keep_every_record(spark, tmp_path):
    rows = [(i, "https://a.example/", f"<p>{i}</p>" * 20) for i in range(3000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert warc.archive_round_trip(pages, str(tmp_path / "many"), "2025-01-01T00:00:00Z").count() == 3000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_archives_of_other_writers(spark, tmp_path):
    def record(kind, block, **fields):
        head = {"WARC-Type": kind, "WARC-Record-ID": "<urn:x>", **{k.replace("_", "-"): v for k, v in fields.items()}, "Content-Length": len(block)}
        return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"

    sha1 = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\n%s\r\n\r\n%s"
    records = [
        record("warcinfo", b"software: made up"), record("request", b"GET / HTTP/1.1\r\n\r\n", WARC_Target_URI="http://a/"),
        record("response", http % (b"Server: x", b"plain"), WARC_Target_URI="http://a/", WARC_Payload_Digest=sha1(b"plain")),
        record("response", http % (b"transfer-encoding: Chunked", b"3\r\nabc\r\n0\r\n\r\n"), WARC_Target_URI="http://b/",
               WARC_Payload_Digest=sha1(b"3\r\nabc\r\n0\r\n\r\n")),
        record("resource", b"file", WARC_Target_URI="http://c/"),
        record("revisit", b"", WARC_Target_URI="http://d/", WARC_Refers_To_Target_URI="http://a/"),
    ]
    (tmp_path / "part.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    got = {r["page_id"]: (r["record_type"], r["payload"] and bytes(r["payload"]), r["refers_to"]) for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert got == {"http://a/": ("response", b"plain", None), "http://b/": ("response", b"abc", None),
                   "http://c/": ("resource", b"file", None), "http://d/": ("revisit", None, "http://a/")}


def test_a_missing_segment_fails_the_read(spark, tmp_path):
    records = list(warc.page_records(1, "https://a.example/", b"x" * 500, None, "2025-01-01T00:00:00Z", size=200))
    assert len(records) > 2
    for name, left in (("middle", records[:1] + records[2:]), ("last", records[:-1])):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.gz").write_bytes(gzip.compress(b"".join(r + b"\r\n\r\n" for r in left)))
        with pytest.raises(Exception, match="missing"):
            warc.read_archives(spark, str(tmp_path / name)).collect()


def test_chunks():
    for payload in (b"", b"x", b"0\r\n\r\n" * 9, BOUNDARY * 4):
        for size in (1, 7, 1000):
            framed = warc.chunked(payload, size)
            assert warc.unchunked(framed) == payload
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nabc\r\n0\r\n\r\n")


ARTICLE = "<h1>A title</h1><p>First <a href='/x'>link</a>, and&nbsp;more &amp; more.<p>Short<br>line</p><ul><li>one<li>two</ul>"
TEXT = "A title First link, and more & more. Short line one two"


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("just text", "just text"), ("<p>a &lt; b", "a < b"), ("a < b and <c", "a < b and <c"),
    ("<script>if (a<b) x('</p>')</script><style>p{}</style>", ""),
    (f"<nav><a>Home</a></nav><article>{ARTICLE}</article><footer>c</footer>", TEXT),
    (f"<body><header>Site</header><main>{ARTICLE}</main><aside>More</aside><form>Name <input></form></body>", TEXT),
    (f"<div class='top-menu'>Home</div><div id=cookieNotice>We, too, use cookies. Yes.</div><div>{ARTICLE}</div>", TEXT),
    (f"<article>{ARTICLE}<div class='ad'>Buy, now.</div><section id='comments'><p>Nice, nice.</p></section></article>", TEXT),
    (f"<!-- <p>no</p> --><article><header>{ARTICLE}</header></article><!-- open", TEXT),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("page", [
    f"<div class='content has-sidebar'>{ARTICLE}</div>", f"<div class='no-ads'>{ARTICLE}</div>",
    f"<div class='share-page'><p>Menu</p><article>{ARTICLE}</article></div>",
    f"<div id='related'>{ARTICLE}</div><div class='sidebar'>More</div>",
])
def test_names_alone_do_not_discard_the_article(page):
    assert html_text.main_text(page) == TEXT


@pytest.mark.parametrize("before, after", [
    ("<div class='links'>Home World Sport</div>", ""),
    ("<div><a href=/>Home</a> <a href=/w>World</a></div><div><ul><li>Sport<li>Weather</ul></div>", ""),
    ("", "<div>© 2024 Example Ltd. All rights reserved.</div>"),
    ("<section>Menu</section>", "<div><ul><li>Terms<li>Imprint</ul></div>"),
])
def test_unnamed_menus_and_notices_go_by_their_paths(before, after):
    body = "One, two, three; and then some more words, as before. " * 3
    page = f"{before}<div id='content'><h1>A title</h1>{f'<p>{body}</p>' * 5}<ul><li>Short</ul></div>{after}"
    assert html_text.main_text(page) == " ".join(["A title", *[body.strip()] * 5, "Short"])


def test_content_beside_the_longest_part_stays():
    lead, body = "A lead, with a few words, and marks.", "One, two, three; and then some more words, as before. " * 3
    paragraphs = f"<p>{body}</p>" * 6
    text = " ".join([body.strip()] * 6)
    for page, want in (
        (f"<div><div><p>{lead}</p></div><div>{paragraphs}</div></div>", f"{lead} {text}"),
        (f"<main><p>{lead}</p><article>{paragraphs}</article></main>", f"{lead} {text}"),
        (f"<article>{paragraphs}</article><article><p>{lead}</p></article>", f"{text} {lead}"),
    ):
        assert html_text.main_text(page) == want


def test_texts_of_real_pages(spark):
    real = table(spark, data_dir("odd"), "pages")

    def article(page):
        inside = re.search("<article>(.*)</article>", page or "", re.S)
        bare = re.sub("<[^>]*>", " ", re.sub("</?b>", "", inside[1])) if inside else ""
        return " ".join(html.unescape(bare).split())

    got = html_text.page_texts(real).collect()
    assert {r["page_id"]: r["text"] for r in got} == {r["page_id"]: article(r["html"]) for r in real.collect()}
    assert all(r["n_chars"] == len(r["text"]) for r in got)


def plain_verdict(url):
    rest = (url or "").partition("://")[2]
    host, path = re.fullmatch("([^/?#]*)([^?#]*).*", rest, re.S).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in SITE_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best.verdict if best else "allow"


def test_rules_decide(spark):
    real = table(spark, data_dir("sf0.01"), "pages").unionAll(table(spark, data_dir("odd"), "pages"))
    urls = ["HTTP://WWW.Example.ORG/es/É?x", "a://b://c.com/de/", "://com/de/", "x://com", "no scheme", "", None, "x://notexample.org.net/es/",
            "x://example.org/en/1\n2#f", "x://a.com?/de/", "x://com/de"]
    made = spark.createDataFrame([(-i, u, "") for i, u in enumerate(urls, 1)], "page_id long, url string, html string")
    for df in (real, made, made.limit(0)):
        got = sorted(tuple(r) for r in url_filter.url_verdicts(df, SITE_RULES).collect())
        assert got == sorted((r["page_id"], *plain_verdict(r["url"])) for r in df.collect()) if df is not real else len(got) == df.count()


@pytest.mark.parametrize("href, target", [
    ("b.html", "https://h.com/d/b.html"), ("./b?x=1&amp;y=2", "https://h.com/d/b?x=1&y=2"), ("../b", "https://h.com/b"),
    ("../../../b/./c/", "https://h.com/b/c/"), ("?q=1", "https://h.com/d/a.html?q=1"), ("/r/../s", "https://h.com/s"),
    ("//o.org/x", "https://o.org/x"), ("http://o.org", "http://o.org"), ("mailto:x@y.z", None), ("#top", None), ("", None),
])
def test_relative_links_lead_to_whole_addresses(spark, href, target):
    page = [("https://h.com/d/a.html?old=1", f'<link rel="canonical" href="{href}">')]
    found = url_filter.page_links(spark.createDataFrame(page, "url string, html string")).collect()
    assert [r["b"] for r in found] == ([target] if target else [])


def test_aliases_take_block_decisions(spark):
    rows = [
        (1, "https://a.net/1", '<link href="https://b.com/de/x" rel="canonical">'),  # its canonical address is blocked
        (2, "https://a.net/2", "<META http-equiv=refresh content='0; url=https://a.net/1'>"),  # leads to 1
        (3, "https://a.net/3", '<link rel=canonical href="/2">'),  # relative, leads to 2
        (4, "https://a.net/4", '<link rel="canonical" href="https://c.com/de/y">'),  # blocked, but also allowed below
        (5, "https://d.org/5", '<link rel="canonical" href="https://a.net/4">'),
        (6, "https://a.net/6", "<p>canonical</p>"),
        (7, "https://b.com/fr/7", '<link rel="canonical" href="https://b.com/de/x">'),  # own rule first
        (8, "https://a.net/8", None),
    ]
    # 7 joins the first group as an allowed member only in the second run
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    verdicts = lambda df, more=None: {r["page_id"]: r["verdict"] for r in url_filter.url_verdicts(df, SITE_RULES, more).collect()}
    assert verdicts(pages.where("page_id <> 7")) == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 8: "allow"}
    assert verdicts(pages)[1] == "allow"
    redirects = spark.createDataFrame([("https://a.net/8", "https://z.com/de/"), (None, "x")], "a string, b string")
    assert verdicts(pages, redirects)[8] == "block"
