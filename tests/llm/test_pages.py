"""Web archives and main text, over small made-up pages."""

import hashlib

import pytest
import zstandard

from tablesmith.llm import warc
from tablesmith.llm.dom import parse
from tablesmith.llm.layouts import MARK, example_pages
from tablesmith.llm.main_text import decode, extract_main_text, learned_extractor

DATE = "2025-01-01T00:00:00Z"
SCHEMA = "page_id long, url string, html string, text string, stored long, payload string"


def table(spark, pages: list):
    return spark.createDataFrame([(i, f"http://a.example/{i} x", p, "t", 1, "p") for i, p in enumerate(pages)], SCHEMA)


def test_archives_give_every_payload_back(spark, scratch):
    big = "<p>é😀</p>" * 200
    pages = [None, "", "short", "short", big, big, big, "x" * 3_000_000, "a\r\n\r\nb", big + "1"]
    warc.archive_pages(table(spark, pages), f"{scratch}/a", DATE, pages_per_archive=3)
    rows = {int(r.record_id.rpartition(":")[2]): r for r in warc.read_archives(spark, f"{scratch}/a").collect()}
    assert len(rows) == len(pages)
    for i, page in enumerate(pages):
        payload, again = (page or "").encode(), i in (4, 5)
        assert rows[i].payload_digest == hashlib.sha1(payload).hexdigest() and rows[i].payload_bytes == len(payload)
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", "urn:page:6") if again else ("response", None))
        assert rows[i].payload == (None if again else payload)
    warc.archive_pages(table(spark, []), f"{scratch}/b", DATE)
    assert warc.read_archives(spark, f"{scratch}/b").count() == 0


RECORD = (b"WARC/1.1\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Type: resource\r\nWARC-Date: 2025-01-01T00:00:00Z\r\n"
          b"Content-Length: 5\r\n\r\nhello\r\n\r\n")


def test_records_are_checked():
    headers, block = warc.parse_record(RECORD)
    assert block == b"hello" and headers["warc-type"] == "resource"
    for old, new in ((b"Length: 5", b"Length: 6"), (b"Length: 5", b"Length: x"), (b"WARC/1.1", b"HTTP/1.1"),
                     (b"WARC-Type: resource\r\n", b""), (b"WARC-Type:", b"WARC-Type")):
        with pytest.raises(warc.ArchiveError):
            warc.parse_record(RECORD.replace(old, new))


def test_damaged_archives_are_refused():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    assert [r[0] for r in warc._records(frame + frame, "a")] == ["urn:x:1"] * 2
    for damaged in (frame[:-3], frame + b"junk in the archive", frame[:20] + b"\xff\xff" + frame[22:]):
        with pytest.raises(warc.ArchiveError):
            list(warc._records(damaged, "a"))


def test_main_text_of_pages_like_those_learned_from():
    pages = example_pages(200, seed=99)
    wrong = 0
    for page, text in zip(pages, learned_extractor().text(pages)):
        wanted = {" ".join(t.split()) for t in parse(page).text if MARK in t}
        wrong += wanted != set(text.split("\n\n"))
    assert wrong <= 6


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="home">
<div id="cookie-banner"><p>We use cookies to make this site better for you.</p><button>Ok</button></div>
<div class="site-header"><a href="/">My Site</a><ul class="mainNav"><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></div>
<div id="wrapper"><div class="post-content"><h1>Rain &amp; sun</h1>
<p>It rained  all&nbsp;day in the <a href="/x">north</a>, and the rivers rose by two metres before noon.
<p>Short.<br>Next line.</p><script>var a = "<p>no</p>";</script>
<div class="advertisement"><p>Buy our umbrellas today, they are very cheap.</p></div>
<ul><li>First point<li>Second point</ul>
<p>In the south the sun was out, and people went to the beach until the evening came.</p></div>
<div id="comments"><h3>2 comments</h3><div class="comment"><p>I liked this article a lot, thank you for writing it.</p></div></div>
<div class="sidebar"><h3>Popular</h3><ul><li><a href="/1">One thing</a></li><li><a href="/2">Other thing</a></li></ul></div></div>
<div class="footer">&copy; 2025 My Site. All rights reserved.</div></body></html>"""


def test_main_text_of_a_page_without_semantic_elements(spark):
    rows = extract_main_text(table(spark, [PAGE, None, "", "<", "<div>" * 20_000 + "deep", "<p <p <p"])).collect()
    rows = {r.page_id: r for r in rows}
    assert rows[0].text.split("\n\n") == [
        "Rain & sun", "It rained all day in the north, and the rivers rose by two metres before noon.", "Short. Next line.",
        "First point", "Second point", "In the south the sun was out, and people went to the beach until the evening came."]
    assert rows[0].n_chars == len(rows[0].text) and len(rows) == 6
    assert (rows[1].text, rows[2].text, rows[5].text) == ("", "", "")
    assert extract_main_text(table(spark, [])).collect() == []


SAID = "The council met on Monday and agreed to widen the road to the north, which floods every winter."
TOWNS = [f"Town number {i}" for i in range(10)]


# Made-up pages, written by hand.
@pytest.mark.parametrize("inside, blocks", [
    (f"<p>They did <ins>not</ins> agree, and the <label>vote</label> was put off until the week after.</p><p>{SAID}</p>",
     ["They did not agree, and the vote was put off until the week after.", SAID]),
    (f"<h1>Roads</h1><h2>How to</h2><p>{SAID}</p><h2>Results</h2><p>{SAID}</p><h3>Ten links</h3><ul>"
     + "".join(f'<li><a href="/{t}">{t}</a></li>' for t in TOWNS) + f"</ul><p>{SAID}</p>",
     ["Roads", "How to", SAID, "Results", SAID, "Ten links", *TOWNS, SAID]),
    (f"<!--><p>{SAID}</p><!---><p>{SAID}</p><!-- <p>no</p> -->", [SAID, SAID]),
    (f'<p>{SAID}</p><ins class="adsbygoogle">Buy shoes now</ins><p>{SAID}</p>', [SAID, SAID])])
def test_an_article_keeps_its_headlines_link_lists_and_insertions(inside, blocks):
    page = f'<html><body><nav><a href="/">Home</a> <a href="/n">News</a></nav><article>{inside}</article></body></html>'
    assert learned_extractor().text([page])[0].split("\n\n") == blocks


@pytest.mark.parametrize("page", [
    "<button><p>The article.</p>", "<div><svg></div><p>The article.</p>", "<object><p>The article.</p>",
    "<button><p>The article.</p><button>Ok</button>", "<svg><p>The article.</p><svg><text>x</text></svg>"])
def test_an_element_left_open_does_not_hide_the_rest_of_the_page(page):
    assert [t for t in parse(page).text if t] == ["The article."]


def test_scripts_left_open_take_the_rest_of_the_page():
    assert [t for t in parse("<p>Seen<script>var a = '<p>no</p>'").text if t] == ["Seen"]


def test_no_node_is_kept_without_its_parent():
    parent = [-1, 0, 1, 1, 0, 4]
    assert decode(parent, [0, -2, 1.5, 1, -3, 2]) == [0, 1, 2, 3]


def test_repeated_pages_and_pages_without_an_id_are_written_once_each(spark, scratch):
    from collections import Counter

    from tablesmith.llm import queries
    long = "x" * 2000
    # Made-up pages: two listed twice, two without an id.
    rows = [(1, "u", long), (1, "u", long), (5, "u", long), (5, "u", long), (None, "u", long), (None, "u", None), (7, "u", "short")]
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3).write.parquet(f"{scratch}/pages.parquet")
    found = Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in queries.archived_pages(spark, scratch).collect())
    assert found == {(1, "revisit", 5, 2000): 2, (5, "response", None, 2000): 2, (None, "response", None, 2000): 1,
                     (None, "response", None, 0): 1, (7, "response", None, 5): 1}
