import base64
import hashlib

import pytest

from reviewlens.llm import extraction, warc
from reviewlens.session import work_dir

SCHEMA = "page_id long, url string, html string, text string, response string"
# Pages made up for the test.
PAGES = [
    (3, "http://a.example/x", "<p>same</p>", "t", None),
    (1, "http://a.example/y\nz", "<p>same</p>", None, "r"),
    (2, None, None, None, None),
    (4, "http://b.example", "", "t", "r"),
    (5, "http://b.example/é", "été \r\n\r\n WARC/1.1", "t", "r"),
]


def test_archives_round_trip(spark):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    rows = {r["page_id"]: r for r in warc.archive_pages(spark, pages, work_dir(spark, "t")).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in rows.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("revisit", 2), 5: ("response", None)}
    for page_id, _, html, _, _ in PAGES:
        payload = (html or "").encode()
        assert rows[page_id]["payload_bytes"] == len(payload)
        assert rows[page_id]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[page_id]["requests"] == rows[page_id]["metadata_records"] == 1
    assert warc.archive_pages(spark, pages.limit(0), work_dir(spark, "t")).count() == 0


def test_pages_without_an_id_of_their_own_have_one_request_each(spark):
    rows = [(None, f"http://a.example/{i % 7}", f"page {i}") for i in range(40)] + [(5, f"http://a.example/{i % 3}", "same") for i in range(9)]
    found = warc.archive_pages(spark, spark.createDataFrame(rows, "page_id long, url string, html string"), work_dir(spark, "t")).collect()
    assert len(found) == len(rows) and sorted(r["page_id"] or 0 for r in found) == [0] * 40 + [5] * 9
    assert {(r["requests"], r["metadata_records"]) for r in found} == {(1, 1)}


def test_captures_keep_their_bodies(spark):
    folder = work_dir(spark, "t")
    captures = spark.createDataFrame([("urn:page:1", "http://a.example/", bytearray(b"a\r\n\r\nb"), None)],
                                     "capture_id string, uri string, payload binary, original_id string")
    row, = warc.assemble_captures(warc.read_records(warc.write_archives(captures, folder), folder)).collect()
    assert bytes(row["response"]["body"]) == b"a\r\n\r\nb"
    assert row["requests"][0]["body"].startswith(b"GET / HTTP/1.1")


def page(title, *paragraphs):
    body = "".join(f"<p>{p}" for p in paragraphs)
    return (f"<html><head><title>{title}</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=/>{title}</a></ul></nav>"
            f"<div class='ad'>Buy {title}</div><div><h1>{title}</h1>{body}<p>Thank you for reading our paper.</p></div>"
            f"<section id=comments><p>First!</p></section><footer>&copy; {title}</footer></body></html>")


def test_varying_text_is_content_and_constant_text_is_template():
    pages = [page(f"Title {i}", f"Some <b>bold</b>\n text &amp; {i}.", *(f"More {i}-{j}" for j in range(i % 4))) for i in range(12)]
    assert extraction.extract(pages) == [
        "\n\n".join([f"Title {i}", f"Some bold text & {i}.", *(f"More {i}-{j}" for j in range(i % 4))]) for i in range(12)]


def test_empty_pages_do_not_hide_the_template():
    pages = [""] * 3 + [page(f"Title {i}", f"Text {i}.") for i in range(12)]
    assert extraction.extract(pages) == [""] * 3 + [f"Title {i}\n\nText {i}." for i in range(12)]


def test_copies_of_one_page_keep_their_text():
    assert set(extraction.extract([page("A", "b")] * 20)) == {"A\n\nb\n\nThank you for reading our paper."}


@pytest.mark.parametrize("html, want", [
    ('<article><h1>T</h1><span class="comments-link">3</span><p>one</p><p>two</p></article>', "T\n\none\n\ntwo"),
    ('<p>a <a class="share">b</a> c</p>', "a c"),
    ('<p>a<sup class="comment">1</sup>, <b>b</b></p>', "a, b"),
    ('<p>a <span class="share"><span>x</span> y</span> c</p>', "a c"),
    ('<p>a <span class="share">x<p>never closed</p>', "a\n\nnever closed"),
    ('a <i class="share">x</i><hr>b', "a\n\nb")])
def test_text_after_an_inline_part_beside_the_article_stays(html, want):
    assert extraction.extract([html]) == [want]


@pytest.mark.parametrize("start, end", [
    ('<div class="site right-sidebar">', "</div>"), ('<html class="no-sidebar"><body>', "</body></html>"),
    ("<form action=/><div id=page>", "</div></form>"), ('<form><div class="social no-sidebar">', "</div></form>")])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_wrappers_named_like_asides_keep_the_article(start, end, tag):
    beside = '<nav>Home News Contact</nav><div class="share">Share it</div>'
    html = f"{start}{beside}<{tag}><h1>Title</h1><p>The first paragraph.</p><p>The second one.</p></{tag}>{end}"
    assert extraction.extract([html]) == ["Title\n\nThe first paragraph.\n\nThe second one."]


def test_teasers_and_comments_stay_beside_the_article():
    html = ("<article><h1>Title</h1><p>A paragraph of the article.</p></article><div class=related><article>Read on</article></div>"
            "<div id=comments><article>First!</article><article>I agree.</article></div>")
    assert extraction.extract([html]) == ["Title\n\nA paragraph of the article."]


STORY = "A long paragraph of the story, as newspapers print them every day. " * 4


@pytest.mark.parametrize("html, want", [
    (f'<div class="post-body"><p>{STORY}</p></div><div class="related-posts"><article>Read on</article></div>', STORY.strip()),
    (f"<main><h1>Title</h1></main><div><p>{STORY}</p></div>", f"Title\n\n{STORY.strip()}"),
    ('<article><p>One.</p><section class="related-work"><p>Two.</p></section><div class="ad-hoc">Three.</div></article>', "One.\n\nTwo.\n\nThree."),
    ('<article><p>One.</p></article><div class="site-footer">Us</div><div class="cookie-notice-2">Yes?</div>', "One.")])
def test_articles_outside_article_elements_stay(html, want):
    assert extraction.extract([html]) == [want]


def test_a_host_of_four_pages_loses_its_template():
    assert extraction.extract([page(f"Title {i}", f"Text {i}.") for i in range(4)]) == [f"Title {i}\n\nText {i}." for i in range(4)]


def test_odd_pages(spark):
    rows = [*PAGES, (6, "http://c.example/", "<div>" * 5000 + "deep", None, None), (7, "x", "a < b <a href='", None, None), (7, "x", "<script>never closed", None, None)]
    found = extraction.extract_pages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["page_id"], r["text"]) for r in found) == [
        (1, "same"), (2, ""), (3, "same"), (4, ""), (5, "été WARC/1.1"), (6, "deep"), (7, ""), (7, "a < b <a href='")]
    assert extraction.extract_pages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_all_pages_of_a_large_host_lose_its_template(spark):
    rows = [(i, f"http://a.example/{i}", page(f"Title {i}", f"Text {i}.")) for i in range(260)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for parts in (1, 90):
        found = extraction.extract_pages(pages.repartition(parts)).collect()
        assert {r["page_id"]: r["text"] for r in found} == {i: f"Title {i}\n\nText {i}." for i in range(260)}
