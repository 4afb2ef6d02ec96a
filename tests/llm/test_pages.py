"""Web archives and page texts over small made-up pages."""

import base64
import hashlib

import pytest

from lineforge.llm import warc
from lineforge.llm.html_text import extract_text, page_lines, shared_lines
from lineforge.llm.warc import read_archive, with_first_copies, write_archive

# Made-up pages: copies, null parts, a url with a line end, a record start inside a page.
PAGES = [(3, "http://a/x", "<p>one"), (1, "http://a/\r\ny", "<p>one"), (2, None, None), (5, "http://a/z", ""), (4, "u", "é\r\n\r\nWARC/1.1\r\n")]


def test_archive_round_trip_and_pushed_conditions(spark, tmp_path):
    path = f"{tmp_path}/archive"
    write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path)
    rows = {r.record_id: r for r in read_archive(spark, path).collect()}
    assert len(rows) == 5
    for page_id, _, html in PAGES:
        row, data = rows[f"<urn:page:{page_id}>"], (html or "").encode()
        assert row.payload_length == len(data)
        assert row.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row.record_type == ("revisit" if page_id in (3, 5) else "response")
        assert row.payload is None if row.record_type == "revisit" else bytes(row.payload) == data
    revisits = read_archive(spark, path, payloads=False).where("record_type = 'revisit'")
    assert {r.refers_to for r in revisits.collect()} == {"<urn:page:1>", "<urn:page:2>"}


@pytest.mark.parametrize("broadcast_bytes, slots", [("10m", 1 << 20), ("-1", 1 << 20), ("-1", 1), ("-1", 5)])
def test_only_pages_with_copies_are_shuffled(spark, monkeypatch, broadcast_bytes, slots):
    # Made-up pages: some single, some with one copy, some with many, and one that repeats with its id.
    rows = [(i, f"http://a/{i}", f"<p>page {i if i % 3 else i % 12}") for i in range(60)] + [(1, "http://a/1", "<p>page 1")]
    monkeypatch.setattr(warc, "COPY_SLOTS", slots)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    try:
        found = with_first_copies(spark.createDataFrame(rows, "page_id long, url string, html string"))
        singles, copied = found._jdf.queryExecution().executedPlan().toString().split("LeftAnti")[-1].split("BroadcastExchange", 1)
        got = sorted((r.page_id, r.url, r.html, r.first_id) for r in found.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in singles
    assert ("hashpartitioning(digest" in copied) == (broadcast_bytes == "-1")
    first = {html: min(i for i, _, h in rows if h == html) for _, _, html in rows}
    assert got == sorted((i, url, html, None if first[html] == i else first[html]) for i, url, html in rows)


def test_article_text_and_template_lines(spark):
    rows = [
        (1, "http://h/a/1", "<nav>menu</nav><article><h1>T</h1><p>a <b>b</b>old<br>c&amp;d</article><footer>f</footer>"),
        (2, "http://h/b/1", "<div>Welcome</div><p>first story</p><div class='cookie-notice'>ok?</div><p>Imprint</p>"),
        (3, "http://h/b/2", "<div>Welcome</div><p>second story</p><p>Imprint</p>"),
        (4, None, None), (5, "not a url", "")]
    texts = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert texts == {1: "T a bold c&d", 2: "first story", 3: "second story", 4: "", 5: ""}


STORY = "A made-up story that is long enough to be the main text of its page."


@pytest.mark.parametrize("html, text", [
    (f"<article class='post tag-social'><p>{STORY}</article>", STORY),
    (f"<nav>menu</nav><main class='with-sidebar'><p>{STORY}</p><div class='sidebar'>more</div></main>", STORY),
    (f"<div class='social-page'><article>{STORY}</article></div>", STORY),
    (f"<p class='ad'>buy<p>{STORY}", STORY),
    (f"<ul><li class='share'>tell<li>{STORY}</ul>", STORY),
    (f"<header>Site</header><article><header><h1>Title</h1></header><p>{STORY}</p></article>", f"Title {STORY}"),
    (f"<form action='/'><nav>menu</nav><div>{STORY}</div></form>", STORY),
    (f"<div>{STORY * 4}</div><article>Read next</article>", f"{STORY * 4} Read next"),
    (f"<article>{STORY}</article><section id='comments'><article class='comment'>First!</article></section>", STORY),
    (f"<article><p>{STORY}</p><form>Your name</form><aside>box</aside></article>", STORY), ("<p>", ""), ("", "")])
def test_articles_survive_names_wrappers_and_missing_end_tags(html, text):
    assert " ".join(line for line, _ in page_lines(html)) == text


def test_empty_tables_of_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archive(pages, f"{tmp_path}/archive")
    assert read_archive(spark, f"{tmp_path}/archive").count() == 0
    assert extract_text(pages).count() == 0


def test_copies_and_task_edges_lose_template_lines(spark):
    # Made-up pages: three copies under one path, and others that spread over several tasks.
    rows = [(i, "http://h/a", "<div>Menu</div><p>copied story</p>") for i in range(3)]
    rows += [(i, f"http://h/b/{i}", f"<div>Menu</div><p>story {i}</p>") for i in range(3, 12)]
    texts = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {i: "copied story" if i < 3 else f"story {i}" for i in range(12)}


def test_marked_articles_are_compared_and_keep_shared_sentences(spark):
    # Made-up pages: long template text outside short articles that share a sentence, and a teaser beside a story.
    terms = f"<div>{'Terms of use of this site. ' * 20}</div>"
    rows = [(i, f"http://h/a/{i}", f"{terms}<article><p>story {i}</p><p>A shared sentence.</p></article>") for i in range(6)]
    rows += [(i, f"http://i/a/{i}", f"{terms}<p>{f'long story {i} ' * 9}</p><article>Next: {i}</article>") for i in range(6, 9)]
    texts = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {i: f"story {i} A shared sentence." if i < 6 else f"{f'long story {i} ' * 9}Next: {i}" for i in range(9)}


def test_shared_lines_are_a_longest_common_subsequence():
    assert len(shared_lines(list("abcbdab"), list("bdcaba"))) == 4
    assert shared_lines([], ["a"]) == set()
