"""Archives, page texts and quotes on small made-up tables."""

import gzip
import time

import pytest

from quarry.llm import quotes, warc, wrappers

PAGE = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><div id=cookie-notice>We use cookies</div>
<nav><ul><li>a<li>b</ul></nav><main><article class="post"><h1>Ti<b>t</b>le &amp; co</h1><p>One<br>two
 three<p>Four<form><input>name</form><script>x("</p>")</script></article>
<section class="comments"><p>first!</section></main><footer>f</footer></body></html>"""


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(1, "http://h.example/1", PAGE, None), (2, "http://h.example/2", PAGE.replace("Four", "Five"), "x"), (3, None, None, "x"),
            (4, "", "", "x"), (5, "http://h.example/1", PAGE, "x"), (6, "no address", "a\r\n\r\nWARC/1.1 é", "x")]
    return spark.createDataFrame(rows, "page_id long, url string, html string, text string").cache()


def test_page_texts(pages):
    got = {r.page_id: (r.text, r.n_chars) for r in wrappers.page_texts(pages).collect()}
    first = "Title & co\nOne two three\nFour"
    want = [first, first.replace("Four", "Five"), "", "", first, "a WARC/1.1 é"]
    assert got == {i + 1: (text, len(text)) for i, text in enumerate(want)}


def test_open_heads_and_empty_drawings_hide_no_text():
    page = "<head><title>T</title><meta charset=utf-8><body><p>One<svg class=x /><p>Two<svg><text>no</text></svg>"
    assert [text for _, text in wrappers.blocks(page)] == ["One", "Two"]


@pytest.mark.parametrize("page, want", [
    ("<div class='content no-sidebar'><p>One</div><div id=cookie-notice>no</div>", ["One"]),
    ("<div class=widget><article><p>One</article></div><p>Two<div class=comments><article>no</article></div>", ["One", "Two"]),
    ("<div class=related><article>no</article></div><article class=has-comments>One</article>", ["One"])])
def test_names_hide_only_what_they_mark(page, want):
    paths = wrappers.article_paths(wrappers.wrapper_of(page))
    assert [text for path, text in wrappers.blocks(page) if path in paths] == want


@pytest.mark.parametrize("n", [9, 12])
def test_articles_keep_what_all_pages_share(spark, n):
    page = "<div>Home</div><main><h1>Title {0}</h1><h2>Summary</h2><p>Text {0}<p>Thanks for reading<h2>References</h2></main>"
    rows = spark.createDataFrame([(i, "http://h.example/", page.format(i)) for i in range(n)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in wrappers.page_texts(rows).collect()} == {
        i: f"Title {i}\nSummary\nText {i}\nThanks for reading\nReferences" for i in range(n)}


def test_the_wrapper_finds_articles_that_no_element_names(spark):
    page = "<div><div>Home</div><div>About us</div></div><div><h1>Title {0}</h1><h2>Summary</h2><div>Text {0}</div><div>More {0}</div></div><div>Imprint</div>"
    rows = spark.createDataFrame([(i, "http://h.example/", page.format(i)) for i in range(12)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in wrappers.page_texts(rows).collect()} == {
        i: f"Title {i}\nSummary\nText {i}\nMore {i}" for i in range(12)}


@pytest.mark.parametrize("page, want", [
    ("<p title=it's>One<p title='a>b' class=\"x\">Two", ["One", "Two"]), ("<p a='>One</p><p>Two", ["One", "Two"]),
    ("a < b<p>c <3", ["a < b", "c <3"]), ("One<p", ["One<p"]), ("<!doctype html><?x y?><p>One<!-- no <p>Two", ["One"])])
def test_odd_markup(page, want):
    assert [text for _, text in wrappers.blocks(page)] == want


@pytest.mark.parametrize("unit", ["<p a='b", "<p a=\">\" ", "<div>x", "<div><section>x</p>", "<h2>a</h2><p>b</p>", "<!", "<script", "x<b>"])
def test_pages_of_megabytes_take_seconds(unit):
    page = "<p>start</p>" + unit * ((3 << 20) // len(unit))
    begin = time.process_time()
    wrapper = wrappers.wrapper_of(page)
    assert wrappers.align(wrapper, wrapper) and time.process_time() - begin < 40


def test_wrappers_join_optional_and_repeated_parts():
    a, b = (wrappers.wrapper_of(x) for x in ("<h1>a</h1><p>b<p>c", "<h1>a</h1><h2>n</h2><p>d"))
    got = [(p.path, p.repeated, p.optional, p.text is None) for p in wrappers.align(a, b)]
    assert got == [("h1", False, False, False), ("h2", False, True, False), ("p", True, False, True)]


def test_archives_are_read_back(pages, tmp_path):
    got = {r.page_id: r for r in warc.archived_pages(pages, str(tmp_path / "w")).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: 5, 2: None, 3: 4, 4: None, 5: None, 6: None}
    assert got[1].payload_digest == got[5].payload_digest and got[1].payload_bytes == len(PAGE.encode())
    assert got[4].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and got[6].payload_bytes == 16
    captures = warc.captures(warc.read_records(pages.sparkSession, str(tmp_path / "w")))
    assert captures.where("request IS NULL OR metadata IS NULL").isEmpty()


def test_archives_are_bounded_by_bytes_and_complete(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 1 << 20)
    texts = {i: f"{i} " * 6000 for i in range(10, 90)} | {1: "long é " * 700_000, 2: "x" * 400_000, 3: "y" * 500_000, 4: "z" * 500_000}
    rows = spark.createDataFrame([(i, "http://h.example/", text) for i, text in texts.items()], "page_id long, url string, html string")
    got = warc.archived_pages(rows.coalesce(1), str(tmp_path / "w")).collect()
    assert {r.page_id: r.payload_bytes for r in got} == {i: len(text.encode()) for i, text in texts.items()}
    for file in (tmp_path / "w").rglob("*.gz"):
        content = gzip.decompress(file.read_bytes())
        captures = content.count(b"WARC-Type: response")
        assert captures == 1 or len(content) < 1.2 * (1 << 20)
        assert content.count(b"WARC-Date: 20") == content.count(b"Content-Type: application/") == 3 * captures


def test_no_pages(pages, tmp_path):
    none = pages.limit(0)
    assert wrappers.page_texts(none).isEmpty() and warc.archived_pages(none, str(tmp_path / "none")).isEmpty()


def test_replies_follow_what_they_quote(spark):
    rows = [(1, 0, "user", "How are you?\nFine day.", None), (1, 1, "bot", "> how  are you?\nGood.", None),
            (1, 2, "user", "Unrelated", None), (1, 3, "user", ">> How are you?\n> Good.\nGlad to hear.", None),
            (1, 4, None, "> never said\n", None), (2, 0, "user", None, None), (2, 0, "user", "> Good.", None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, thread string")
    got = [(r.conv_id, r.thread, r.turn, r.reply_to, r.depth, r.text) for r in quotes.conversations(messages).collect()]
    assert got == [(1, 0, 0, None, 0, "How are you?\nFine day."), (1, 0, 1, 0, 1, "Good."), (1, 0, 3, 1, 2, "Glad to hear."),
                   (1, 2, 2, None, 0, "Unrelated"), (1, 4, 4, None, 0, ""), (2, 0, 0, None, 0, ""), (2, 0, 0, None, 0, "")]
    assert quotes.conversations(messages.limit(0)).isEmpty()
