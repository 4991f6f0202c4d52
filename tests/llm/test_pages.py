"""Main text of pages, and archives of pages read back."""

from __future__ import annotations

import hashlib

from marquee.llm.templates import extract_main_text, main_text, template_places
from marquee.llm.warc import archived_pages, mark_revisits, read_chunks, write_archives

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><script>var t="<p>no</p>";</script>
<div class="cookie-notice">Cookies!</div><article><h1>Caf&eacute;  &amp;\n tea</h1><p>One <b>bold</b> word<p>Two<br>lines
<form><p>Join us</p></form></article><div id="comments"><p>Nice read</p></div><aside>More</aside><footer>&copy; us</footer>"""


def test_article_without_surroundings():
    assert main_text(PAGE) == "Café & tea\nOne bold word\nTwo lines"


def test_wrappers_keep_their_article():
    # Made-up pages.
    for name in ("has-sidebar", "elementor-widget", "widget", "search-page"):
        page = f"<body><div class='{name}'><article><p>Story</p><div class=share>Share</div></article><div id=comments><article>Nice</article></div></div>"
        assert main_text(page) == "Story"
    assert main_text("<div class=widget><main>Story</main></div><div class=sidebar><article>Teaser</article></div>") == "Story"
    assert main_text("<div class=has-sidebar><p>Story</p></div>") == "Story"


def test_template_of_a_host_goes_where_no_article_is_marked(spark):
    # Made-up pages whose repeated parts carry no telling names.
    body = "<body><div class=x1>Our shop</div><div class=x2><p>Story {0}</p><p>End {0}</p></div><div class=x3>Call us today</div>"
    rows = [(i, f"http://h.example/{i}", body.format(i)) for i in range(12)]
    rows += [(20, "http://other.example/", body.format(20)), (21, None, None), (22, "", "<p>unclosed &amp"), (23, "x", "<div class='a")]
    found = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == ("Story 3\nEnd 3", 13)
    assert found[20][0] == "Our shop\nStory 20\nEnd 20\nCall us today"
    assert found[21] == ("", 0)
    assert found[22][0] == "unclosed &"
    assert len(found) == len(rows)


def test_articles_among_comments_and_teasers():
    # Made-up pages.
    assert main_text("<div data-x=it's><p>Whole story</p></div><p>it's more</p>") == "Whole story\nit's more"
    assert main_text("<div><p>Story</p></div><article class='comment'><p>Nice</p></article>") == "Story"
    assert main_text("<article><p>Teaser</p></article><div><p>The post itself</p></div>") == "The post itself"
    parts = "<p>A</p><div class=search>B</div><div class='share-price'>12</div><div class='post-share-buttons'>Share</div>"
    assert main_text(f"<article>{parts}</article>") == "A\nB\n12"


def test_template_reaches_into_main_elements(spark):
    # Made-up pages: a repeated line goes, a paragraph that two pages share and an article copied all over its host stay.
    page = "<main><p>Story {0}</p><p>{1}</p><p>Call us today</p><p>End {0}</p></main>"
    rows = [(i, f"http://h.example/{i}", page.format(i, "Both" if i < 2 else f"Own {i}")) for i in range(12)]
    copied = "A paragraph that every copy of this article holds without a change. " * 6
    rows += [(i, f"http://copies.example/{i}", f"<article><p>{copied}</p><p>Copy {i}</p></article>") for i in range(20, 32)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "Story 1\nBoth\nEnd 1"
    assert found[5] == "Story 5\nOwn 5\nEnd 5"
    assert found[25] == f"{copied.strip()}\nCopy 25"


def test_classes_out_of_order_or_across_slots_are_no_template():
    tokens = [1, 5, 2, 6, 3]
    assert template_places(tokens, [[1, 2, 3]]) == {0, 2, 4}
    assert template_places(tokens, [[2, 1]]) == set()
    assert template_places(tokens, [[1, 2], [5, 6]]) == {0, 2}  # these two cross
    assert template_places(tokens, [[1, 3], [5, 2]]) == {0, 1, 2, 4}
    assert template_places(tokens, [[1, 9]]) == set()


def test_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_archives_give_back_every_payload(spark, scratch_dir):
    long = "é\r\n\r\n" * 400_000 + "\r\n"
    texts = [long, None, "x\r\n", "\r\n\r\n" * 300, long, "", "y" * 999, "y" * 999, "z" * 1000, "z" * 1000]
    pages = spark.createDataFrame([(i, f"http://e/{i}", t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    pages.write.parquet(f"{scratch_dir}/pages.parquet")
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archived_pages(spark, scratch_dir).collect()}
    for i, text in enumerate(texts):
        body = (text or "").encode()
        refers_to = {0: 4, 8: 9}.get(i)
        kind = "response" if refers_to is None else "revisit"
        assert found[i] == (len(body), hashlib.sha1(body).hexdigest(), kind, refers_to)

    write_archives(mark_revisits(pages), f"{scratch_dir}/warc", chunk=100_000)
    chunks = read_chunks(spark, f"{scratch_dir}/warc").where("record_id = '<urn:page:4>'").orderBy("chunk_number").collect()
    assert len(chunks) > 10
    assert b"".join(c.chunk for c in chunks).decode() == long
    assert [c.last for c in chunks] == [False] * (len(chunks) - 1) + [True]
