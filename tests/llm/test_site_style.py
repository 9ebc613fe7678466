import html
import re

from quarry.llm import jobs
from quarry.llm.site_style import extract_main_text, page_blocks


def plain_article(page):
    """What the article element holds, for pages built like the stored ones."""
    article = re.search(r"<article>(.*?)</article>", page or "", re.DOTALL)
    parts = re.split(r"</?(?:p|h1|br)>", article[1]) if article else []
    blocks = [re.sub(r"\s+", " ", html.unescape(re.sub(r"<[^>]*>", "", p))).strip() for p in parts]
    return "\n".join(b for b in blocks if b)


def test_stored_pages(spark, sf001):
    pages = {r.page_id: r for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    found = jobs.page_texts(spark, sf001).collect()
    assert {(r.page_id, r.url, r.text, r.n_chars) for r in found} == {
        (i, p.url, plain_article(p.html), len(plain_article(p.html))) for i, p in pages.items()
    }


def test_markup():
    page = """<html><head><title>no</title></head><body><header>no</header><div class="cookie-notice"><p>no</div>
      <main><h1>A &amp; B&#33;</h1><p>one <b>bold</b>
      word<p>two<ul><li>x<li>y</ul><form><p>no</form><table><tr><td>c<td>d</table>tail</main>
      <section id="comments"><p>no</p></section><script>if (a < b) "<p>no</p>"</script></body></html>"""
    assert [t for _, t in page_blocks(page)] == ["A & B!", "one bold word", "two", "x", "y", "c", "d", "tail"]


def test_layout_classes_do_not_hide_the_article():
    for page in (
        "<main class='site-content no-sidebar'><p>text</main>",
        "<div class='content has-sidebar'><p>text</div>",
        "<article class='post comments-open'><p>text</article>",
        "<article class='post share'><p>text</article>",
        "<div class='page header-fixed'><p>text<div id='sidebar-left'><article></article></div></div>",
        "<article><p>text</article><section id='comments'><article><p>no</article></section>",
        "<div class='sidebar sidebar-open'><p>no</div><div class='menu--open'>no</div><main>text</main>",
        "<div hidden><main>no</main></div><p>text",
    ):
        assert [t for _, t in page_blocks(f"<html><body>{page}</body></html>")] == ["text"], page


def test_branches_that_a_host_repeats_are_cut(spark):
    body = "<html><body><div class=top><p>Same on all pages</div><div class=text><p>Story {0}<p>Shared line</div></body></html>"
    rows = [(i, "http://a.example/x", body.format(i)) for i in range(30)]
    rows += [(100 + i, "http://copies.example/x", body.format(0)) for i in range(30)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string"), ["page_id"]).collect()}
    assert all(found[i] == f"Story {i}\nShared line" for i in range(30))
    assert found[100] == "Same on all pages\nStory 0\nShared line"


def test_small_hosts(spark):
    body = "<html><body><div class=top><p>Same on all pages</div><div class=text><p>Story {0}</div><div class=end>{1}</div></body></html>"
    rows = [(n * 10 + i, f"http://h{n}.example/{i}", body.format(i, "rare" if i else "other")) for n in (1, 2, 3, 7) for i in range(n)]
    rows += [(100 + i, "http://copies.example/x", f"<script>{i}</script>" + body.format(0, "end")) for i in range(7)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string"), ["page_id"]).collect()}
    assert found.pop(10) == "Same on all pages\nStory 0\nother"
    assert all(found.pop(100 + i) == "Same on all pages\nStory 0\nend" for i in range(7))
    assert found == {n * 10 + i: f"Story {i}\n{'rare' if i else 'other'}" for n in (2, 3, 7) for i in range(n)}


def test_odd_rows(spark):
    rows = [(1, None, None), (1, None, ""), (2, "bad url", "plain"), (None, "//h/x", "<p>a<p " * 50), (3, "http://h", "<div>" * 3000 + "deep")]
    pages = spark.createDataFrame([(*r, 5) for r in rows], "page_id int, url string, html string, host int")
    found = sorted((str(r.page_id), r.text) for r in extract_main_text(pages, ["page_id", "host"]).collect())
    assert found[:3] == [("1", ""), ("1", ""), ("2", "plain")] and found[3] == ("3", "deep")
    assert extract_main_text(pages.limit(0), ["page_id"]).count() == 0


def test_malformed_and_deeply_nested_pages(spark):
    pages = ["<p>a<![foo[b]]><p>c", "<p>a<![ x", "<p>a<!><![CDATA[x]]><p>c", "<b>" * 100_000 + "a", "<div>x" * 100_000, "<span>" * 100_000 + "<h1>x" * 1000]
    rows = spark.createDataFrame([(i, "http://odd.example/", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(rows, ["page_id"]).collect()}
    assert found[0] == found[2] == "a\nc" and found[1].startswith("a") and found[3] == "a"
    assert found[4] == "\n".join("x" * 100_000) and found[5] == "\n".join("x" * 1000)
