"""Main text of made-up pages."""

from __future__ import annotations

from tagloom.llm.html_extraction import Page, extract_pages

LONG = "The harbour was rebuilt after the flood, stone by stone. " * 5
FULL = f"""<!DOCTYPE html><html><head><title>Site &amp; more</title><style>p > a {{}}</style></head>
<body class="with-sidebar"><header><h1>Site name</h1></header><nav><ul><li>Home</ul></nav>
<script>if (a < b) document.write("<article>no</article>");</script>
<div class="cookie-notice">We use cookies</div><!-- <p>not this</p> -->
<div class="layout"><article class="post-17"><header><h2>A &lt;title&gt;</h2><p>By nobody</p></header>
<p title="a > b">First <b>bo</b>ld<br>line &amp;
 more<p>Second <a href=x>link</a>.<table><tr><td>cell<td>next</table>{LONG}<aside>Aside</aside>
<form>Name <input name=q></form><div hidden>secret</div><img alt="a hidden gem">last</article></div>
<section id="comments"><p>Nice text!</p></section><div class='sidebar'>Side</div><footer>&copy; 2020</footer>"""
TEXT = f"A <title> First bold line & more Second link. cell next {LONG}last"


def test_only_the_article_remains():
    page = Page(FULL)
    assert page.best()[0] == "div.layout/article.post-#"
    assert page.text(None) == " ".join(TEXT.split())


def test_broken_markup():
    for markup, text in [("", ""), ("a < b & c", "a < b & c"), ("<p>open <b>still", "open still"), ("x<!-- open", "x"),
                         ("<div class=\"ad>never closed", ""), ("<", "<"), ("</", "</"), ("<nav>menu<main>text</main>", "text"),
                         ("<script>only", ""), ("</div></div>text", "text"), ("<p a='" + "x" * 200_000, ""),
                         ("<div>" * 3000 + "deep", "deep"), ("<" * 50_000, "<" * 50_000)]:
        assert Page(markup).text(None) == text, markup[:40]


def test_pages_of_a_host_agree(spark):
    # Short texts beside a long unmarked promotion: alone, such a page would return both.
    def page(text):
        return f"<div class='c1'>Buy now, buy more, buy again.</div><div class='c2 n-{len(text)}'><p>{text}</p></div>"
    rows = [(i, f"https://News.example.org:80/{i}", page(LONG * 5), "x", "y") for i in range(4)]
    rows += [(10, "http://news.example.org?q=1", page("Short."), None, None), (10, "http://news.example.org?q=1", page("Short."), None, None),
             (11, "//news.example.org/other", "<section>Another layout</section>", None, None),
             (12, None, page("Short."), None, None), (None, None, None, None, None), (13, "not a url|", "", None, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, host string, path string")
    got = sorted(((r.page_id, r.text) for r in extract_pages(pages).collect()), key=str)
    own = "Buy now, buy more, buy again. Short."
    assert got == sorted([(i, (LONG * 5).strip()) for i in range(4)]
                         + [(10, "Short."), (10, "Short."), (11, "Another layout"), (12, own), (None, ""), (13, "")], key=str)
    assert extract_pages(pages.limit(0)).count() == 0
