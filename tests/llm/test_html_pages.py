"""Main text of pages written by hand, as the usual site software lays them out, and of broken pages."""

import time

import pytest

from millrace.llm import html_text

BLOG = """<html><head><title>My blog</title></head><body class="home single"><div id="page" class="site"><a class="skip-link" href="#content">Skip to content</a>
<header id="masthead" class="site-header"><div class="site-branding"><h1 class="site-title"><a href="/">Garden Notes</a></h1><p class="site-description">Just another weblog</p></div>
<nav id="site-navigation" class="main-navigation"><ul><li><a href="/">Home</a></li><li><a href="/about">About</a></li></ul></nav></header>
<div id="content" class="site-content"><main id="main" class="site-main"><article id="post-12" class="post type-post hentry">
<header class="entry-header"><h1 class="entry-title">How to prune a pear tree</h1></header>
<div class="entry-content"><p>Late winter is the best time.</p><svg class="i"/><p>Start with dead wood &amp; crossing branches, then step back and look at the whole tree before you go on.</p><ul><li>Sharp saw</li><li>Ladder</li></ul>
<div class="sharedaddy share-buttons"><h3>Share this</h3><a href="x">Twitter</a></div></div></article>
<div id="jp-relatedposts" class="related-posts"><h3>Related</h3><ul><li><a href="/a">Apple trees in spring</a></li></ul></div>
<div id="comments" class="comments-area"><h2>2 thoughts</h2><ol><li class="comment"><p>Great advice, I will try this in my own garden next week.</p></li></ol></div></main>
<aside id="secondary" class="widget-area"><section class="widget"><h2>Archives</h2><p>March</p></section></aside></div>
<footer id="colophon" class="site-footer"><div class="site-info"><a href="/">Powered by BlogWare</a></div></footer></div></body></html>"""

NEWS = """<body><div class="topbar"><p>Sign in</p></div><div class="container"><div class="row"><div class="col-8"><h1 class="headline">Bridge reopens after repairs</h1><div class="story-body"><p>The bridge reopened on Monday.</p><p>Traffic had been diverted for six weeks while the deck was replaced by engineers.</p><div class="advert">Cheap flights</div><p>"It is safe," said the mayor.</p></div></div><div class="col-4 sidebar"><h3>Most read</h3><ul><li><a href=x>Other story</a></li></ul></div></div></div><div class="newsletter-signup"><form><p>Get our newsletter</p></form></div><footer><p>© 2026 The Paper</p></footer></body>"""

MANUAL = """<body><nav class="sidebar"><a href=1>Install</a><a href=2>Usage</a></nav><main><h1>Install</h1><p>Run the installer.</p><select-box>Choose</select-box><pre>make install</pre><object-view>Diagram text</object-view><h2>Next steps</h2><p>Read the guide.</p></main><footer>Built with DocTool</footer></body>"""

MAIN_TEXTS = [
    (BLOG, 'How to prune a pear tree Late winter is the best time. Start with dead wood & crossing '
     'branches, then step back and look at the whole tree before you go on. Sharp saw Ladder'),
    (NEWS, 'Bridge reopens after repairs The bridge reopened on Monday. Traffic had been diverted for six '
     'weeks while the deck was replaced by engineers. "It is safe," said the mayor.'),
    (MANUAL, 'Install Run the installer. Choose make install Diagram text Next steps Read the guide.'),
]


@pytest.fixture(scope="module")
def page_model():
    return html_text.train(html_text.example_pages())


@pytest.mark.parametrize("page, text", MAIN_TEXTS, ids=["blog", "news", "manual"])
def test_hand_written_pages(page_model, page, text):
    assert html_text.main_text(page, page_model) == text


@pytest.mark.parametrize("piece", ["<a ", '<a "', '<a x=">" ', "<p title='", "<svg>", "<div>a", "</x>", "<!--", "< "])
def test_broken_pages_take_time_in_proportion(page_model, piece):
    start = time.monotonic()
    html_text.main_text(piece * (1_000_000 // len(piece)), page_model)
    assert time.monotonic() - start < 60


def test_tags_that_do_not_hide_text():
    def texts(page):
        return [block.text for block in html_text.blocks(page)]

    assert texts('<svg class="i"/>a<select>b</select><select-box>c</select-box><object-view>d<p>e') == ["a", "c", "d", "e"]
    assert texts("a<object>b<p>c") == ["ab", "c"]  # never closed
    assert texts('<p title="a > b">c</p><p title="d>e<p>f') == ["c", "e", "f"]


def test_through_spark(spark, page_model):
    rows = [(1, BLOG, "x"), (1, BLOG, None), (2, None, None), (3, "", None)]
    pages = spark.createDataFrame(rows, "page_id int, html string, text string")
    found = pages.select("page_id", html_text.extracted(pages.html, page_model).alias("found")).collect()
    assert [(r.page_id, r.found) for r in found] == [(1, MAIN_TEXTS[0][1])] * 2 + [(2, ""), (3, "")]
    assert pages.limit(0).select(html_text.extracted(pages.html, page_model)).count() == 0
