import pytest

from alertlens.llm.page_text import main_texts, page_blocks


@pytest.mark.parametrize(
    "html, texts",
    [
        (None, []),
        ("", []),
        ("just <b>text</b>", ["just text"]),
        ("<head><title>t</title></head><body><nav>menu</nav><article><h1>A &amp; B</h1><p><b>one<br>two<p>three &#233;\n x</p></article><footer>f", ["A & B", "one two", "three é x"]),
        ('<main><p>a</p><div class="comments"><p>me first</p></div><form>mail <input></form><script>var t="</p>";</script><ul><li>b<li>c</ul></main>', ["a", "b", "c"]),
        ('<header>site</header><article><header><h1>title</h1></header>text<aside>more</aside></article><div class="ad">buy</div>', ["title", "text"]),
        ("<article><p>cut <i>off", ["cut off"]),
        ("<article><![if x]><p>a<!-- c --> b</p><p>  </p></article>", ["a b"]),
    ],
)
def test_blocks(html, texts):
    assert [b["text"] for b in page_blocks(html)] == texts


@pytest.mark.parametrize(
    "html, texts",
    [
        ('<html class="no-cookies"><body><div class="layout has-sidebar"><article><p>story</p></article></div><nav>menu</nav>', ["story"]),
        ('<div class="content-sidebar-wrap"><p>a long story</p></div><div class="sidebar">more</div>', ["a long story"]),
        ('<form action="/"><nav>menu</nav><p>a long story</p></form>', ["a long story"]),
        ('<div class="sidebar"><article><p>story</p></article></div><div class="ad">buy now, and buy more</div>', ["story"]),
        ('<article><h2 id="search">Search</h2><section id="related"><p>Others did less.</p></section><p>The rest of it is here.</p></article>', ["Search", "Others did less.", "The rest of it is here."]),
        ('<article><p>We look at it.</p><div class="social-impact">It is small.</div><div class="social-links">Tell all</div></article>', ["We look at it.", "It is small."]),
        ("<head><title>t</title><body><article>story</article>", ["story"]),
        ('<article></article><div class="ad">buy now</div>', []),
    ],
)
def test_marks_do_not_take_the_story(html, texts):
    assert [b["text"] for b in page_blocks(html)] == texts


@pytest.mark.parametrize("words", [1, 10, 10_000])
def test_what_stays_does_not_depend_on_the_length_of_the_story(words):
    story = "word " * words
    page = f'<nav>menu</nav><h1>Headline</h1><article><p>{story}</p><div class="ad">buy</div></article><footer>end</footer>'
    assert [b["text"] for b in page_blocks(page)] == ["Headline", story.strip()]
    cards = "<article>card one</article><article>card two</article>"
    assert [b["text"] for b in page_blocks(f"<div><p>{story}</p></div>{cards}")] == [story.strip(), "card one", "card two"]


def test_named_parts_of_articles_stay_unless_the_site_repeats_them(spark):
    page = '<article><p>Review {0}.</p><div class="product-menu">Dish {0}</div><div id="search">How we looked for {0}</div><label>Score {0}</label><div class="login-box">Log in now</div></article>'
    rows = [(i, f"http://one.example/{i}", page.format(i)) for i in range(12)]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Review {i}.\n\nDish {i}\n\nHow we looked for {i}\n\nScore {i}" for i in range(12))


def test_site_tree_removes_what_repeats(spark):
    page = '<body><div class="top">Welcome to our site</div><div class="story"><p>Story number {0} tells of {0} things.</p></div><div class="end">All rights reserved</div>'
    rows = [(i, f"http://one.example/{i}", page.format(i), "x") for i in range(30)]
    rows += [(100, "http://two.example/", page.format(7), "x"), (101, None, None, "x"), (102, "no url", "<p>kept</p>", "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in main_texts(df).collect()}
    assert all(found[i] == f"Story number {i} tells of {i} things." for i in range(30))
    assert found[100] == "Welcome to our site\n\nStory number 7 tells of 7 things.\n\nAll rights reserved"
    assert (found[101], found[102]) == ("", "kept")
    assert main_texts(df.limit(0)).count() == 0


def test_site_tree_judges_articles_too(spark):
    page = '<article><h1>Report {0}</h1><p>Item {0} was seen.</p><div class="box">Read this every day!</div></article>'
    copies = '<article><h1>One title</h1><p>One text.</p></article>'
    rows = [(i, f"http://one.example/{i}", page.format(i)) for i in range(12)]
    rows += [(100 + i, f"http://copies.example/{i}", copies) for i in range(12)]
    rows += [(200 + i, f"http://versions.example/{i}", copies.replace("</p>", "</p>" + "<p>Same words.</p>" * 3 + f"<p>{i}</p>")) for i in range(12)]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Report {i}\n\nItem {i} was seen." for i in range(12))
    assert all(found[100 + i] == "One title\n\nOne text." for i in range(12))
    assert len(found) == 36
