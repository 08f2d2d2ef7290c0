"""Main text of made-up pages with many kinds of surroundings."""

from html import unescape
import re

from stratocast.llm.main_text import extract, learn_weights, main_text, page_texts

ARTICLE = "<h1>Rain &amp; wind</h1><p>It  rained\n all <b>day</b> long, and the wind blew hard.<p>Then it&nbsp;stopped.<br>Birds sang &lt;loudly&gt;.</p><ul><li>first point of note</li><li>second</li></ul>"
TEXT = "Rain & wind\nIt rained all day long, and the wind blew hard.\nThen it stopped. Birds sang <loudly>.\nfirst point of note\nsecond"
BEFORE = '<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li><a href="/">Home page</a></li></ul></nav><div class="ad">Buy now cheap</div>'
AFTER = '<aside>More to read</aside><form><label>Mail</label><input></form><div id="comments"><p>Great post, thanks for it all!</p></div><footer>&copy; us</footer></body></html>'


def test_surroundings_are_left_out():
    for inner in (f"<article>{ARTICLE}</article>", f"<main><article>{ARTICLE}</article></main>", f"<div class='content'>{ARTICLE}</div>"):
        assert main_text(BEFORE + inner + AFTER, {}) == TEXT
    nested = ARTICLE.replace("<ul>", '<div class="cookie-notice">We use cookies</div><script>var t="</p>"</script><!-- <p>no</p> --><section class="comments"><p>First!</p></section><ul>')
    assert main_text(f"{BEFORE}<article>{nested}</article>{AFTER}", {}) == TEXT


def test_learned_weights_find_the_article_on_unusual_pages(spark, mid_dir):
    weights = learn_weights(spark.read.parquet(f"{mid_dir}/pages.parquet"))
    body = "".join(f"<p>Paragraph {i} tells at some length how the rain came down on the hills.</p>" for i in range(5))
    text = re.sub("<p>(.*?)</p>", r"\1\n", body).strip()
    teaser = "<article><h2>Also new</h2><p>Wind is coming, read on</p></article>"
    assert main_text(f"{BEFORE}<div>{body}</div>{teaser}{AFTER}", weights) == text
    assert main_text(f"{BEFORE}{teaser}<div>{body}</div>{AFTER}", weights) == text
    assert main_text(f"{BEFORE}<article>{body}</article><article><p>A second story.</p></article>{AFTER}", weights) == f"{text}\nA second story."
    sections = '<h1 class="article-header">Rain</h1><section id="related-work"><p>Others saw rain.</p></section><section id="search-methods"><p>We looked up.</p></section>'
    assert main_text(f"{BEFORE}<article>{sections}</article>{AFTER}", weights) == "Rain\nOthers saw rain.\nWe looked up."


def test_labelled_pages_decide_what_a_name_means(spark):
    shell = '<body><div class="xq">{}</div><article><p>{}</p></article></body>'
    pages = spark.createDataFrame([(shell.format("buy this thing now " * 20, "rain fell on the hills " * 20),)] * 3, "html string")
    page = f"<body><div class='xq'>{'great offers for all ' * 10}</div><div><p>{'it was a wet day ' * 5}</p></div></body>"
    assert main_text(page, learn_weights(pages)) == ("it was a wet day " * 5).strip()
    assert "great offers" in main_text(page, {})


def test_odd_pages_keep_their_columns(spark):
    pages = [None, "", "   ", "plain words only", "<p>cut off in the mid", "<article><p>cut &am", "<nav>just a menu</nav>", "<p>" + "long text " * 50_000]
    rows = spark.createDataFrame([(i, p, "k") for i, p in enumerate(pages)], "page_id long, html string, inside string")
    weights = learn_weights(rows)
    found = {r.page_id: r.text for r in extract(rows, weights).collect()}
    assert found == {0: "", 1: "", 2: "", 3: "plain words only", 4: "cut off in the mid", 5: "cut &am", 6: "", 7: ("long text " * 50_000).strip()}
    assert extract(rows.limit(0), weights).columns == ["page_id", "html", "inside", "text"]


def test_all_pages_give_their_article(spark, mid_dir):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{mid_dir}/pages.parquet").collect()}
    for r in page_texts(spark, mid_dir).collect():
        article = pages[r.page_id].split("<article>")[1].split("</article>")[0]
        blocks = (" ".join(unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split(r"</?(?:p|h1)>", article))
        assert r.text == "\n".join(b for b in blocks if b)
        assert r.n_chars == len(r.text)
