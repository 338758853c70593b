from scorekit.llm import site_style
from scorekit.llm.site_style import main_text

# pages made up for the test
PAGE = """<!DOCTYPE html><html><head><title>No &amp; no</title><style>p{{}}</style><script>var t="</p><article>";</script></head>
<body><nav><ul><li><a href="/x">Menu</a></li></ul></nav><!-- <p>gone --><div class="ad">Buy</div>{tip}
<article><h1>Title &amp;  one</h1><p><b>First<br>line<i>s</i><p>2 &lt; 3 &copy;&nbsp;x</p><div class="box">{box}</div>
<ul><li>a<li>b</ul><section class="user-comments"><p>me too</p></section></article><footer>End</footer>"""


def test_blocks_without_declared_noise():
    assert main_text(PAGE.format(tip="", box="In the box")) == "Title & one\nFirst lines\n2 < 3 © x\nIn the box\na\nb"


def test_odd_markup():
    assert main_text("") == "" and main_text("plain  text\n") == "plain text"
    assert main_text("<p>a < b and <a href='>'>c</a></p></div></p>d<p") == "a < b and c\nd"
    assert main_text("<article><p>open &am") == "open &am"
    assert main_text("<p>" * 30_000 + "x") == "x"
    assert main_text("<script>if (a<b) x('") == ""


def test_branches_that_a_site_repeats_are_removed(spark):
    rows = [(i, f"https://one.example/{i}", PAGE.format(tip="<div>Follow us</div>", box="Sign up today")) for i in range(6)]
    rows = [(i, u, h.replace("First", f"First{i}")) for i, u, h in rows]
    plain = [(20 + i, f"http://two.example:80/{i}", f"<div><p>Welcome here</p></div><div id=t{i}>Text {i}</div><table><tr><td>Item {i}</table>") for i in range(6)]
    lone = [(40, None, rows[0][2]), (41, "http://three.example", "<div>Welcome here</div>"), (42, "http://one.example", None), (0, *rows[0][1:])]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows + plain + lone], "page_id long, url string, html string, text string, noise int")
    got = sorted((r["page_id"], r["text"], r["n_chars"]) for r in site_style.extract_pages(df).collect())
    assert len(got) == len(rows + plain + lone) and all(len(t) == n for _, t, n in got)
    texts = {i: t for i, t, _ in got}
    assert texts[3] == "Title & one\nFirst3 lines\n2 < 3 © x"
    assert texts[40] == "Title & one\nFirst0 lines\n2 < 3 © x\nSign up today\na\nb"
    assert texts[22] == "Text 2\nItem 2" and texts[41] == "Welcome here" and texts[42] == ""
    assert site_style.extract_pages(df.limit(0)).collect() == []


def test_names_that_only_contain_a_noise_word():
    page = """<html class="no-cookies"><body class="has-sidebar search"><div class="content no-menu"><article class="post comments-open comments">
    <p>Text</p><div class='ad_slot'>Buy</div><div id=sidebar-2>Links</div></article></div></body></html>"""
    assert main_text(page) == "Text"
    assert main_text('<body class="page footer"><div class="content no-menu">Text</div><div class="big banner">Buy</div>') == "Text"


def test_controls_and_adverts_within_an_article():
    page = """<article><p>Read <span class="ad">Buy <span>now</span></span>this<button>Like</button>.</p>
    <select name=x><option>One<option>Two</select><div class="comment-thread"><p>me too</p></div><div class="cookie-bar">Accept</div>
    <div class="advert-box">Buy</div><p class="has-sidebar">Also <span class="ad">open"""
    assert main_text(page) == "Read this.\nAlso open"
    assert main_text("<span class=ad>" * 20_000 + "x") == "x"


def test_boxes_that_a_site_repeats_in_its_articles_are_removed(spark):
    page = "<body><article><h1>{0}</h1><div class=text><p>About {0}</p></div><div class=box>Sign up today</div></article></body>"
    rows = [(i, f"http://one.example/{i}", page.format(f"topic {i}")) for i in range(8)]
    rows += [(10 + i, f"http://two.example/{i}", page.format("the same")) for i in range(8)]      # one article, posted often
    got = {r["page_id"]: r["text"] for r in site_style.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "topic 3\nAbout topic 3"
    assert got[13] == "the same\nAbout the same\nSign up today"
