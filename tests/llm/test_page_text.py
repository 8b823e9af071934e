import html
import itertools
import random
import re
import time

from parcelframe.llm import page_text


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(0)
    for _ in range(200):
        n = rng.randrange(1, 8)
        pull = [rng.uniform(-3, 3) for _ in range(n)]
        ties = [(a, b, rng.random() * 2) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]
        cost = lambda side: sum(-x if kept else 0 for x, kept in zip(pull, side) if x < 0) + \
            sum(x for x, kept in zip(pull, side) if x > 0 and not kept) + sum(x for a, b, x in ties if side[a] != side[b])
        least = min(map(cost, itertools.product((True, False), repeat=n)))
        assert abs(cost(page_text.source_side(pull, ties)) - least) < 1e-6


# A made-up page with every kind of part that is not the article.
PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>"</p>"</script></head><body class="post ad-free">
<header><h1>Site</h1></header><nav><ul><li><a href=x>Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this page, and we tell you so at length, in many words.</div>
<main><article><header><h1>A  title &amp; more</h1></header><p>First <b>bo</b>ld&nbsp;words,<br>then
 more.<p>Second &lt;one&gt; is unclosed, and <a href="a>b">has a link</a> in it.<div class='advert'>Buy a thing now.</div>
<form><p>Your address</p><input name=q></form><ul><li>one</li><li>two</li></ul>
<footer>By me</footer></article><section id="comments"><p>Reader: I have read this whole article twice.</p></section></main>
<aside>Other stories</aside><!-- <p>no</p> --><footer>&copy; me</footer></body></html>"""


def test_parts_of_a_page():
    assert page_text.main_text(PAGE) == (
        "A title & more First bold words, then more. Second <one> is unclosed, and has a link in it. one two")


def test_page_without_article_markup():
    long = "Plain words of the story, one after the other, until it ends at last. " * 4
    page = f"<div><a href=a>Home</a> <a href=b>News</a></div><div><p>{long}</p><p>{long}</p></div><div><a>Up</a></div>"
    assert page_text.main_text(page) == " ".join([long.strip()] * 2)


def test_names_and_styles_of_wrappers_do_not_drop_the_article():
    text = "The story goes on in plain words."
    long = " ".join([text] * 40)
    for page in (f'<div class="content with-sidebar"><p>{text}</p></div>',
                 f'<div class="sidebar-layout"><article><p>{text}</p></article></div>',
                 f'<body style="overflow:hidden"><div style="overflow: hidden"><main>{text}</main></div></body>',
                 f'<main data-state="hidden" title="id=ad">{text}</main>'):
        assert page_text.main_text(page) == text, page
    assert page_text.main_text(f'<div id="share-page"><p>{long}</p></div>') == long
    for sign in ("hidden", "HIDDEN=''", "aria-hidden=true", "class=comment-content", "class='post-share'", "id=ad"):
        assert page_text.main_text(f"<main><p>{text}</p><div {sign}><p>{text}</p></div></main>") == text, sign
    replies = f"<div id=comments><ol class=comment-list><li><article class=comment-body>{text * 9}</article></ol></div>"
    assert page_text.main_text(f"<article><p>{text}</p></article>{replies}") == text


def test_form_around_the_whole_page():
    text = "The story goes on in plain words. " * 30
    field = "<form action=s><fieldset><p>Your address</p><input name=q></fieldset></form>"
    for inner in (f"<article><p>{text}</p>{field}</article>", f"<main>{text}</main>", f"<p>{text}</p><p>{text}</p>"):
        got = page_text.main_text(f"<body><form id=page method=post><nav>Home</nav>{inner}<footer>Me</footer></form></body>")
        assert got == " ".join([text.strip()] * inner.count(text)), inner
    assert page_text.main_text(f"<article><p>{text}</p>{field}</article>") == text.strip()


def test_time_grows_with_the_length_of_a_page():
    rng = random.Random(1)
    part = lambda: rng.choice(["<div><p>{}</p></div>", "<div class=ad>{}</div>", "<div><a href=x>{}</a></div>"])
    page = lambda n: "".join(part().format("some words " * rng.randrange(1, 12)) for _ in range(n))
    begin = time.process_time()
    page_text.main_text(page(1000))
    short = time.process_time() - begin
    page_text.main_text(page(8000))
    assert time.process_time() - begin - short < 30 * short + 1


def test_empty_table(spark):
    assert page_text.extract(spark.createDataFrame([], "page_id long, html string"), ["page_id"]).count() == 0


def test_every_row_of_the_table(spark, sf001):
    rows = page_text.page_articles(spark, sf001).collect()
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"(?s)<article>(.*?)(</article>|\Z)", pages[r.page_id])[1]
        plain = html.unescape(re.sub(r"<[^>]*>", " ", re.sub(r"<[^>]*\Z", "", article)))
        assert r.text == " ".join(plain.split()) and r.n_chars == len(r.text)
    odd = spark.createDataFrame([(1, None, "u"), (1, "", "u"), (None, "<p", "u"), (2, "<b>" * 20_000 + "x" * 99, "u")],
                                "page_id long, html string, text string")
    assert page_text.extract(odd, ["page_id", "text"]).count() == 4
