"""Wrappers of small made-up sites, and the text read along them."""

import random

import pytest
from pyspark.sql import functions as F

from pitchside.llm import html_wrappers as wrappers
from pitchside.llm.html_tree import parse

SCHEMA = "page_id long, url string, html string"


def wrapper(*pages):
    whole = wrappers.first_wrapper(parse(pages[0]))
    for page in pages[1:]:
        wrappers.merge(whole, wrappers.first_wrapper(parse(page)))
    return whole


def test_mismatches_become_slots_groups_and_optional_parts():
    pages = ["<h1>Books</h1><p>of:<ul><li>one<li>two</ul>", "<h1>Books</h1><hr><p>by:</p><ul><li>three</ul>"]
    assert wrappers.expression(wrapper(*pages)) == "<h1>Books</h1>(<hr></hr>)?<p>*</p><ul>(<li>*</li>)+</ul>"
    assert wrappers.expression(wrapper(*reversed(pages))) == "<h1>Books</h1>(<hr></hr>)?<p>*</p><ul>(<li>*</li>)+</ul>"


def test_longer_groups_repeat_together():
    assert wrappers.expression(wrapper("<h2>a</h2><p>b</p><h2>c</h2><p>d</p><p>e</p>")) == "(<h2>*</h2><p>*</p>)+"


def test_merged_wrappers_count_like_single_pages():
    pages = [f"<div class='c{i}'><p>{i}</p>{'<p>more</p>' * (i % 3)}</div>{'<form>x</form>' * (i % 2)}" for i in range(6)]
    left, right = wrapper(*pages[:2]), wrapper(*pages[2:])
    wrappers.merge(left, right)
    assert left.as_list() == wrapper(*pages).as_list()


def texts(spark, pages):
    df = spark.createDataFrame([(i, url, html) for i, (url, html) in enumerate(pages)], SCHEMA)
    got = wrappers.extract_text(df.withColumn("rules", F.lit(1)).withColumn("wrapper", F.lit(2))).collect()
    assert all(r.n_chars == len(r.text) and r.url == pages[r.page_id][0] for r in got)
    return [r.text for r in sorted(got)]


def sentence(rng, size=25):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(size)) + "."


def test_article_without_anything_around_it(spark):
    rng, pages, want = random.Random(2), [], []
    for i in range(8):
        title, first, second = (sentence(rng, n) for n in (4, 20, 30))
        want.append(f"{title}\n{first}\n{second} & so – on\nlast & least")
        pages.append(("HTTP://News.example:80/a", f"""<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style><script>var t="</p><article>";</script>
            <body class="has-sidebar"><header><h1>The News</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies.</div>
            <main><article class="post has-sidebar"><header><h1>{title}</h1></header><p><b>{first}<br><p>{second}\n\t&amp; <i>so</i>&nbsp;&#8211;   on<aside>Read this, too</aside>
            <form>Name <input> <button>Send</button></form><div class="ad-box">Buy!</div>last &amp; least</article>
            <section id="comments"><article class="comment"><p>{sentence(rng, 200)}</article></section></main>
            <div class="sidebar"><p>{sentence(rng)}</div><footer>&copy; The News"""))
    assert texts(spark, pages) == want


@pytest.mark.parametrize("count", [1, 6])
def test_article_in_a_container_without_a_name(spark, count):
    rng, pages, want = random.Random(3), [], []
    for i in range(count):
        blocks = [sentence(rng) for _ in range(rng.randint(2, 5))]
        want.append("\n".join(blocks))
        menu = "".join(f"<li><a href='/{j}'>{sentence(rng, 2)}</a>" for j in range(6))
        pages.append(("https://plain.example/x", f"<body><div><ul>{menu}</ul></div><div class='c{i}'>{''.join(f'<p>{b}</p>' for b in blocks)}</div><div>© Plain</div>"))
    assert texts(spark, pages) == want


def test_odd_pages(spark):
    odd = [("http://a.example/", None), ("http://a.example/", ""), (None, "<article>no address</article>"), ("not an address", "<p>just text, a < b"),
           ("http://a.example/", "<article><p>x</article>"), ("http://a.example/", "<article><p>x</article>"),
           ("http://deep.example/", "<div>" * 3000 + "far down" + "</div>" * 3000), ("http://b.example/", "<article>" + "long " * 60000 + "</article>"),
           ("http://c.example/", "<a \"<b '" * 3000), ("http://d.example/", "<!-- never closed <article>x</article>")]
    got = texts(spark, odd)
    assert got[:7] == ["", "", "no address", "just text, a < b", "x", "x", "far down"]
    assert got[7] == ("long " * 60000).strip() and got[9] == ""
    empty = spark.createDataFrame([], SCHEMA)
    assert wrappers.extract_text(empty).collect() == []


def test_random_class_names_keep_wrappers_short():
    rng = random.Random(6)
    pages = ["".join(f"<div class='{''.join(rng.choices('bcdfgklm', k=6))}'><p>text</p></div>" for _ in range(3)) for _ in range(200)]
    whole = wrapper(*pages)
    assert whole.wide and len(whole.parts) == 1
    rules = wrappers.json.dumps(wrappers.reading_rules(whole))
    assert all(wrappers.main_text(parse(page), rules) == "text\ntext\ntext" for page in pages)
