"""Embeddings against brute force, and pages with known main text."""

import numpy as np

from orderforge.llm.main_text import MainText
from orderforge.llm.similar_vectors import SimilarVectors


def test_similar_vectors_equal_brute_force(spark):
    random = np.random.default_rng(0)
    base = random.standard_normal((6, 32))
    vectors = [(base[i % 6] + 0.1 * random.standard_normal(32)).tolist() for i in range(60)] + [base[0].tolist()] * 5
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0]]
    rows += [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, vectors[0], None)]
    got = {r.vec_id: r for r in SimilarVectors().components(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    labels = np.arange(len(vectors)) % 2
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    reach = linked
    for _ in range(6):
        reach = reach @ reach
    for i in range(len(vectors)):
        smallest = int(np.flatnonzero(reach[i])[0])
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (linked[i].sum() - 1, smallest, smallest == i)
    assert all(got[i].n_links == 0 and got[i].kept for i in (*range(100, 107), 200))


def page(text, extra=""):
    return (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li>Home</ul></nav>"
        f"<div class='x1'>Same on every page</div>{text}<div class=cookie-notice>ok?</div>{extra}<footer>&copy; us</footer></body></html>"
    )


def test_main_text(spark):
    article = "<article><h1>A &amp; B</h1><p>one<b>two</b>\n three<br>four<p>five<div class='comments'>spam</div></article>"
    rows = [(i, f"http://a.org/{i}", page(article)) for i in range(4)]
    rows += [(10 + i, f"http://b.org/{i}", page(f"<div>text {i}</div>", "<form>send</form>")) for i in range(4)]
    rows += [(20, "http://c.org/", page(article)[:190]), (21, None, None), (22, "x", ""), (23, None, "plain <i>te</i>xt")]
    got = {r.page_id: r for r in MainText().extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {got[i].text for i in range(4)} == {"A & B onetwo three four five"}
    assert [got[10 + i].text for i in range(4)] == [f"text {i}" for i in range(4)]
    assert (got[21].text, got[22].text, got[23].text, got[23].n_chars) == ("", "", "plain text", 10)
    assert len(got) == len(rows)


def extracted(spark, pages):
    rows = [(i, "http://a.org/", html) for i, html in enumerate(pages)]
    return [r.text for r in MainText().extract(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_pages_of_one_host_with_two_layouts(spark):
    pages = [page(f"<article>story {i}</article>") for i in range(5)] + [page(f"<div class=content>note {i}</div>") for i in range(5)]
    assert extracted(spark, pages) == [f"story {i}" for i in range(5)] + [f"note {i}" for i in range(5)]


def test_template_texts_go_and_copies_are_no_evidence(spark):
    shared = [f"<body><div class=content><p>All rights kept<p>note {i}</div></body>" for i in range(4)]
    assert extracted(spark, shared) == [f"note {i}" for i in range(4)]
    assert extracted(spark, ["<body><div>One text</div></body>"] * 4) == ["One text"] * 4


def test_class_names_that_tell_of_the_layout(spark):
    tags = ["article class='post comments-open'", "main class='no-sidebar'", "div class='content with-sidebar'", "article class=comments"]
    pages = [f"<body><{tag}>text {i}</{tag.split()[0]}><div class='main-nav'>menu</div><div class=sidebar>more</div></body>" for i, tag in enumerate(tags)]
    assert extracted(spark, pages) == [f"text {i}" for i in range(4)]


def test_template_finds_the_text_without_telling_names(spark):
    """Made-up pages whose menu and advert have no names and change from page to page."""
    texts = [f"{'long story ' * 20}number {i}" for i in range(6)] + ["short"]
    pages = [f"<body><div>menu {i}</div><div>buy {i * 7}</div><div><h1>Title {i}</h1><p>{t}</div><div>by {i}</div></body>" for i, t in enumerate(texts)]
    assert extracted(spark, pages) == [f"Title {i} {t.strip()}" for i, t in enumerate(texts)]


def test_template_tells_the_article_from_teasers(spark):
    """Made-up pages with further articles that only tease; one page has a short article."""
    teaser = "<div class=x2><article>Read {0} next</article></div>"
    texts = ["many words " * 30 + str(i) for i in range(5)] + ["brief"]
    pages = [f"<body><div class=x1><article>{t}</article></div>{teaser.format(i)}</body>" for i, t in enumerate(texts)]
    assert extracted(spark, pages) == texts
