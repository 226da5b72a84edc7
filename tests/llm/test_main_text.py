"""Test the block labeller on held-out pages. All pages defined here are synthetic."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ratingspark.llm import jobs, lstm, main_text
from ratingspark.llm.corpus import SCHEMAS, read_corpus
from ratingspark.llm.html_blocks import parse_page
from tests.llm.conftest import prose
from tests.support.compare import assert_rows

LAYOUTS = (
    "<header><h1>{short}</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1>"
    "</header>{body}<aside>{long}</aside></article><section id=comments><article><p>{long}</p>"
    "</article></section></main><footer>{short}</footer>",
    '<div class="cookieNotice">{long}</div><div id="top-menu">{menu}</div><div class="post">'
    '<h1>{title}</h1><div class="ad">{short}</div>{body}</div><div class="comment"><p>{long}</div>'
    "<form><label>{short}</label><input></form><div>{short}</div>",
    '<form><div class="with-sidebar"><main><h1>{title}</h1>{body}</main><div class="sidebar">'
    "{long}</div></div></form><script>document.write('<p>{short}</p>')</script>",
    "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td>{short}</table>",
    "<div>{menu}</div><div>{short}</div><div><h1>{title}</h1>{body}</div><div>{short}</div>",
    "<div>{long}</div><article><h1>{title}</h1>{body}</article><article><p>{long}<p>{long}<p>{long}"
    "<p>{long}<p>{long}<p>{long}</article>",
    '<div class="has-sidebar">{menu}<div><h1>{title}</h1>{body}</div><div class="post-link">'
    '<a href="/">{short}</a></div></div>',
)


def page(seed, layout, n_paragraphs=None):
    """Generate an HTML page and its expected article text."""
    rng = random.Random(seed)
    n_lines = n_paragraphs or rng.randint(3, 12)
    lines = [prose(rng.random(), rng.randint(4, 60)) for _ in range(n_lines)]
    title = prose(rng.random(), 5)
    menu = "".join(
        f'<li><a href="/">{word}</a>' for word in prose(rng.random(), 5).split()
    )
    parts = {
        "short": prose(rng.random(), 5),
        "long": prose(rng.random(), 50),
        "title": title,
    }
    body = "".join(f"<p>{line.replace(' ', ' <em>', 1)}" for line in lines)
    return layout.format(menu=f"<ul>{menu}</ul>", body=body, **parts), "\n".join(
        [title, *lines]
    )


def make_pages_df(spark, htmls):
    return spark.createDataFrame(
        [(i, None, x) for i, x in enumerate(htmls)], SCHEMAS["pages"]
    )


@pytest.fixture(scope="module")
def labeller(spark):
    """Return a labeller trained only on the first three layouts, which use semantic markup."""
    htmls = [page(seed, LAYOUTS[seed % 3])[0] for seed in range(90)]
    return main_text.fit_block_labeller(make_pages_df(spark, htmls))


@pytest.mark.parametrize("layout", range(len(LAYOUTS)))
def test_held_out_pages(labeller, layout):
    htmls, articles = zip(*(page(seed, LAYOUTS[layout]) for seed in range(1000, 1040)))
    texts, _ = main_text.extract_articles_from_html(htmls, labeller)
    assert np.mean(np.array(texts) == np.array(articles)) >= 0.9


def test_edge_case_rows(spark, labeller):
    long_page, article = page(1, LAYOUTS[0], n_paragraphs=3000)
    rows = [(1, "a", None), (2, None, ""), (None, "c", "<nav>Home</nav>")]
    rows += [(4, "d", long_page)] * 2
    pages = spark.createDataFrame(rows, SCHEMAS["pages"])
    pages = pages.selectExpr("*", "1 AS text", "2 AS n_chars")
    expected = [(*row[:2], "", 0) for row in rows[:3]] + [
        (4, "d", article, len(article))
    ] * 2
    assert_rows(main_text.extract_main_text(pages, labeller).drop("n_blocks"), expected)


def test_extracts_articles_from_sample_pages(spark, sample_folder):
    expected = []
    for row in read_corpus(spark, sample_folder, "pages").collect():
        article = row.html.partition("<article>")[2].partition("</article>")[0]
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("</?[a-z1]+>", article)
        )
        expected.append((row.page_id, "\n".join(filter(None, lines))))
    assert_rows(
        jobs.page_articles(spark, sample_folder).select("page_id", "text"), expected
    )


def test_empty_table(spark):
    pages = make_pages_df(spark, [])
    assert (
        main_text.extract_main_text(pages, main_text.fit_block_labeller(pages)).count()
        == 0
    )


def test_parses_blocks_from_malformed_html():
    markup = (
        "<title>t</title><style>p{}</style><p>a &amp;&#32;\n <b>b</B>c<!-- <p>x --><br>d&nbsp; e"
        "<p hidden>x<p>f<span style='display: none'>x</span>g</i><ul><li>1 < 2<li>h</div></ul>i"
    )
    texts = [block.text for block in parse_page(markup).blocks]
    assert texts == ["a & bc", "d e", "fg", "1 < 2", "h", "i"]
    assert len(parse_page("<div><b>x" * 20_000).blocks) == 20_000


HTML_FRAGMENTS = "<p> </p> <a> </a> <li> <td> <tr> <main> <h1> <article> <svg> </ <![ <!-- &# < > x".split()


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_arbitrary_markup_yields_stripped_text(labeller, markup):
    (text,), _ = main_text.extract_articles_from_html([markup], labeller)
    assert text == text.strip()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(8)
    lengths = [3, 0, 5, 1]
    network = lstm.Network(
        *(weights.astype(float) for weights in lstm.Network.draw(4, 3, rng))
    )
    features = rng.normal(size=(9, 4))
    labels = np.array([1, 0, -1, 1, 1, 0, 0, 1, 0])

    def compute_loss():
        probabilities = network.probabilities(network.embed(features), lengths)
        return -np.log(np.where(labels == 1, probabilities, 1 - probabilities))[
            labels >= 0
        ].mean()

    for weights, gradient in zip(network, network.gradients(features, labels, lengths)):
        for idx in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[idx] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[idx], abs=1e-5
            )
            weights[idx] -= 1e-7
