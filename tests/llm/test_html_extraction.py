"""HTML extraction tests. The pages are synthetic, and some are intentionally malformed."""

import html
import itertools
import random
import re

import pytest

from clicksieve.llm import queries
from clicksieve.llm.crf import LinearChainCRF, fit_crf
from clicksieve.llm.html_extraction import (
    extract_main_text,
    extract_page_text,
    train_extractor,
)
from clicksieve.llm.page_blocks import Page
from clicksieve.llm.page_layouts import generate_synthetic_pages
from tests.llm import corpus

PAGE_SCHEMA = "page_id long, url string, html string"
ONE, TWO, NOISE = (corpus.random_text(count, count) + "." for count in (30, 45, 60))
LINKS = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a></ul>'


@pytest.fixture(scope="module")
def extractor(spark, small_data):
    return train_extractor(queries.read_table(spark, small_data, "pages"))


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p> a\n\tb<b>c</b><br>d &amp;lt; &#233;&copy </p>", ["a bc d &lt; é©"]),
        (
            "<p><b>open<br><p>next<div>third</div>tail",
            ["open", "next", "third", "tail"],
        ),
        ("<title>t</title><script>'</p>'</script><!-- c --><style>p{}</style>x", ["x"]),
        (
            '<p>a<span hidden>b</span>c<div style="display: none"><p>d</div>e',
            ["ac", "e"],
        ),
        ("<b><p>x</b>y</p></i></div>z<![odd[ w ]]>", ["xy", "z"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("<p>a<noscript><div>b</div></noscript>c</p>", ["ac"]),
        pytest.param(
            "<p>a &#" + "9" * 5000 + "; R&D", ["a \ufffd R&D"], id="endless reference"
        ),
        pytest.param("<p>cut off" + "<a href " * 50_000, ["cut off"], id="endless tag"),
    ],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


def test_parses_random_malformed_html():
    tags = "p b a div li td tr span noscript svg article".split()
    templates = ("<{}>", "</{}>", "<{} hidden>", "<{}/>")
    fragments = [template.format(tag) for tag in tags for template in templates]
    rng = random.Random(1)
    for _ in range(3000):
        markup = "".join(
            rng.choices([*fragments, "x", " ", "<", "&#", "<br>", "<hr>"], k=25)
        )
        assert Page(f"<p>first</p>{markup}").blocks[0].text == "first"


def test_viterbi_matches_brute_force():
    rng = random.Random(1)
    for _ in range(50):
        emissions = {str(step): rng.gauss(0, 1) for step in range(6)}
        transitions = [[rng.gauss(0, 1) for _ in range(2)] for _ in range(2)]
        path_scores = {
            labels: sum(itertools.compress(emissions.values(), labels))
            + sum(transitions[a][b] for a, b in itertools.pairwise(labels))
            for labels in itertools.product([False, True], repeat=6)
        }
        decoded = LinearChainCRF(emissions, transitions).decode(
            [[name] for name in emissions]
        )
        assert tuple(decoded) == max(path_scores, key=path_scores.get)


def test_crf_learns_to_propagate_labels():
    examples = [
        ([[feature], [], [], []], [feature == "on"] * 4)
        for feature in ["on", "off"] * 20
    ]
    model = fit_crf(examples)
    assert model.decode([["on"], [], []]) == [True] * 3
    assert model.decode([["off"], [], []]) == [False] * 3


@pytest.mark.parametrize(
    "frame",
    [
        f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><div id="cookieBar">{NOISE}</div>
        <main><article>{{}}<aside>{NOISE}</aside><div class="ad-slot">{NOISE}</div>{{}}
        <section class="post-comments"><article><p>{NOISE}</p></article></section></article>
        <form><label>Your name</label><button>Send</button></form></main><footer>x</footer>""",
        f"""<form><div class="page has-sidebar"><div class="entry-content">{{}}{{}}</div>
        <div role="complementary"><p>{ONE}</p></div></div></form>""",
        f"<div>{LINKS}</div><div>{{}}{{}}</div><div>{LINKS}</div><div>© Some site</div>",
    ],
)
def test_extracts_text_from_unseen_layouts(extractor, frame):
    page = frame.format(
        f"<h1>A title</h1><p>{ONE}</p>", f"<ul><li>Short</li></ul><p>{TWO}</p>"
    )
    assert extract_page_text(page, extractor) == f"A title\n{ONE}\nShort\n{TWO}"


def test_accuracy_on_held_out_layouts(extractor):
    examples = generate_synthetic_pages(200, seed=1)
    assert (
        sum(extract_page_text(page, extractor) == text for page, text in examples)
        >= 190
    )


def test_trains_on_provided_labels(spark):
    rows = [
        (n, f"<nav>keep {n}</nav><article>drop {n}</article>", f"keep {n}")
        for n in range(20)
    ]
    rows.append((99, "<p>x", None))
    pages = corpus.table(spark, rows, "page_id long, html string, gold string")
    assert (
        extract_page_text(rows[0][1], train_extractor(pages, "gold", layouts=0))
        == "keep 0"
    )


def test_handles_edge_case_rows(spark):
    long_page = f"<article>{f'<p>{ONE}' * 3000}{'<div>' * 5000}{TWO}"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", f"<nav>{LINKS}</nav>"),
        (3, "u", long_page),
    ]
    rows += [(4, "u", f"<article>{ONE}</article>")] * 2
    pages = corpus.with_conflicting_columns(corpus.table(spark, rows, PAGE_SCHEMA))
    baseline_extractor = train_extractor(pages.limit(0))
    texts = ["", "", "", "\n".join([ONE] * 3000 + [TWO]), ONE, ONE]
    expected = [(*row[:2], text) for row, text in zip(rows, texts, strict=True)]
    assert extract_main_text(pages, baseline_extractor).collect() == expected
    assert extract_main_text(pages.limit(0), baseline_extractor).collect() == []


def test_extracts_article_from_every_sample_page(spark, large_data):
    def extract_article(page):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<br?>", "", part)).split()) for part in parts
        )
        return "\n".join(filter(None, blocks))

    input_rows = corpus.read_rows(large_data, "pages")
    rows = queries.page_texts(spark, large_data).collect()
    assert {r.page_id: r.text for r in rows} == {
        r["page_id"]: extract_article(r["html"]) for r in input_rows
    }
    assert all(row.n_chars == len(row.text) for row in rows)
