"""Tests for main-text extraction. The pages in this file are synthetic, with layouts the labeller is not trained on."""

import html
import re

import numpy as np
import pytest

from candlelake.llm import block_labeller, queries, recurrent
from candlelake.llm.corpus import load
from candlelake.llm.html_blocks import extract_leaf_blocks
from candlelake.llm.html_examples import generate_synthetic_page
from candlelake.llm.html_extraction import fit_labeller, with_main_text
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    make_random_text,
    table,
    add_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, html string"
ARTICLE_BLOCKS = [
    make_random_text(1, 6),
    make_random_text(2, 70),
    make_random_text(3, 4),
    make_random_text(4, 55),
    make_random_text(5, 90),
]
LINKS = "".join(
    f'<li><a href="/{seed}">{make_random_text(seed, 1)}</a></li>'
    for seed in range(10, 15)
)
BODY = "<h1>{}</h1><p>{}</p><p>{}</p>{{}}<p>{}</p><p>{}</p>".format(*ARTICLE_BLOCKS)
LAYOUTS = [
    f"""<header><h1>{make_random_text(20, 2)}</h1><nav><ul>{LINKS}</ul></nav></header>
    <div id="cookieNotice"><p>{make_random_text(21, 30)}</p><button>OK</button></div>
    <main><article>{BODY.format(f'<div class="ad-unit">{make_random_text(22, 25)}</div>')}</article>
    <section id="comments"><h2>{make_random_text(23, 2)}</h2><article class="comment"><p>{make_random_text(24, 60)}</p></article></section>
    </main><aside><p>{make_random_text(25, 50)}</p></aside><form><label>{make_random_text(26, 5)}</label><input></form>
    <footer><p>{make_random_text(27, 20)}</p></footer>""",
    f"""<div class="masthead">{make_random_text(30, 3)}</div><ul class="menu">{LINKS}</ul><div class="grid">
    <div class="left sidebar"><p>{make_random_text(31, 40)}</p></div><div class="post-body">{BODY.format("")}</div>
    <ol class="comment-list"><li><p>{make_random_text(32, 45)}</p></li></ol></div><div id="footer">{make_random_text(33, 12)}</div>""",
    f"""<div><ul>{LINKS}</ul></div><div class="x9f">{BODY.format("")}</div><div><ul>{LINKS}</ul></div>
    <div><p>{ARTICLE_BLOCKS[2]}</p></div>""",
]


@pytest.fixture(scope="module")
def labeller(spark, data_dir):
    return fit_labeller(load(spark, data_dir, "pages"))


def extract_article_text(page: str | None) -> str:
    """Return the text of the `article` element, which contains all the main text in the sample pages."""
    article_match = re.search("<article>(.*)</article>", page or "", re.DOTALL)
    blocks = (
        " ".join(html.unescape(part).split())
        for part in re.split("<[^>]*>", article_match[1] if article_match else "")
    )
    return "\n".join(filter(None, blocks))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a &amp;amp; b&nbsp;&#99;\n\t<b>d</b>e<br>f<p>g",
            ["a &amp; b c de f", "g"],
        ),
        (
            '<script>x = "</p><p>no"</script><STYLE>p {}</STYLE><!-- <p>no</p> -->yes',
            ["yes"],
        ),
        (
            '<div title="a > b">1 < 2</span></li></div>tail<hr>end',
            ["1 < 2", "tail", "end"],
        ),
        (
            "<p>a <svg><g>no</g></svg>b<button>no</button></p><div hidden><p>no</div>c",
            ["a b", "c"],
        ),
        ("<title>no</title><ul><li>a<li>b</ul><p>cut <a href='off", ["a", "b", "cut"]),
        ("text<script>never closed", ["text"]),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, ["deep"]),
        (
            '<p>a <span style="DISPLAY: none">no <span>no</span> no</span>b<a href=/ hidden>no</a> c',
            ["a b c"],
        ),
        (
            '<p>a<span hidden>never closed<p>b <i class="hidden-xs">c</i><i hidden /><img hidden> d',
            ["a", "b c d"],
        ),
        ("<div>a<span hidden><div>no</div></p></span>b</div>", ["ab"]),
        ("<div>a</br>b</p>c</div>", ["a b", "c"]),
        ("<!-->a<!--->b<!-- no --!>c<noembed>no</noembed>", ["abc"]),
        ("<p><ruby>漢<rp>(</rp><rt>kan</rt><rp>)</rp></ruby>字", ["漢(kan)字"]),
    ],
    ids=range(13),
)
def test_extracts_leaf_blocks_from_malformed_html(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


def test_leaf_blocks_include_dom_path_and_link_features():
    first, second = extract_leaf_blocks(
        '<div class="mainMenu top-bar"><p><a href=/>ab</a>cd<p>e</div>'
    )
    assert first.path == second.path == {"div", "p", ".main", ".menu", ".top", ".bar"}
    assert (first[2:], second[2:]) == ((0.5, 0, 2), (0, 1, 1))


def test_batched_lstm_matches_sequential_reference():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 7, 1, 7])
    weights = recurrent.initial_weights(5, 4, rng)
    inputs = rng.normal(size=(18, 5))

    def reference_lstm(sequence: np.ndarray, direction: int) -> np.ndarray:
        hidden = np.zeros(4)
        cell = np.zeros(4)
        hidden_states = []
        for x in sequence:
            params = {name: values[direction] for name, values in weights.items()}
            *gates, candidate = np.split(
                x @ params["from_input"]
                + hidden @ params["from_state"]
                + params["gate_bias"][0],
                4,
            )
            input_gate, forget_gate, output_gate = (
                1 / (1 + np.exp(-gate)) for gate in gates
            )
            cell = forget_gate * cell + input_gate * np.tanh(candidate)
            hidden_states.append(hidden := output_gate * np.tanh(cell))
        return np.reshape(hidden_states, (-1, 4))

    sequences = np.split(inputs, lengths.cumsum()[:-1])
    expected = np.vstack(
        [
            np.hstack(
                [reference_lstm(sequence, 0), reference_lstm(sequence[::-1], 1)[::-1]]
            )
            for sequence in sequences
        ]
    )
    assert recurrent.run_bidirectional_lstm(weights, inputs, lengths)[
        0
    ] == pytest.approx(expected)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    pages, labels = zip(
        *(
            generate_synthetic_page(make_random_text(0, 99).split(), seed)
            for seed in range(3)
        )
    )
    features, labels = block_labeller.encode(pages), np.concatenate(labels)
    initial_weights = block_labeller.init_weights(
        block_labeller.PATH_BUCKETS, block_labeller.WORD_BUCKETS, rng
    )
    weights = {
        name: rng.normal(0, 0.2, values.shape)
        for name, values in initial_weights.items()
    }

    def compute_loss(weight_overrides: dict) -> float:
        logits = block_labeller.predict_main_text_logits(
            weights | weight_overrides, features
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in block_labeller.compute_loss_gradients(
        weights, features, labels
    ).items():
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        central_difference = (
            compute_loss({name: weights[name] + perturbation})
            - compute_loss({name: weights[name] - perturbation})
        ) / 2
        assert np.sum(gradient * perturbation) == pytest.approx(
            central_difference, rel=1e-4
        ), name


def test_extracts_articles_from_sample_pages(spark, data_dir):
    expected = {
        row.page_id: extract_article_text(row.html)
        for row in load(spark, data_dir, "pages").collect()
    }
    result = queries.main_texts(spark, data_dir)
    assert result.dtypes == [
        ("page_id", "bigint"),
        ("url", "string"),
        ("text", "string"),
        ("n_chars", "bigint"),
    ]
    assert {row.page_id: (row.text, row.n_chars) for row in result.collect()} == {
        page_id: (text, len(text)) for page_id, text in expected.items()
    }


def test_extracts_articles_from_unseen_layouts(spark, labeller):
    """The last layout repeats a short article paragraph after the article, so only context distinguishes the two."""
    result = with_main_text(
        table(spark, list(enumerate(LAYOUTS)), PAGE_SCHEMA), labeller
    )
    assert [row.text.split("\n") for row in result.orderBy("page_id").collect()] == [
        ARTICLE_BLOCKS
    ] * len(LAYOUTS)
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()


def test_held_out_accuracy_on_unseen_vocabulary_and_layouts(labeller):
    pages, labels = zip(
        *(
            generate_synthetic_page(make_random_text(0, 3_000).split(), seed)
            for seed in range(10**6, 10**6 + 200)
        )
    )
    predictions = (
        block_labeller.predict_main_text_logits(labeller, block_labeller.encode(pages))
        > 0
    )
    assert np.mean(predictions == np.concatenate(labels)) > 0.98


def test_handles_edge_case_pages_and_conflicting_columns(spark):
    paragraphs = [make_random_text(seed, 12) for seed in range(6_000)]
    long_page = f"<nav><ul>{LINKS}</ul></nav><article><p>{'<p>'.join(paragraphs)}</article><footer>{make_random_text(9, 9)}</footer>"
    rows = [
        (1, None),
        (2, ""),
        (3, "<html><body> </body>"),
        (None, long_page),
        (4, LAYOUTS[0]),
        (4, LAYOUTS[0]),
    ]
    pages = add_conflicting_columns(table(spark, rows, PAGE_SCHEMA), "text")
    result = with_main_text(pages, fit_labeller(pages)).orderBy("page_id").collect()
    assert [row.text for row in result] == [
        "\n".join(paragraphs),
        "",
        "",
        "",
        *["\n".join(ARTICLE_BLOCKS)] * 2,
    ]
    assert_conflicting_columns_preserved(result)


def test_handles_empty_table_and_all_null_pages(spark):
    for rows in ([], [(1, None)]):
        pages = table(spark, rows, PAGE_SCHEMA)
        result = with_main_text(pages, fit_labeller(pages, composed_pages=5, steps=2))
        assert [row.text for row in result.collect()] == [""] * len(rows)
