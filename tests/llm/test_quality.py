"""Test classifier accuracy on held-out labels and hierarchical shrinkage of host and path priors."""

import math
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from candlelake.llm import queries
from candlelake.llm.corpus import load
from candlelake.llm.quality import url_host, url_section, with_quality
from candlelake.llm.text_classifier import fit_classifier
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    make_random_text,
    table,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


class StubClassifier:
    """Classifier stub that parses each text as its log-odds score."""

    base_rate = 0.5

    def evidence(self, text_col):
        return col(text_col).cast("double")


def classify_borderline_pages(spark, page_counts):
    """Score one borderline page per site, given the (good, bad) counts of the site's other pages."""
    rows = [
        (url, text)
        for url, (n_good, n_bad) in page_counts.items()
        for text in ["0"] + ["9"] * n_good + ["-9"] * n_bad
    ]
    pages_df = table(spark, rows, "url string, text string")
    scored_df = with_quality(
        pages_df, StubClassifier(), url_host("url"), url_section("url")
    )
    return {row.url: row for row in scored_df.where("text = '0'").collect()}


def test_held_out_accuracy(spark, data_dir):
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    classifier = fit_classifier(docs, labels.where("doc_id % 4 > 0"))
    scored_df = with_quality(docs, classifier, col("source"), col("lang"))
    held_out = scored_df.join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    assert (
        np.mean([row.keep for row in held_out if row.quality and not row.toxic]) >= 0.97
    )
    assert np.mean([row.keep for row in held_out if not row.quality]) <= 0.1
    # With so few labels, only the most common toxic terms occur often enough to learn, and those are English.
    assert (
        np.mean([row.keep for row in held_out if row.toxic and row.lang == "en"])
        <= 0.25
    )


def test_toxic_recall_in_every_language(spark, data_dir):
    """The rarest language has about two dozen toxic training examples and fewer than ten held-out ones."""
    large_data_dir = str(Path(data_dir).with_name("sf0.1"))
    docs = load(spark, large_data_dir, "documents")
    labels = load(spark, large_data_dir, "labels")
    classifier = fit_classifier(docs, labels.where("doc_id % 4 > 0"))
    held_out_df = docs.join(labels.where("doc_id % 4 = 0 AND quality = 1"), "doc_id")
    scored_df = with_quality(held_out_df, classifier, col("source"), col("lang"))
    recalls = (
        scored_df.groupBy("lang", "toxic")
        .agg(expr("avg(int(keep = (toxic = 0))) AS share"))
        .collect()
    )
    assert len(recalls) == 8 and all(
        row.share >= (0.8 if row.toxic else 0.95) for row in recalls
    ), recalls


@pytest.mark.parametrize("n_toxic", [5, 100])
def test_toxic_terms_require_significant_document_frequency(spark, n_toxic):
    """Each benign word appears in eight of 200 documents. The toxic term is synthetic."""
    rng = random.Random(0)
    texts = [["zzwit"] * (n < n_toxic) for n in range(200)]
    for word in sorted(set(make_random_text(0, 3000).split())):
        for text in rng.sample(texts, 8):
            text.append(word)
    docs = table(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
    labels = table(spark, [(n, 1, int(n < n_toxic)) for n in range(200)], LABEL_SCHEMA)
    toxicity = fit_classifier(docs, labels).toxicity.value
    words = [word.encode() for word in set().union(*texts)]
    assert {
        word for word, probs in zip(words, toxicity.of(words)) if probs[0] > 0.5
    } == {b"zzwit"}


def test_detects_toxic_term_in_text_without_spaces(spark):
    """The texts are random CJK ideographs, and the toxic term is synthetic."""
    rng = random.Random(1)

    def make_cjk_text():
        return "".join(chr(0x4E00 + rng.randrange(500)) for _ in range(60))

    docs = table(
        spark,
        [
            (n, make_cjk_text() + "龘靐" * (n % 4 == 0) + make_cjk_text())
            for n in range(200)
        ],
    )
    classifier = fit_classifier(
        docs, table(spark, [(n, 1, int(n % 4 == 0)) for n in range(100)], LABEL_SCHEMA)
    )
    predictions = (
        docs.where("doc_id >= 100")
        .select("doc_id", classifier.evidence("text") < 0)
        .collect()
    )
    assert all(rejected == (doc_id % 4 == 0) for doc_id, rejected in predictions)


def test_scores_match_reference_posteriors_on_synthetic_sites(spark, tmp_path):
    rng = random.Random(2)
    rates = {
        (f"host{host}", f"path{path}"): (2 * host + 3 * path) / 20
        for host in range(7)
        for path in range(3)
    }
    sites = [site for site in rates for _ in range(rng.choice([1, 4, 40, 60]))]
    quality_flags = [rng.random() < rates[site] for site in sites]
    # Every twelfth text contradicts its label, so the label noise keeps predictions uncertain.
    texts = [
        make_random_text(n, 40).replace(
            " ", " " if is_good != (n % 12 == 0) else " ## "
        )
        for n, is_good in enumerate(quality_flags)
    ]
    rows = [
        (n, text, path, host, len(text))
        for n, (text, (host, path)) in enumerate(zip(texts, sites))
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    table(spark, rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    labels = table(
        spark,
        [(n, int(is_good), 0) for n, is_good in enumerate(quality_flags)],
        LABEL_SCHEMA,
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    actual = queries.quality_scores(spark, str(tmp_path)).orderBy("doc_id").toPandas()

    probs = actual["text_score"].to_numpy()
    hosts = np.array([host for host, _ in sites])
    paths = np.array(["/".join(site) for site in sites])
    global_prior = (actual["text_score"].sum() + 1) / (len(actual) + 2)

    def estimate_rate(mask, prior, strength):
        return (probs[mask].sum() + strength * prior) / (mask.sum() + strength)

    def estimate_prior_strength(groups):
        chi_squared = [
            mask.sum() * (probs[mask].mean() - mean) ** 2 / (mean * (1 - mean))
            for mask, mean in groups
        ]
        sizes = np.array([mask.sum() for mask, _ in groups])
        return (sizes - 1).sum() / (np.array(chi_squared) - 1)[sizes > 1].sum() - 1

    host_strength = estimate_prior_strength(
        [(hosts == host, global_prior) for host in set(hosts)]
    )
    sibling_masks = {
        path: (hosts == path.split("/")[0]) & (paths != path) for path in set(paths)
    }
    path_strength = estimate_prior_strength(
        [
            (paths == path, estimate_rate(mask, global_prior, host_strength))
            for path, mask in sibling_masks.items()
        ]
    )
    assert host_strength > 1
    base_odds = (sum(quality_flags) + 1) / (len(quality_flags) - sum(quality_flags) + 1)
    for n, row in actual.iterrows():
        leave_one_out = np.arange(len(actual)) != n
        host_prior = estimate_rate(
            leave_one_out & (hosts == hosts[n]), global_prior, host_strength
        )
        path_prior = estimate_rate(
            leave_one_out & (paths == paths[n]),
            host_prior,
            path_strength if path_strength > 0 else 1e6,
        )
        odds = probs[n] / (1 - probs[n]) / base_odds * path_prior / (1 - path_prior)
        expected = pytest.approx((host_prior, path_prior, odds / (1 + odds)))
        assert (
            row.host_prior,
            row.path_prior,
            row.quality_score,
        ) == expected and row.keep == (odds >= 1)
    assert np.ptp(actual["path_prior"]) > 0.1


def test_site_priors_determine_borderline_scores_and_shrink_for_sparse_sites(spark):
    page_counts = {f"http://good{n}.example/a/": (45, 5) for n in range(5)}
    page_counts |= {f"http://bad{n}.example/a/": (5, 45) for n in range(5)}
    page_counts |= {
        "http://sparse.example/a/": (0, 1),
        "http://new.example/": (0, 0),
        "http://bad0.example/new/": (0, 0),
    }
    page_counts |= {
        "http://mixed.example/news/": (300, 10),
        "http://MIXED.example/spam/": (10, 300),
        "no url": (1, 1),
    }
    scores = {
        url.removeprefix("http://"): row.quality_score
        for url, row in classify_borderline_pages(spark, page_counts).items()
    }
    assert scores["good1.example/a/"] > 0.85 and scores["bad1.example/a/"] < 0.15
    assert scores["mixed.example/news/"] > 0.9 and scores["MIXED.example/spam/"] < 0.1
    assert scores["bad0.example/new/"] < 0.25
    assert (
        scores["bad1.example/a/"] < scores["sparse.example/a/"] < scores["new.example/"]
    )
    assert scores["new.example/"] == pytest.approx(0.5, abs=0.01)


def test_sampling_noise_does_not_shift_site_priors(spark):
    rows_by_url = classify_borderline_pages(
        spark, {f"http://site{n}.example/": (30 + n % 3, 10 - n % 3) for n in range(12)}
    )
    assert np.ptp([row.path_prior for row in rows_by_url.values()]) < 0.001


def test_handles_edge_case_rows_and_labels(spark):
    rows = make_edge_case_rows() + [
        (100 + n, make_random_text(n, 80) if n % 3 else f"{n} ### " * 50)
        for n in range(90)
    ]
    labels = [(100 + n, int(n % 3 > 0), None) for n in range(60)] + [
        (None, 0, 0),
        (6, None, 1),
        (1, 1, 0),
    ]
    docs = add_conflicting_columns(table(spark, rows), "evidence", "keep", "sound")
    classifier = fit_classifier(
        docs,
        add_conflicting_columns(table(spark, labels * 2, LABEL_SCHEMA), "text"),
        max_rows=50,
    )
    actual = with_quality(
        docs, classifier, expr("nullif(doc_id % 2, 1)"), lit(None).cast("string")
    ).collect()
    assert len(actual) == len(rows) and all(
        0 <= row.quality_score <= 1 for row in actual
    )
    assert all(
        (row.keep, row.quality_score) == (False, 0)
        for row in actual
        if not (row.text or "").strip()
    )
    assert all(
        row.keep == ("#" not in row.text) for row in actual if len(row.text or "") > 200
    )
    assert_conflicting_columns_preserved(actual)


def test_empty_tables(spark):
    classifier = fit_classifier(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert (
        with_quality(table(spark, []), classifier, lit("h"), lit("p")).collect() == []
    )
    row = with_quality(
        table(spark, [(1, "any text")]), classifier, lit("h"), lit("p")
    ).first()
    assert row.keep and math.isclose(row.quality_score, 0.5)
