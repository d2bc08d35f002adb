"""Document quality scoring from text and source site, using hierarchical empirical Bayes.

Each host's rate of good documents has a beta prior centered on the corpus-wide rate, and each path's rate has
one centered on its host's rate. The prior strengths are estimated from the whole corpus by the method of
moments. Sites with few documents are therefore shrunk toward the parent level, and the estimates are fully
pooled if there is no between-site variance. A document's prior is the leave-one-out rate of its path.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    struct,
    try_parse_url,
)

from candlelake.llm.text_classifier import TextClassifier
from candlelake.operators.skew import salted_lookup_join, unique_column_name
from candlelake.workspace import write_and_reload

# Bounds on the prior strength (in documents), and the margin that keeps site priors away from 0 and 1.
_PRIOR_STRENGTH_BOUNDS = (1.0, 1e6)
_PROBABILITY_EPSILON = 1e-3


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def url_section(url: Column | str) -> Column:
    """Return the first directory of a URL's path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def with_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Add `quality_score`, the probability that a document is good, and `keep`, true if it is at least `threshold`.

    The score combines the classifier's `text_score` with `path_prior`, which is shrunk toward `host_prior`.

    Null, empty or blank texts score 0, have `keep` set to false and do not affect site priors. A null host or
    path is treated as a regular site. Ids are ignored, so each duplicate row is counted. Other columns pass
    through, and empty input produces empty output.
    """
    evidence_col = unique_column_name(docs, "evidence")
    site_col = unique_column_name(docs, "site")
    site_key = struct(host.alias("host"), path.alias("path"))
    text_score = _chance(
        col(evidence_col) + math.log(classifier.base_rate / (1 - classifier.base_rate))
    )
    # Classify twice, once for the site statistics and once for the row scores, to avoid materializing the texts.
    classified = docs.withColumn(evidence_col, classifier.evidence("text"))
    path_stats = _aggregate_quality_counts(
        classified.select(site_key, isnotnull(evidence_col).cast("int"), text_score)
    )
    host_stats = _aggregate_quality_counts(
        path_stats.selectExpr("struct(key.host)", "value.n", "value.good")
    )
    sites = salted_lookup_join(path_stats, struct("key.host"), host_stats, "host")
    sites = write_and_reload(
        sites.selectExpr("key", "n_rows", "struct(host, value AS path) AS value"),
        "sites",
    )

    global_rate = lit(
        host_stats.selectExpr(
            "coalesce((sum(value.good) + 1) / (sum(value.n) + 2), 0.5D)"
        ).first()[0]
    )
    host_strength = _estimate_prior_strength(host_stats, col("value"), global_rate)
    other_paths_rate = _posterior_mean(
        col("value.host"), col("value.path"), global_rate, host_strength
    )
    path_strength = _estimate_prior_strength(sites, col("value.path"), other_paths_rate)

    doc_counts = struct(
        isnotnull(evidence_col).cast("int").alias("n"),
        coalesce(text_score, lit(0)).alias("good"),
    )
    host_prior = _posterior_mean(
        col(site_col)["host"], doc_counts, global_rate, host_strength
    )
    path_prior = _posterior_mean(
        col(site_col)["path"], doc_counts, host_prior, path_strength
    )
    score = coalesce(
        _chance(col(evidence_col) + log(path_prior / (1 - path_prior))), lit(0.0)
    )
    output_columns = {
        "text_score": doc_counts["good"],
        "host_prior": host_prior,
        "path_prior": path_prior,
        "quality_score": score,
        "keep": isnotnull(evidence_col) & (score >= threshold),
    }
    joined = salted_lookup_join(docs, site_key, sites, site_col).withColumn(
        evidence_col, classifier.evidence("text")
    )
    return joined.withColumns(output_columns).drop(evidence_col, site_col)


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _aggregate_quality_counts(df: DataFrame) -> DataFrame:
    """Aggregate by key into a row count and a `value` struct of document count `n` and expected `good` count."""
    totals = struct(
        F.sum("n").alias("n"), coalesce(F.sum("good"), lit(0)).alias("good")
    ).alias("value")
    grouped = df.toDF("key", "n", "good").groupBy("key")
    return write_and_reload(grouped.agg(count("*").alias("n_rows"), totals), "tallies")


def _posterior_mean(
    counts: Column, held_out: Column, prior: Column, strength: float
) -> Column:
    """Return a site's posterior good-document rate, excluding `held_out`, with `strength` as the prior sample size."""
    rate = (counts["good"] - held_out["good"] + strength * prior) / (
        counts["n"] - held_out["n"] + strength
    )
    return least(
        greatest(rate, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )


def _estimate_prior_strength(
    sites: DataFrame, counts: Column, expected_rate: Column
) -> float:
    """Estimate the strength of the beta prior from the overdispersion across sites.

    Given an intra-site correlation `r`, the Pearson statistic of a site with `n` documents has mean
    `1 + (n - 1) * r`, and the prior strength is `1 / r - 1` documents.
    """
    n = counts["n"]
    pearson = (counts["good"] - n * expected_rate) ** 2 / (
        n * expected_rate * (1 - expected_rate)
    )
    correlation = (
        sites.filter(n > 1).agg(F.sum(pearson - 1) / F.sum(n - 1)).first()[0] or 0.0
    )
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    return max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)
