"""Training data quality classifier: a logistic regression on statistics of each document's full text.

The statistics separate prose from junk in any space-delimited language. They are combined with `toxicity`
scores, which are learned from the labels using hashed words and character n-grams.
"""

import math
import string
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from candlelake.llm.columns import document_key
from candlelake.llm.sketches import sketch
from candlelake.llm.toxicity import GRADES, FeatureCounts, ToxicityModel
from candlelake.llm.workers import byte_strings, apply_batch_udf, utf8
from candlelake.operators.ordering import top_n_per_group
from candlelake.workspace import write_and_reload

MAX_TRAINING_ROWS = 30_000
_L2_PENALTY = 0.01
_MAX_STEPS = 200

# The fraction of a text in each character class is a feature. Non-ASCII bytes count as lowercase letters.
_CHARACTER_CLASSES = [
    list(characters.encode())
    for characters in (
        string.ascii_uppercase,
        string.digits,
        " \t",
        "\n",
        ".,;:",
        "!?",
        "#$%&*+<=>@\\^_`{|}~",
    )
]


@dataclass(frozen=True)
class TextClassifier:
    """A fitted classifier. `weights` give the log odds that a text is good; `base_rate` is the class prior."""

    toxicity: Broadcast[ToxicityModel]
    weights: np.ndarray
    base_rate: float

    def evidence(self, text: Column | str) -> Column:
        """Return the text's log-likelihood ratio of good versus bad, or null if it has no words."""
        return apply_batch_udf(self._evidence, "double", utf8(text))

    def _evidence(self, batch: pa.Array) -> list[float | None]:
        texts = byte_strings(batch)
        prior_log_odds = math.log(self.base_rate / (1 - self.base_rate))
        vectors = map(_features, texts, self.toxicity.value.of(texts))
        return [
            (
                None
                if features is None
                else float(features @ self.weights) - prior_log_odds
            )
            for features in vectors
        ]


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> TextClassifier:
    """Fit a classifier on `labels` (`doc_id` and 0/1 `quality` and `toxic`). Good means high quality and not toxic.

    Samples at most `max_rows` labelled documents by id hash and removes near-duplicates. Labels with a null id or
    quality are ignored, a null `toxic` counts as 0, and conflicting labels resolve to the worst. If documents
    share an id, the first is used. With no training examples, the log-likelihood ratio is always 0.
    """
    examples = write_and_reload(
        _sample_training_examples(docs, labels, max_rows), "examples"
    )
    toxic_rate = examples.selectExpr("(count_if(toxic) + 1) / (count(*) + 2)").first()[
        0
    ]
    toxicity = docs.sparkSession.sparkContext.broadcast(
        ToxicityModel(FeatureCounts.of(examples), toxic_rate)
    )

    def featurize(texts: pa.Array, toxic: pa.Array) -> list[np.ndarray]:
        labelled = list(zip(byte_strings(texts), toxic.to_pylist()))
        groups = {
            is_toxic: [text for text, label in labelled if label == is_toxic]
            for is_toxic in (True, False)
        }
        scores = {
            is_toxic: toxicity.value.of(group, is_toxic)
            for is_toxic, group in groups.items()
        }
        return [_features(text, next(scores[label])) for text, label in labelled]

    sample = examples.select(
        apply_batch_udf(featurize, "array<double>", utf8("text"), col("toxic")), "good"
    ).toArrow()
    targets = sample["good"].to_numpy().astype(float)
    n_features = len(_features(b"a", [0] * 2 * len(GRADES)))
    matrix = sample[0].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    return TextClassifier(
        toxicity,
        _fit_logistic_regression(matrix, targets),
        (targets.sum() + 1) / (len(targets) + 2),
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    sampled_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(expr("min(quality) = 1 AS sound"), expr("bool_or(toxic <=> 1) AS toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    labelled = top_n_per_group(labelled, ["doc_id"], [document_key()], 1)
    # Deduplicate on the minimum shingle hash, which near-duplicates usually share.
    # Keeping them would make rare words look like toxicity markers.
    sketched = labelled.withColumn("family", sketch("text", k=1)).filter(
        "size(family) > 0"
    )
    return top_n_per_group(sketched, ["family"], ["doc_id"], 1).selectExpr(
        "text", "toxic", "sound AND NOT toxic AS good"
    )


def _features(text: bytes, toxicity_scores: list[float]) -> np.ndarray | None:
    words = text.split()
    if not words:
        return None
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256).tolist()
    lines = text.splitlines()
    ratios = [
        *(
            sum(byte_counts[b] for b in char_class) / len(text)
            for char_class in _CHARACTER_CLASSES
        ),
        sum(map(eq, words, words[1:])) / len(words),
        (
            1 - len(set(zip(words, words[1:], words[2:]))) / (len(words) - 2)
            if len(words) > 2
            else 0
        ),
        1 - len(set(lines)) / len(lines),
    ]
    # The square root spreads out small ratios. Ratios from very short texts are noisy, so shrink them towards 0.
    reliability = len(words) / (len(words) + 10)
    return np.array([1, reliability, *toxicity_scores, *reliability * np.sqrt(ratios)])


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit an L2-regularised logistic regression by Newton's method, halving any step that increases the loss."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * targets) * (features @ weights)).sum()
            + _L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (probabilities - targets) + _L2_PENALTY * weights
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-9:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    raise ArithmeticError(f"the classifier did not converge in {_MAX_STEPS} steps")
