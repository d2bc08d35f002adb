"""Classify text as main content or boilerplate with a bidirectional LSTM over all leaf blocks of a page.

Each leaf is represented by the sum of its tag path embeddings, its mean hashed word embedding and a few dense features.
"""

import zlib
from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from candlelake.llm import recurrent
from candlelake.llm.html_blocks import Block
from candlelake.llm.recurrent import Weights

PATH_BUCKETS, WORD_BUCKETS = 2**16, 2**14
_LEAF_WIDTH = 32
_WORD_WIDTH = 4
_HIDDEN = 24
_MEASURES = 6
_PAGES_PER_STEP = 24
_FIRST_RATE = 0.02
_WORD_DROPOUT = 0.5
_WORD_DECAY = 1e-4
_BYTE_CODES = np.random.default_rng(0).integers(0, 2**16, 2**16, dtype=np.uint16)


class LeafFeatures(NamedTuple):
    """Flattened leaf features for a batch of pages. The `n_` fields hold the entry counts per page or per leaf."""

    n_leaves: np.ndarray
    measures: np.ndarray
    n_tags: np.ndarray
    tags: np.ndarray
    n_words: np.ndarray
    words: np.ndarray


TrainingExample = tuple[LeafFeatures, np.ndarray]


def encode(pages: Sequence[Sequence[Block]]) -> LeafFeatures:
    """Extract features for each leaf in `pages`, hashing its tag path and all of its words."""
    blocks = [block for page in pages for block in page]
    paths = [_hash_path(block.path) for block in blocks]
    n_words = np.array([block.text.count(" ") + 1 for block in blocks], np.int64)
    links, closed, opened = np.array([block[2:] for block in blocks]).reshape(-1, 3).T
    dense_features = [
        np.log2(np.minimum(n_words, 128)) / 3 - 1,
        links,
        links > 0.5,
        closed > 1,
        opened > 1,
        closed > 2,
    ]
    return LeafFeatures(
        np.array([len(page) for page in pages], np.int64),
        np.stack(dense_features, axis=1, dtype=np.float32),
        np.array([len(path) for path in paths], np.int64),
        np.array([tag for path in paths for tag in path], np.int32),
        n_words,
        _hash_words(
            " ".join(["", *(block.text for block in blocks), ""])
            .encode(errors="replace")
            .lower()
        ),
    )


def predict_main_text_logits(weights: Weights, features: LeafFeatures) -> np.ndarray:
    """Return the log odds that each leaf is main text."""
    return _forward(weights, features)[0] if len(features.measures) else np.empty(0)


def train(examples: Sequence[TrainingExample], steps: int, seed: int = 0) -> Weights:
    """Fit weights by minimising cross-entropy on `examples`. Unseen tags and words get zero embeddings."""
    rng = np.random.default_rng(seed)
    # Train only the embeddings used by the examples, so step cost does not scale with the full table size.
    vocab = {
        name: np.unique(np.concatenate([getattr(x, name) for x, _ in examples]))
        for name in ("tags", "words")
    }
    pages = [
        features._replace(
            **{
                name: buckets.searchsorted(getattr(features, name))
                for name, buckets in vocab.items()
            }
        )
        for features, _ in examples
    ]
    weights = init_weights(len(vocab["tags"]), len(vocab["words"]), rng)
    optimiser = recurrent.Adam(weights)
    for step in range(steps):
        batch_indices = rng.integers(len(pages), size=_PAGES_PER_STEP)
        features = LeafFeatures(
            *map(np.concatenate, zip(*(pages[i] for i in batch_indices)))
        )
        word_mask = np.repeat(
            rng.random(len(batch_indices)) >= _WORD_DROPOUT, features.n_leaves
        )
        gradients = compute_loss_gradients(
            weights,
            features,
            np.concatenate([examples[i][1] for i in batch_indices]),
            word_mask,
        )
        gradients["words"] += _WORD_DECAY * weights["words"]
        optimiser.step(gradients, _FIRST_RATE * (1 - step / steps))
    for name, size in (("tags", PATH_BUCKETS), ("words", WORD_BUCKETS)):
        embeddings = np.zeros((size, weights[name].shape[1]), np.float32)
        embeddings[vocab[name]] = weights[name]
        weights[name] = embeddings
    return weights


def init_weights(n_tags: int, n_words: int, rng: np.random.Generator) -> Weights:
    """Initialise model weights with the given embedding table sizes."""
    weights = {
        "tags": np.zeros((n_tags, _LEAF_WIDTH)),
        "words": np.zeros((n_words, _WORD_WIDTH)),
        "mix": rng.normal(0, 0.2, (_WORD_WIDTH + _MEASURES, _LEAF_WIDTH)),
        **recurrent.initial_weights(_LEAF_WIDTH, _HIDDEN, rng),
        "verdict": rng.normal(0, 0.2, 2 * _HIDDEN + _LEAF_WIDTH),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def compute_loss_gradients(
    weights: Weights,
    features: LeafFeatures,
    labels: np.ndarray,
    word_mask: np.ndarray | bool = True,
) -> Weights:
    """Compute gradients of the mean cross-entropy loss. A leaf's words are dropped where `word_mask` is false."""
    logits, backward = _forward(weights, features, word_mask)
    return backward((recurrent.sigmoid(logits) - labels) / len(labels))


def _forward(
    weights: Weights, features: LeafFeatures, word_mask: np.ndarray | bool = True
) -> tuple[np.ndarray, Callable[[np.ndarray], Weights]]:
    word_scale = (word_mask / features.n_words).astype(np.float32)[:, None]
    content = np.hstack(
        [
            _embedding_bag_sum(weights["words"], features.words, features.n_words)
            * word_scale,
            features.measures,
        ]
    )
    embeddings = np.tanh(
        _embedding_bag_sum(weights["tags"], features.tags, features.n_tags)
        + content @ weights["mix"]
    )
    states, lstm_backward = recurrent.run_bidirectional_lstm(
        weights, embeddings, features.n_leaves
    )
    classifier_inputs = np.hstack([states, embeddings])

    def backward(d_logits: np.ndarray) -> Weights:
        d_states, d_embeddings = np.split(
            np.outer(d_logits, weights["verdict"]), [2 * _HIDDEN], axis=1
        )
        d_inputs, gradients = lstm_backward(d_states)
        d_preactivations = (d_embeddings + d_inputs) * (1 - embeddings**2)
        d_words = d_preactivations @ weights["mix"][:_WORD_WIDTH].T * word_scale
        return gradients | {
            "tags": _scatter_add_gradients(
                d_preactivations, features.tags, features.n_tags, len(weights["tags"])
            ),
            "words": _scatter_add_gradients(
                d_words, features.words, features.n_words, len(weights["words"])
            ),
            "mix": content.T @ d_preactivations,
            "verdict": d_logits @ classifier_inputs,
        }

    return classifier_inputs @ weights["verdict"], backward


def _embedding_bag_sum(
    embeddings: np.ndarray, indices: np.ndarray, bag_sizes: np.ndarray
) -> np.ndarray:
    return np.add.reduceat(
        embeddings.take(indices, axis=0), np.cumsum(bag_sizes) - bag_sizes
    )


def _scatter_add_gradients(
    gradient: np.ndarray, indices: np.ndarray, bag_sizes: np.ndarray, n_rows: int
) -> np.ndarray:
    columns = [
        np.bincount(indices, np.repeat(column, bag_sizes), n_rows)
        for column in gradient.T
    ]
    return np.stack(columns, axis=1, dtype=gradient.dtype)


@lru_cache(maxsize=4096)
def _hash_path(path: frozenset[str]) -> list[int]:
    """Hash a tag path into buckets. The root tag is always included, so its embedding acts as a bias."""
    return sorted(
        zlib.crc32(tag.encode(errors="replace")) % PATH_BUCKETS
        for tag in ("html", *path)
    )


def _hash_words(padded_text: bytes) -> np.ndarray:
    """Hash each word between single spaces into a bucket by summing random codes for its byte bigrams."""
    data = np.frombuffer(padded_text, np.uint8)
    codes = _BYTE_CODES.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    return (
        np.add.reduceat(codes, np.flatnonzero(data[:-1] == ord(" ")), dtype=np.uint16)
        % WORD_BUCKETS
    )
