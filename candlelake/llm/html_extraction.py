"""Extract the main text of web pages with a recurrent model that classifies each block using whole-page context."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit, pmod, xxhash64

from candlelake.llm import block_labeller
from candlelake.llm.html_blocks import Block, extract_leaf_blocks
from candlelake.llm.html_examples import (
    generate_synthetic_page,
    label_blocks_by_landmarks,
)
from candlelake.llm.recurrent import Weights
from candlelake.llm.workers import (
    byte_strings,
    apply_batch_udf,
    broadcast_worker_state,
    utf8,
)

TRAINING_PAGES = 300
TRAINING_PAGE_BYTES = 2**18
SYNTHETIC_PAGES = 1_500
TRAINING_STEPS = 400


def fit_labeller(
    pages: DataFrame,
    max_pages: int = TRAINING_PAGES,
    max_page_bytes: int = TRAINING_PAGE_BYTES,
    composed_pages: int = SYNTHETIC_PAGES,
    steps: int = TRAINING_STEPS,
) -> Weights:
    """Train the model on a sample of at most `max_pages` pages, none longer than `max_page_bytes`.

    Sampled pages with landmarks are used as training examples, and the whole sample supplies the vocabulary for
    `composed_pages` synthetic pages. Sampling is hash-based, so the same input produces the same model. Null and
    empty pages are skipped; if no pages remain, the synthetic pages use numbers as their vocabulary.
    """
    eligible = pages.select(utf8("html").alias("html")).filter(
        length("html").between(1, max_page_bytes)
    )
    # Downsample first, or every partition would send its own top `max_pages` rows to be merged.
    downsampled = eligible.filter(
        pmod(xxhash64("html"), lit(pages.count() + 1)) < 2 * max_pages
    ).distinct()
    sample = [
        _parse_blocks(html)
        for (html,) in downsampled.orderBy(xxhash64("html")).take(max_pages)
    ]
    sample_words = (
        word
        for blocks in sample
        for block in blocks
        for word in block.text.split()
        if word.isalnum()
    )
    words = list(sample_words) or [str(number) for number in range(1_000)]
    labelled_pages = itertools.chain(
        ((blocks, label_blocks_by_landmarks(blocks)) for blocks in sample),
        (generate_synthetic_page(words, seed) for seed in range(composed_pages)),
    )
    examples = [
        (block_labeller.encode([blocks]), np.array(labels))
        for blocks, labels in labelled_pages
        if labels
    ]
    return block_labeller.train(examples, steps)


def with_main_text(pages: DataFrame, labeller: Weights) -> DataFrame:
    """Add a `text` column with the blocks of `html` that the labeller classifies as main text, one per line.

    Pages are processed without truncation or a shuffle. A null or empty page, or one without main text, yields
    an empty string. Ids are not used, and duplicate rows get the same result. Other columns pass through, except
    that an existing `text` column is overwritten. Empty input produces empty output.
    """
    get_weights = broadcast_worker_state(pages.sparkSession, dict, labeller)

    def extract_main_text(html_batch: pa.Array) -> list[str]:
        batch = [_parse_blocks(html) for html in byte_strings(html_batch)]
        is_main = iter(
            (
                block_labeller.predict_main_text_logits(
                    get_weights(), block_labeller.encode(batch)
                )
                > 0
            ).tolist()
        )
        return [
            "\n".join(block.text for block in blocks if next(is_main))
            for blocks in batch
        ]

    return pages.withColumn(
        "text", apply_batch_udf(extract_main_text, "string", utf8("html"))
    )


def _parse_blocks(html: bytes) -> list[Block]:
    return extract_leaf_blocks(html.decode(errors="replace"))
