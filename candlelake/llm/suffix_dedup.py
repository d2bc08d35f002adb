"""Exact substring deduplication with a distributed suffix array.

Follows Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022. The result is exact. One
record per suffix would be hundreds of times the size of the corpus, so the suffix array is kept sparse:

1. Each suffix gets a content-defined anchor (a minimizer) within its first `min_bytes` bytes. Equal suffixes
   get the same anchor, so those whose anchor n-gram occurs only once need no sorting.
2. The rest are grouped into runs that share an anchor, then range-partitioned using sampled splitters.
3. Each range is sorted by multikey quicksort. Suffixes that tie with a range boundary are compared with the
   splitters during partitioning, so even a passage that appears in every document causes no bucket skew.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    length,
    lit,
    octet_length,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest, xxh32_digest

from candlelake.llm import suffix_sort
from candlelake.llm.columns import document_key, let
from candlelake.llm.suffix_sort import SuffixRun
from candlelake.llm.workers import byte_strings, apply_batch_udf, apply_text_udf, utf8
from candlelake.operators.skew import salted_lookup_join, unique_column_name
from candlelake.workspace import partitions, write_and_reload

MIN_BYTES = 400
MIN_WORDS = 51
RUNS_PER_BUCKET = 20_000
# Cap on the runs sampled to choose splitters. Each run is shorter than twice `min_bytes`.
MAX_SAMPLE_RUNS = 200_000
_TOKEN_BYTES = 4
_SAMPLES_PER_RANGE = 16
_SUFFIX_BATCH_SIZE = 2**18
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


def remove_repeated_strings(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove duplicate substrings, adding `removed_spans` and the remaining UTF-8 bytes as binary `kept`.

    A byte is removed if it lies in a substring of `min_bytes` bytes that also occurs at another position, in the
    same document or another. All occurrences are removed. Spans are maximal, sorted byte ranges with an exclusive
    `end`. They may split a character, so pass `kept` through `make_valid_utf8` to use it as text.

    Nothing is removed from null or short texts: `kept` is empty or the full text, respectively. Ids are ignored,
    so a repeated row counts as a duplicate. Other columns pass through, and empty input gives empty output.
    """
    if min_bytes < 32:
        raise ValueError("min_bytes must be at least 32")
    key_col = unique_column_name(docs, "document")
    spans_col = unique_column_name(docs, "found")
    spans = _spans_by_document(
        docs.select(document_key().alias("document"), "text"), min_bytes
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(spans.toDF(key_col, spans_col), key_col, "left")
        .withColumn("removed_spans", coalesce(_merged(col(spans_col)), array()))
        .withColumn("kept", _remove_spans(utf8("text"), col("removed_spans")))
        .drop(key_col, spans_col)
    )


def find_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find documents containing `min_words` consecutive words that also occur at another position.

    A passage of short words can fall below the byte threshold of `remove_repeated_strings`, so this builds the
    same suffix array over four-byte word hashes, splitting on ASCII whitespace. `document` is the `document_key`,
    `passages` holds the maximal word spans with an exclusive `end`, and `n_repeated_words` is their total length.

    Null and short texts produce no row, and long texts are not truncated. Rows with the same id and text count as
    duplicates and share one output row. Other columns are ignored, and empty input gives empty output.
    """
    if min_words < 8:
        raise ValueError("min_words must be at least 8")
    tokens = apply_text_udf(
        lambda text: b"".join(map(xxh32_digest, text.split())), "binary", "text"
    )
    texts = write_and_reload(
        docs.select(document_key().alias("document"), tokens.alias("text")),
        "word-tokens",
    )
    merged = _spans_by_document(texts, _TOKEN_BYTES * min_words).withColumn(
        "spans", _merged(col("spans"))
    )
    word_span_sql = f"struct(ceil(span.start / {_TOKEN_BYTES}) AS start, span.end div {_TOKEN_BYTES} AS end)"
    return merged.selectExpr(
        "document", f"transform(spans, span -> {word_span_sql}) AS passages"
    ).selectExpr(
        "*",
        "aggregate(passages, 0L, (total, span) -> total + span.end - span.start) AS n_repeated_words",
    )


def _spans_by_document(texts: DataFrame, depth: int) -> DataFrame:
    spans = collect_set(struct("start", "end")).alias("spans")
    return write_and_reload(
        _find_repeated_spans(texts, depth).groupBy("document").agg(spans), "spans"
    )


def _find_repeated_spans(docs: DataFrame, depth: int) -> DataFrame:
    """Return possibly overlapping (`document`, `start`, `end`) spans that cover all duplicate substrings."""
    candidates = write_and_reload(_find_candidate_segments(docs, depth), "suffixes")
    runs = candidates.filter("segment IS NOT NULL").drop("end")
    schema = candidates.select("document", "start", "end").schema

    def sort_bucket(bucket: pa.Table) -> pa.Table:
        return _find_bucket_spans(bucket, depth)

    # Assign buckets round-robin; hash partitioning would give some tasks several times as many as others.
    partitioned = _assign_buckets(runs, depth).repartitionById(
        2 * partitions(docs.sparkSession), "bucket"
    )
    spans = partitioned.groupBy("bucket").applyInArrow(sort_bucket, schema)
    return spans.union(candidates.filter("segment IS NULL").select(*schema.names))


def _find_candidate_segments(docs: DataFrame, depth: int) -> DataFrame:
    """Apply `_extract_segments` to each document, for anchor n-grams that occur more than once in the corpus."""
    texts = docs.filter(octet_length("text") >= depth)
    hashes = apply_text_udf(
        partial(_anchor_ngram_hashes, depth=depth), "array<long>", "text"
    )
    ngrams = write_and_reload(texts.select("document", hashes.alias("keys")), "leads")
    ngrams = ngrams.select("document", explode("keys").alias("key"))
    repeated_ngrams = (
        ngrams.groupBy("key").agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
    )
    repeated_ngrams = write_and_reload(repeated_ngrams, "shared-leads").withColumn(
        "value", col("key")
    )
    candidates = salted_lookup_join(
        ngrams, col("key"), repeated_ngrams, "lead", "inner"
    )
    candidates = candidates.groupBy("document").agg(collect_set("lead").alias("leads"))

    def extract_batch(batch: pa.Array, hash_lists: pa.Array) -> list[list[tuple]]:
        hash_sets = (
            set(hash_list.values.to_numpy().tolist()) for hash_list in hash_lists
        )
        return [
            _extract_segments(text, hash_set, depth)
            for text, hash_set in zip(byte_strings(batch), hash_sets)
        ]

    return_type = "array<struct<start:int, end:int, anchor:int, segment:binary>>"
    segments = apply_batch_udf(
        extract_batch, return_type, utf8("text"), col("leads")
    ).alias("pieces")
    return (
        texts.join(candidates, "document")
        .select("document", segments)
        .select("document", inline("pieces"))
    )


def _anchor_ngram_bytes(depth: int) -> int:
    return depth // 4


def _iter_anchored_runs(text: bytes, depth: int) -> Iterator[tuple[int, int, int, int]]:
    """Yield the start, end and anchor byte offsets and the anchor n-gram hash of each suffix run.

    A suffix's anchor is the leftmost position with the minimum eight-byte window hash, among the positions that
    leave room for a full anchor n-gram.
    """
    ngram_bytes = _anchor_ngram_bytes(depth)
    n_candidates = depth - ngram_bytes + 1
    n_suffixes = len(text) - depth + 1
    for base in range(0, n_suffixes, _SUFFIX_BATCH_SIZE):
        positions = np.arange(
            min(_SUFFIX_BATCH_SIZE, n_suffixes - base) + n_candidates - 1,
            dtype=np.uint64,
        )
        windows = np.ndarray(len(positions), "<u8", text, offset=base, strides=1)
        minimizers = windows * _GOLDEN_RATIO & _HIGH_32_BITS_MASK | positions
        width = 1
        while step := min(width, n_candidates - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        run_starts = [
            0,
            *(np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist(),
        ]
        anchors = ((minimizers[run_starts] & ~_HIGH_32_BITS_MASK) + base).tolist()
        for start, next_start, anchor in zip(
            run_starts, [*run_starts[1:], len(minimizers)], anchors
        ):
            ngram_hash = xxh3_64_intdigest(text[anchor : anchor + ngram_bytes]) >> 1
            yield base + start, base + next_start - 1 + depth, anchor, ngram_hash


def _anchor_ngram_hashes(text: bytes, depth: int) -> list[int]:
    """Return the text's anchor n-gram hashes, listing each once, or twice if it repeats within the text."""
    counts = Counter(ngram_hash for *_, ngram_hash in _iter_anchored_runs(text, depth))
    return [*counts, *(ngram_hash for ngram_hash, count in counts.items() if count > 1)]


def _extract_segments(text: bytes, ngram_hashes: set[int], depth: int) -> list[tuple]:
    """Return the runs whose anchor n-gram hash is in `ngram_hashes`, each with its `segment` of the text.

    Periodic text produces many identical runs. Only the first two need sorting; the rest are known duplicates
    and are returned as spans without a segment.
    """
    runs = []
    duplicate_spans = []
    segment_counts = Counter()
    for start, end, anchor, ngram_hash in _iter_anchored_runs(text, depth):
        if ngram_hash in ngram_hashes:
            segment = text[start:end]
            segment_counts[segment] += 1
            if segment_counts[segment] <= 2:
                runs.append((start, end, anchor, segment))
            else:
                span_start = (
                    duplicate_spans.pop()[0]
                    if duplicate_spans and duplicate_spans[-1][1] >= start
                    else start
                )
                duplicate_spans.append((span_start, end, None, None))
    return runs + duplicate_spans


def _assign_buckets(runs: DataFrame, depth: int) -> DataFrame:
    """Split runs at the range boundaries and add `starts` and `bucket`. Known duplicates get a null segment."""
    spark, n_runs = runs.sparkSession, runs.count()
    n_buckets = max(2 * partitions(spark), math.ceil(n_runs / RUNS_PER_BUCKET))
    n_ranges = min(n_buckets, MAX_SAMPLE_RUNS // _SAMPLES_PER_RANGE)
    sample = runs.sample(
        min(1.0, n_ranges * _SAMPLES_PER_RANGE / max(n_runs, 1)), seed=0
    ).drop("document")
    tree = suffix_sort.build_splitter_tree(
        _rows_to_runs(sample.toArrow(), depth), _SAMPLES_PER_RANGE, depth
    )
    splitters = spark.sparkContext.broadcast(tree)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            assignments = list(
                suffix_sort.partition_runs(
                    _rows_to_runs(batch, depth), splitters.value, depth
                )
            )
            starts = [run.starts.to_bytes(depth // 8) for run, _ in assignments]
            yield (
                batch.take(pa.array([run.row for run, _ in assignments], pa.int32()))
                .append_column("starts", pa.array(starts, pa.binary()))
                .append_column(
                    "bucket",
                    pa.array([bucket for _, bucket in assignments], pa.int64()),
                )
            )

    bucketed = runs.mapInArrow(
        partition_batches, f"{runs.schema.toDDL()}, starts binary, bucket long"
    )
    # If the capped sample gives too few ranges, subdivide them by anchor n-gram, which keeps equal suffixes together.
    buckets_per_range = math.ceil(n_buckets / n_ranges)
    anchor_ngram = expr(
        f"substring(segment, anchor - start + 1, {_anchor_ngram_bytes(depth)})"
    )
    sub_bucket = col("bucket") * buckets_per_range + pmod(
        xxhash64(anchor_ngram), lit(buckets_per_range)
    )
    fallback_bucket = pmod(
        xxhash64("document", "start", spark_partition_id()), lit(n_buckets)
    )
    segment = when(isnotnull("bucket"), col("segment"))
    return bucketed.withColumns(
        {
            "segment": segment,
            "bucket": coalesce(sub_bucket, fallback_bucket).cast("int"),
        }
    )


def _rows_to_runs(rows: pa.Table | pa.RecordBatch, depth: int) -> list[SuffixRun]:
    """Convert rows to runs of the suffixes in `starts`, or of all the segment's suffixes if that column is absent."""
    ngram_bytes = _anchor_ngram_bytes(depth)
    segments = byte_strings(rows["segment"])
    offsets = (rows["anchor"].to_numpy() - rows["start"].to_numpy()).tolist()
    if "starts" in rows.column_names:
        starts = map(int.from_bytes, byte_strings(rows["starts"]))
    else:
        starts = (
            (2 << offset) - (1 << (offset + depth - len(segment)))
            for segment, offset in zip(segments, offsets)
        )
    return [
        SuffixRun(
            segment[offset : offset + ngram_bytes],
            segment[offset + ngram_bytes :],
            segment[:offset][::-1],
            mask,
            row,
        )
        for row, (segment, offset, mask) in enumerate(zip(segments, offsets, starts))
    ]


def _find_bucket_spans(bucket: pa.Table, depth: int) -> pa.Table:
    """Return the spans of a bucket's duplicate suffixes. A run's suffixes overlap at its anchor, forming one span."""
    confirmed = bucket.filter(bucket["segment"].is_null())
    unsorted = bucket.filter(bucket["segment"].is_valid())
    duplicates = list(
        suffix_sort.find_repeated_suffixes(_rows_to_runs(unsorted, depth), depth)
    )
    starts = [run.starts for run in duplicates] + [
        int.from_bytes(mask) for mask in byte_strings(confirmed["starts"])
    ]
    location_cols = ["document", "anchor"]
    rows = unsorted.select(location_cols).take(
        pa.array([run.row for run in duplicates], pa.int32())
    )
    rows = pa.concat_tables([rows, confirmed.select(location_cols)])
    anchors = rows["anchor"].to_numpy()
    max_offsets = np.array([mask.bit_length() - 1 for mask in starts], np.int32)
    min_offsets = np.array(
        [(mask & -mask).bit_length() - 1 for mask in starts], np.int32
    )
    return pa.table(
        {
            "document": rows["document"],
            "start": anchors - max_offsets,
            "end": anchors - min_offsets + depth,
        }
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping and adjacent spans.

    With starts and ends sorted independently, there is a gap wherever an end precedes the next start.
    """

    def merge_intervals(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(get(ends, i - 1) < start, lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        array(sort_array(spans["start"]), sort_array(spans["end"])), merge_intervals
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes of `content` outside `spans`, which must be in ascending order."""
    starts = array_prepend(spans["end"], 0)

    def extract_gaps(data: Column) -> Column:
        ends = array_append(spans["start"], length(data))
        return zip_with(
            starts,
            ends,
            lambda start, end: substr(data, start + 1, end - start).cast("string"),
        )

    return array_join(let(content, extract_gaps), "").cast("binary")
