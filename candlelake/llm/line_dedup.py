"""Deduplicate blocks of lines across a corpus, using only built-in DataFrame functions.

Text is split by content-defined chunking, with a rolling hash over line hashes. A boundary depends only on the
lines just before it, so a passage is chunked the same way regardless of its offset or of insertions above it.
Where the hash leaves an oversized chunk, as in periodic text, boundaries are forced at fixed offsets from its start.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    get,
    greatest,
    instr,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from candlelake.llm.columns import document_key, let
from candlelake.operators.skew import salted_lookup_join, unique_column_name
from candlelake.workspace import write_and_reload

WINDOW_LINES = 2
# One line in two is a candidate boundary, which puts content-defined boundaries four lines apart on average.
DIVISOR = 2
MAX_LINES = 4
_TWO_LINES_OF_TEXT = r"\S[^\S\n]*+\n\s*+\S"


def split_line_chunks(
    text: Column | str,
    window_lines: int = WINDOW_LINES,
    divisor: int = DIVISOR,
    max_lines: int = MAX_LINES,
) -> Column:
    """Split text into chunks that reproduce it when joined with newlines. Null text yields null.

    A line is a candidate boundary if `divisor` divides the rolling hash of the `window_lines` lines ending with it.
    The text is split after it unless the previous line is also a candidate, or a single line would be left at either
    end. A chunk longer than `max_lines` is split again every `max_lines - 1` lines, unless that would leave a single
    trailing line. Every chunk therefore has two to `max_lines` lines, provided the text has at least two.
    """
    if max_lines < 3:
        raise ValueError("max_lines must be at least 3")

    def find_boundaries(hashes: Column) -> Column:
        def is_candidate(index: Column) -> Column:
            return pmod(_rolling_hash(hashes, index, window_lines), lit(divisor)) == 0

        def boundary_after(_: Column, index: Column) -> Column:
            is_interior = index.between(1, size(hashes) - 3)
            return when(
                is_interior & is_candidate(index) & ~is_candidate(index - 1), index + 1
            )

        interior_bounds = array_compact(transform(hashes, boundary_after))
        return concat(lit([0]), interior_bounds, array(size(hashes)))

    def add_forced_boundaries(bounds: Column) -> Column:
        def get_chunk_starts(start: Column, index: Column) -> Column:
            max_start = greatest(start, get(bounds, index + 1) - 2)
            return sequence(start, max_start, lit(max_lines - 1))

        return flatten(transform(bounds, get_chunk_starts))

    def build_chunks(lines: Column, bounds: Column) -> Column:
        def build_chunk(start: Column, index: Column) -> Column:
            return array_join(
                transform(sequence(start, bounds[index + 1] - 1), lambda i: lines[i]),
                "\n",
            )

        return transform(F.slice(bounds, 1, size(bounds) - 1), build_chunk)

    def split_into_chunks(lines: Column) -> Column:
        hashes = transform(lines, lambda line: xxhash64(line))
        all_bounds = let(let(hashes, find_boundaries), add_forced_boundaries)
        return let(all_bounds, lambda bounds: build_chunks(lines, bounds))

    return let(split(text, "\n"), split_into_chunks)


def remove_repeated_chunks(
    docs: DataFrame,
    window_lines: int = WINDOW_LINES,
    divisor: int = DIVISOR,
    max_lines: int = MAX_LINES,
) -> DataFrame:
    """Remove duplicate chunks from each row's `text`, and add `n_chunks` and `n_removed_chunks`.

    A chunk is removed if it has at least two non-blank lines and is byte-identical to a chunk in an earlier
    document or earlier in the same document. The first occurrence is kept.

    Null text stays null and has no chunks; text that loses all its chunks becomes empty. Rows with the same id
    and text count as one document: they get the same result and are not deduplicated against each other. Other
    columns pass through, and empty input produces empty output.
    """
    chunks = split_line_chunks("text", window_lines, divisor, max_lines)
    key_col, candidates_col, result_col = (
        unique_column_name(docs, name) for name in ("document", "suspects", "outcome")
    )
    deduplicated = (
        docs.withColumn(key_col, document_key())
        .join(
            _find_duplicate_candidates(docs, chunks).toDF(key_col, candidates_col),
            key_col,
            "left",
        )
        .withColumn(
            result_col,
            _remove_confirmed_duplicates(chunks, coalesce(candidates_col, array())),
        )
    )
    output_columns = {
        "text": col(result_col)["text"],
        "n_chunks": coalesce(col(result_col)["n_chunks"], lit(0)),
        "n_removed_chunks": coalesce(col(result_col)["n_removed"], lit(0)),
    }
    return deduplicated.withColumns(output_columns).drop(
        key_col, candidates_col, result_col
    )


def _rolling_hash(hashes: Column, index: Column, window_lines: int) -> Column:
    """Compute a cyclic polynomial hash (Buzhash): the XOR of the line hashes, each rotated by its lag from `index`."""
    window_hash = hashes[index]
    for lag in range(1, window_lines):
        lag_hash = coalesce(get(hashes, index - lag), lit(0))
        window_hash = window_hash.bitwiseXOR(
            shiftleft(lag_hash, lag).bitwiseOR(shiftrightunsigned(lag_hash, 64 - lag))
        )
    return window_hash


def _prefix_with_position(chunk: Column, place: Column) -> Column:
    return concat(place.cast("string"), lit(":"), chunk)


def _find_duplicate_candidates(docs: DataFrame, chunks: Column) -> DataFrame:
    """Collect each document's positions whose hash matches an earlier chunk, as `position:earlier chunk` strings."""
    occurrences = (
        docs.select(document_key().alias("document"), "text")
        .select("document", posexplode(chunks).alias("place", "chunk"))
        .filter(col("chunk").rlike(_TWO_LINES_OF_TEXT))
        .select(
            struct("document", "place").alias("site"),
            xxhash64("chunk").alias("key"),
            "chunk",
        )
    )
    duplicates = (
        occurrences.groupBy("key", "chunk")
        .agg(count("*").alias("n_rows"), F.min("site").alias("first"))
        .filter("n_rows > 1")
        .select("key", "n_rows", struct("first", "chunk").alias("value"))
    )
    matches = salted_lookup_join(
        occurrences.drop("chunk"),
        col("key"),
        write_and_reload(duplicates, "chunks"),
        "earlier",
        "inner",
    )
    return (
        matches.filter("site != earlier.first")
        .groupBy("site.document")
        .agg(
            collect_set(_prefix_with_position(col("earlier.chunk"), col("site.place")))
        )
    )


def _remove_confirmed_duplicates(chunks: Column, candidates: Column) -> Column:
    """Drop chunks that match a candidate by position and bytes, and return the remaining text with chunk counts."""

    def build_result(all_chunks: Column, retained: Column) -> Column:
        unprefixed = transform(
            retained, lambda chunk: substr(chunk, instr(chunk, ":") + 1)
        )
        return struct(
            array_join(unprefixed, "\n").alias("text"),
            array_size(all_chunks).alias("n_chunks"),
            (array_size(all_chunks) - array_size(retained)).alias("n_removed"),
        )

    prefixed = transform(chunks, _prefix_with_position)
    return let(
        prefixed,
        lambda all_chunks: let(
            array_except(all_chunks, candidates),
            lambda retained: build_result(all_chunks, retained),
        ),
    )
