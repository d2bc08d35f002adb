"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, row_number

from candlelake.llm.columns import document_key
from candlelake.llm.hamming_index import find_spanning_edges
from candlelake.llm.shingles import shingle_hashes
from candlelake.llm.workers import apply_text_udf
from candlelake.operators.components import find_connected_components
from candlelake.operators.skew import salted_lookup_join, row_hash, unique_column_name
from candlelake.workspace import write_and_reload

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a long with the bits that are set in over half of the text's shingle hashes, or 0 if it has no words."""
    return apply_text_udf(
        partial(_compute_fingerprint, shingle_words=shingle_words), "long", text
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its group.

    Groups are the connected components formed by linking fingerprints that differ in at most `max_distance` bits.
    Null, empty and blank texts have fingerprint 0, which is matched like any other. Duplicate rows are preserved.
    Rows with a null id are included, and `component_id` is null only if every id in the group is null. Other
    columns are ignored, and empty input produces empty output.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return groups.selectExpr(
        "document.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`: the first document, with all its columns.

    Ties between rows with the same id and text are broken by a hash of the other columns. Only those rows are
    ranked. The rest are filtered by one join against the duplicate keys, so their texts are shuffled at most once.
    """
    key_col, is_first_col, rank_col = (
        unique_column_name(docs, name) for name in ("document", "is_first", "place")
    )
    key_stats = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy(col("document").alias("key"))
        .agg(count("*").alias("n_rows"), expr("bool_or(document = first) AS value"))
    )
    duplicate_keys = write_and_reload(
        key_stats.filter("n_rows > 1 OR NOT value"), "copies"
    )
    unique_docs = (
        salted_lookup_join(docs, document_key(), duplicate_keys, is_first_col)
        .filter(isnull(is_first_col))
        .drop(is_first_col)
    )
    if duplicate_keys.filter("value").isEmpty():
        return unique_docs
    tied_docs = salted_lookup_join(
        docs, document_key(), duplicate_keys.filter("value"), is_first_col, "inner"
    )
    window = Window.partitionBy(key_col).orderBy(row_hash(docs))
    ranked = tied_docs.withColumn(key_col, document_key()).withColumn(
        rank_col, row_number().over(window)
    )
    return unique_docs.union(
        ranked.filter(col(rank_col) == 1).drop(key_col, is_first_col, rank_col)
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `document` key, `fingerprint` and `first`, the smallest document key in its group.

    Exact duplicates share a fingerprint, so only distinct fingerprints are indexed and linked.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed = write_and_reload(
        docs.select(document_key().alias("document"), fingerprint), "fingerprints"
    )
    distinct = hashed.groupBy("fingerprint").agg(
        count("*").alias("n_rows"), F.min("document").alias("least")
    )
    distinct = write_and_reload(distinct, "distinct-fingerprints")
    edges = write_and_reload(
        find_spanning_edges(distinct.select("fingerprint"), max_distance), "links"
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_root = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    with_root = write_and_reload(with_root, "roots")
    by_root = with_root.groupBy(col("root").alias("key")).agg(
        count("*").alias("n_rows"), F.min("least").alias("value")
    )
    with_first = salted_lookup_join(
        with_root,
        col("root"),
        write_and_reload(by_root.filter("n_rows > 1"), "groups"),
        "first",
    )
    by_fingerprint = with_first.filter("n_rows > 1 OR first != least").selectExpr(
        "fingerprint AS key", "n_rows", "coalesce(first, least) AS value"
    )
    grouped = salted_lookup_join(
        hashed, col("fingerprint"), write_and_reload(by_fingerprint, "firsts"), "first"
    )
    return grouped.withColumn("first", coalesce("first", "document"))
