"""Predefined corpus-wide reports. Each takes a Spark session and the directory containing the `corpus` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad

from candlelake.llm import warc
from candlelake.llm.bpe import BytePairCodec
from candlelake.llm.columns import document_key
from candlelake.llm.corpus import load
from candlelake.llm.decontamination import with_contamination
from candlelake.llm.html_extraction import fit_labeller, with_main_text
from candlelake.llm.line_dedup import remove_repeated_chunks
from candlelake.llm.pretokens import resolve_tokenizer_path
from candlelake.llm.quality import with_quality
from candlelake.llm.sharding import assign_shards
from candlelake.llm.simhash import find_near_duplicate_groups
from candlelake.llm.suffix_dedup import remove_repeated_strings, find_repeated_passages
from candlelake.llm.text_classifier import fit_classifier
from candlelake.llm.token_counts import with_token_counts
from candlelake.llm.workers import utf8
from candlelake.workspace import new_temp_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
N_SHARDS = 16
TOKEN_LIMIT = 512

# DuckDB SQL equivalents of `archive_round_trip` and `benchmark_overlap`.
ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL)
        AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type,
    refers_to
FROM referring
"""
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT CAST(id AS varchar) AS item, width, array_to_string(words[start : start + width - 1], ' ') AS phrase
    FROM (SELECT *, least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0),
        generate_series(1, len(words) - width + 1) AS starts(start)
), phrases AS (
    SELECT id, width, unnest(list_transform(
        generate_series(1, len(words) - width + 1),
        lambda start: {'start': start, 'phrase': array_to_string(words[start : start + width - 1], ' ')}
    ), recursive := true)
    FROM texts, (SELECT DISTINCT width FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT id, item, unnest(range(start, start + width)) AS place
          FROM phrases JOIN windows USING (width, phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
"""


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    archive_dir = new_temp_path(spark, "archives")
    warc.write_archives(load(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir).selectExpr(
        "record_id",
        "refers_to_record",
        "record_type",
        "page_id",
        "payload_digest",
        "length(payload) AS size",
    )
    return warc.resolve_revisits(records, ["page_id", "size"]).selectExpr(
        "page_id",
        "bigint(if(record_type = 'revisit', original.size, size)) AS payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is dropped when all long duplicate substrings are removed.

    Two additional columns report words in repeated passages of over 50 words, even those too short to be removed.
    """
    docs = load(spark, data_dir, "documents")
    removal_stats = (
        remove_repeated_strings(docs)
        .withColumn("document", document_key())
        .selectExpr(
            "document",
            "doc_id",
            "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
            "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
            "bigint(size(removed_spans)) AS n_spans",
            "sha2(kept, 256) AS kept_sha256",
        )
    )
    return removal_stats.join(
        find_repeated_passages(docs), "document", "left"
    ).selectExpr(
        *removal_stats.columns[1:],
        "coalesce(n_repeated_words, 0) AS n_repeated_words",
        "n_repeated_words IS NOT NULL AS has_repeated_passage",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing chunks of lines that appear earlier in the corpus."""
    deduplicated = remove_repeated_chunks(load(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_chunks", "n_removed_chunks")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. `law` is `rows`, meaning shard row counts differ by at most one."""
    size = length(utf8("text")).cast("long") + 1
    checksum = crc32(utf8("text"))
    docs = load(spark, data_dir, "documents").select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32")
    )
    return assign_shards(docs, N_SHARDS).selectExpr(
        *docs.columns, "'rows' AS law", "shard", "slot", "int(null) AS grown_shard"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(RANK_FILE))
    tokenized = load(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip("text", packed=True).alias("trip")
    )
    return tokenized.selectExpr(
        "doc_id",
        "length(trip.ids) div 4 AS n_tokens",
        "sha2(trip.ids, 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and the benchmark items matched."""
    contamination = with_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Documents have no URL, so `source` is used as the host and `lang` as the path."""
    docs = load(spark, data_dir, "documents")
    classifier = fit_classifier(docs, load(spark, data_dir, "labels"))
    scored = with_quality(docs, classifier, host=col("source"), path=col("lang"))
    return scored.select(
        "doc_id", "keep", "quality_score", "text_score", "host_prior", "path_prior"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    return with_token_counts(
        load(spark, data_dir, "documents"), resolve_tokenizer_path(TOKENIZER_FILE)
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, using a labeller fitted on a sample of the pages."""
    pages = load(spark, data_dir, "pages")
    extracted = with_main_text(pages, fit_labeller(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )
