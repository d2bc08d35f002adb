"""Pipeline that turns raw documents into token ids for training. Part of `candlelake.llm`.

Each stage takes the Spark session, the previous stage's output, and the directory containing the corpus tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size

from candlelake.llm.bpe import BytePairCodec
from candlelake.llm.corpus import COLUMNS, load
from candlelake.llm.decontamination import drop_contaminated
from candlelake.llm.line_dedup import remove_repeated_chunks
from candlelake.llm.pretokens import resolve_tokenizer_path
from candlelake.llm.quality import with_quality
from candlelake.llm.queries import RANK_FILE
from candlelake.llm.simhash import drop_near_duplicates
from candlelake.llm.text_classifier import fit_classifier
from candlelake.llm.workers import utf8
from candlelake.workspace import write_and_reload

DOCUMENT_COLUMNS = COLUMNS["documents"]
# By the last stage the shuffles have filled the executors' heaps, so its workers get a smaller cache than the default.
PRETOKEN_CACHE_SIZE = 125_000


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents using a classifier trained on the labels. Also drop null and blank texts.

    Rows are classified regardless of id, and duplicate rows get the same result. Extra columns are dropped.
    Empty input yields empty output. Texts are never truncated.
    """
    classifier = fit_classifier(docs, load(spark, sf_dir, "labels"))
    scored_docs = with_quality(docs, classifier, host=col("source"), path=col("lang"))
    return scored_docs.filter("keep").select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen line chunks, recompute `n_chars`, and drop documents whose chunks were all removed.

    Null texts, empty texts and duplicate rows are retained. Extra columns are dropped.
    Empty input yields empty output. Texts are never truncated.
    """
    deduplicated = remove_repeated_chunks(docs).filter(
        "n_removed_chunks = 0 OR n_removed_chunks < n_chunks"
    )
    return deduplicated.withColumn(
        "n_chars", expr("if(n_removed_chunks = 0, n_chars, length(text))")
    ).select(*DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster, with null ids sorted last.

    Duplicate rows collapse to one row, as do all documents without words. Extra columns are dropped.
    Empty input yields empty output. Texts are never truncated.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts never match.

    Rows are checked regardless of id, and duplicate rows get the same result. Extra columns are dropped.
    Empty input yields empty output. Texts are never truncated.
    """
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), load(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trips` (whether decoding reproduces the text). Null text has no tokens.

    All rows are retained regardless of id. Extra columns are dropped.
    Empty input yields empty output. Texts are never truncated.
    """
    codec = BytePairCodec(
        spark, resolve_tokenizer_path(RANK_FILE), cache_entries=PRETOKEN_CACHE_SIZE
    )
    return docs.select(
        *DOCUMENT_COLUMNS, codec.round_trip("text").alias("trip")
    ).select(
        *DOCUMENT_COLUMNS,
        col("trip.ids").alias("token_ids"),
        size("trip.ids").cast("long").alias("n_tokens"),
        (col("trip.decoded") == utf8("text")).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_good),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents. Each stage's output is written to the shared directory as Parquet and reloaded."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), name)
    return docs
