"""Corpus tables, each stored as a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "pages": ("page_id", "url", "html"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "quality", "toxic"),
    "embeddings": ("vec_id", "embedding", "label"),
}


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table and select its expected columns."""
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*COLUMNS[name])
