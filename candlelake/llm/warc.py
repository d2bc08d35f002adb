"""Write pages to WARC archives and read archives record by record.

Each task streams its files through PyArrow, so they can be any size but must be on a file system that PyArrow
supports: a shared mount, HDFS, S3, GCS or Azure. Paths follow Spark conventions, so `s3a://` and `viewfs://`
both work. PyArrow reads credentials from the executors' environment, not from the Hadoop configuration.
"""

import re
import string
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, sha2, struct
from pyspark.sql.pandas.types import from_arrow_schema

from candlelake.llm.warc_format import (
    DamagedArchive,
    iter_gzip_members,
    build_page_record,
    parse_record,
)
from candlelake.llm.workers import BATCH_BYTES, configure_arrow_batch_size, utf8
from candlelake.operators.skew import salted_lookup_join, unique_column_name
from candlelake.sources import filesystem
from candlelake.workspace import partitions, write_and_reload

MIN_REVISIT_BYTES = 100

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date: datetime | None = None,
) -> int:
    """Write one WARC record per row (`page_id`, `url`, `html`) to a new `folder` and return the record count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the first page by id (nulls last), then URL, is
    written as a response record and the rest as revisits of it. Rows with the same id, URL and payload produce
    identical records. A null `html` becomes an empty payload, a null `url` becomes `about:blank`, and other
    columns are ignored. Empty input produces a folder with no archives.

    Each task writes one archive to a hidden temporary file and renames it on completion, so task retries are
    idempotent. `_SUCCESS` marks the folder as complete.
    """
    spark = pages.sparkSession
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)
    page = struct(isnull("page_id").alias("no_id"), "page_id", "url").alias("page")
    hashed = pages.select(page, utf8("html").alias("payload")).withColumn(
        "key", sha2("payload", 256)
    )
    payloads = hashed.groupBy("key").agg(
        count("*").alias("n_rows"), F.min("page").alias("value")
    )
    joined = salted_lookup_join(
        hashed,
        col("key"),
        write_and_reload(payloads.where("n_rows > 1"), "payloads"),
        "first",
    )
    is_revisit = f"page != first AND length(payload) >= {min_revisit_bytes}"
    records = joined.selectExpr(
        "page",
        "key AS digest",
        f"if({is_revisit}, X'', payload) AS payload",
        f"if({is_revisit}, first, null) AS original",
    )
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_archive, folder=filesystem.resolve_uri(spark, folder), date=timestamp
    )
    configure_arrow_batch_size(spark)
    n_written = (
        records.mapInArrow(write_partition, "n_records long")
        .agg(F.sum("n_records"))
        .first()[0]
    )
    filesystem.create_marker(spark, f"{folder}/_SUCCESS")
    return n_written or 0


def read_archives(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Recursively read the `*.warc.gz` files in `folder`, returning one row per record and verifying digests.

    A corrupt record fails the job. If `strict` is false, it produces a row with only `file`, `offset` and
    `problem`, and reading continues; a decompression error produces such a row without an offset and skips the
    rest of that file. Revisit records have an empty `payload`; see `resolve_revisits`.
    """
    folder_uri = filesystem.resolve_uri(spark, folder)
    listing = spark.read.load(
        unquote(folder_uri),
        "binaryFile",
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    files = listing.select("_metadata.file_path").repartition(partitions(spark))
    records = files.mapInArrow(
        partial(_read_archives, strict=strict), from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.selectExpr(
        "headers['warc-type'] AS record_type",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-refers-to'] AS refers_to_record",
        "try_cast(headers['warc-page-id'] AS long) AS page_id",
        "headers['warc-target-uri'] AS url",
        "try_cast(headers['warc-date'] AS timestamp) AS date",
        "headers['warc-payload-digest'] AS payload_digest",
        "*",
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an `original` struct with the given `columns` of the referenced record, or null if there is none.

    The input is materialised so that the archives are read only once; select only the columns you need.
    """
    records, original_col = write_and_reload(records, "records"), unique_column_name(
        records, "original"
    )
    reference_counts = records.groupBy(col("refers_to_record").alias("key")).agg(
        count("*").alias("n_rows")
    )
    lookup = records.select(
        col("record_id").alias("key"), struct(*columns).alias("value")
    )
    originals = write_and_reload(
        reference_counts.join(lookup.dropDuplicates(["key"]), "key"), "originals"
    )
    revisits = salted_lookup_join(
        records.where("refers_to_record IS NOT NULL"),
        col("refers_to_record"),
        originals,
        original_col,
    )
    resolved = revisits.unionByName(
        records.where("refers_to_record IS NULL"), allowMissingColumns=True
    )
    return (
        resolved
        if original_col == "original"
        else resolved.drop("original").withColumnRenamed(original_col, "original")
    )


def _to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI for PyArrow, which requires ASCII and uses `s3:` instead of per-connector schemes."""
    return re.sub("^s3[an]:", "s3:", quote(hadoop_uri, safe=string.punctuation))


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    def build_gzip_member(row: dict) -> bytes:
        page, original = (
            ref and (ref["page_id"], ref["url"])
            for ref in (row["page"], row["original"])
        )
        return build_page_record(page, row["digest"], date, row["payload"], original)

    members = (build_gzip_member(row) for batch in batches for row in batch.to_pylist())
    if first_member := next(members, None):
        fs, root = FileSystem.from_uri(_to_arrow_uri(folder))
        fs.create_dir(root)
        temp_path = f"{root}/.{uuid.uuid4().hex}.open"
        n_records = 1
        with fs.open_output_stream(temp_path, buffer_size=BATCH_BYTES) as archive:
            archive.write(first_member)
            for n_records, member in enumerate(members, 2):
                archive.write(member)
        fs.move(temp_path, f"{root}/part-{TaskContext.get().partitionId():05d}.warc.gz")
        yield pa.record_batch({"n_records": [n_records]})


def _read_archives(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file in (file for batch in batches for file in batch.column(0).to_pylist()):
        for row, n_bytes in _iter_archive_rows(file):
            if strict and "problem" in row:
                raise DamagedArchive(f"{file}: {row['problem']}")
            rows.append({"file": file, **row})
            buffered_bytes += n_bytes
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_archive_rows(file: str) -> Iterator[tuple[dict, int]]:
    """Yield a row and its size in bytes for each record or error in one archive."""
    fs, path = FileSystem.from_uri(_to_arrow_uri(file))
    with fs.open_input_stream(
        path, compression=None, buffer_size=BATCH_BYTES
    ) as archive:
        try:
            for offset, member in iter_gzip_members(archive):
                try:
                    row = parse_record(member)._asdict()
                except DamagedArchive as error:
                    row = {"problem": f"the record at byte {offset}: {error}"}
                yield {"offset": offset, **row}, len(member)
        except DamagedArchive as error:
            yield {"problem": str(error)}, 0
