"""All-or-nothing readers for landing files, each containing one JSON array of objects or CSV with its own header.

Both readers return one row per file with `file_path` and `records`: an array of maps from field name to string, or
null if the file is malformed. A malformed file does not affect the others. Each file is parsed by a single task, so
it must fit in that task's memory.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    concat,
    forall,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from candlelake import schemas
from candlelake.functions import json_fields, times
from candlelake.sources import filesystem
from candlelake.workspace import session_settings

_CSV_LINE_PATTERN = r'(?:[^"\r\n]++|"[^"]*+")++'
_CSV_FIELD_PATTERN = r'\G((?:"[^"]*+")++|[^,"]*+),'


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that packs files into tasks by size and limits listing to a few tasks per core.

    By default, Spark assumes a 4 MB open cost per file, so each task gets few files, and it starts one listing task
    per folder.
    """
    settings = {
        "spark.sql.files.openCostInBytes": "16k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
    }
    return session_settings(spark, settings)


def read_json_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON files under `folder`. A valid file is exactly one complete array containing only objects."""
    # End the wrapper with a sentinel, the text's hash, so text that closes the wrapper early cannot pass as one array.
    wrapped_df = (
        _texts(spark, folder)
        .withColumn("seal", xxhash64("text").cast("string"))
        .withColumn(
            "text",
            concat(
                lit('{"arrays":['), "text", lit(',[{"seal":"'), "seal", lit('"}]]}')
            ),
        )
    )
    parsed_df = json_fields.with_json_object(
        wrapped_df, "file", "text", "arrays array<array<map<string, string>>>"
    )
    is_valid = (
        "size(file.arrays) = 2 AND get(get(file.arrays, 1), 0)['seal'] = seal "
        "AND forall(get(file.arrays, 0), record -> record IS NOT NULL)"
    )
    return parsed_df.selectExpr(
        "file_path", f"if({is_valid}, get(file.arrays, 0), null) AS records"
    )


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files under `folder`.

    A valid file has balanced quotes, unique column names and one field per column on every line.
    Fields may be quoted, with inner quotes doubled. An empty unquoted field is null.
    """

    def split_fields(line: Column) -> Column:
        return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))

    def parse_field(field: Column) -> Column:
        unquoted = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unquoted).when(field != "", field)

    lines = regexp_extract_all("text", lit(_CSV_LINE_PATTERN), 0)
    is_well_formed = forall(
        lines, lambda line: array_join(split_fields(line), ",") == line
    )
    is_well_formed &= regexp_count("text", lit('"')) % 2 == 0
    cells = when(
        is_well_formed,
        transform(lines, lambda line: transform(split_fields(line), parse_field)),
    )
    parsed_df = _texts(spark, folder).select(
        "file_path", json_fields.evaluate_once(cells).alias("lines")
    )
    with_header_df = parsed_df.selectExpr(
        "*", "transform(get(lines, 0), name -> coalesce(name, '')) AS names"
    )
    has_valid_columns = "names = array_distinct(names) AND forall(lines, line -> size(line) = size(names))"
    records = (
        "transform(slice(lines, 2, size(lines)), line -> map_from_arrays(names, line))"
    )
    return with_header_df.selectExpr(
        "file_path", f"if({has_valid_columns}, {records}, null) AS records"
    )


def list_file_paths(df: DataFrame) -> DataFrame:
    """Return the `file_path` of every input file, including empty or corrupt compressed files with no row in `df`."""
    paths = [(path,) for path in filesystem.list_input_files(df)]
    return df.sparkSession.createDataFrame(
        paths, "path string", verifySchema=False
    ).select(_normalize_path("path"))


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a string field to `data_type`, returning null if it cannot be parsed."""
    parsers = {
        schemas.TIME: times.read_time,
        schemas.DOUBLE: json_fields.lenient_number,
        schemas.LONG: json_fields.lenient_count,
    }
    return (
        parsers[data_type](text) if data_type in parsers else text.try_cast(data_type)
    )


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    with tune_for_small_files(spark):
        files_df = spark.read.option("ignoreCorruptFiles", True).text(
            folder, wholetext=True, recursiveFileLookup=True
        )
    text = ltrim("value", lit("\N{BYTE ORDER MARK}"))
    return files_df.select(_normalize_path("_metadata.file_path"), text.alias("text"))


def _normalize_path(column: str) -> Column:
    """Normalize `scheme:///` to `scheme:/`, because Spark uses both forms for URIs without a host."""
    return regexp_replace(column, "^(\\w+):///", "$1:/").alias("file_path")
