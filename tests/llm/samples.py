"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = [
    "document",
    "key",
    "value",
    "place",
    "found",
    "first",
    "site",
    "row",
    "number",
    "a.b",
    "x`y",
]


def make_random_text(seed: int, n_words: int, per_line: int = 10**9) -> str:
    """Generate a text of random words, some containing non-ASCII characters."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, n_words, per_line)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, null and duplicate ids, and a duplicate row."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\n"),
        (4, "One"),
        (5, make_random_text(5, 70_000, per_line=7)),
        (6, make_random_text(6, 200, per_line=9)),
        (6, make_random_text(6, 200, per_line=9)),
        (7, make_random_text(7, 150, per_line=9)),
        (7, make_random_text(8, 150, per_line=9)),
        (None, make_random_text(7, 150, per_line=9)),
        (None, make_random_text(9, 90)),
        (None, None),
        (
            -(2**63),
            "ÀÉ ß İ 中文 😀😀 \x00 a b c\x1cd\x85e it's 12½ <|endoftext|>  x  \n\n",
        ),
    ]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from `rows` with up to three partitions."""
    column_names = [field.split()[0] for field in schema.split(",")]
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(column_names)
    }
    return spark.createDataFrame(pa.table(columns), schema).coalesce(3)


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add conflicting columns, each holding its own name, and a map column with a null value."""
    extra_columns = (
        lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_names)
    )
    return df.select("*", *extra_columns, expr("map('k', int(null)) AS tags"))


def assert_conflicting_columns_preserved(rows: list) -> None:
    """Assert that `CONFLICTING_COLUMNS` and the `tags` column were passed through unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
    assert all(row.tags == {"k": None} for row in rows)
