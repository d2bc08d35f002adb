"""Tests for the column expressions shared by the operators."""

from bisect import bisect_right

from pyspark.sql.functions import col

from candlelake.llm.columns import count_up_to


def test_count_up_to_matches_bisect_right(spark):
    for constants in ([], [5], [-3, 0, 0, 4, 9, 10, 11, 12]):
        result = (
            spark.range(-5, 15)
            .select("id", count_up_to(constants, col("id")))
            .collect()
        )
        assert all(count == bisect_right(constants, value) for value, count in result)
