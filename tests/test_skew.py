"""Tests for salted joins on skewed keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from candlelake.operators.skew import salted_lookup_join
from candlelake.workspace import write_and_reload


@pytest.mark.parametrize(
    "row_id", ["id", "if(id < 20000, 0, id) AS id"], ids=["distinct rows", "equal rows"]
)
def test_salted_join_distributes_hot_key_across_partitions(spark, row_id):
    session = spark.newSession()
    for name, value in {
        "adaptive.enabled": False,
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 20,
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    skewed_df = session.range(30_000, numPartitions=30).selectExpr(
        row_id, "if(id < 20000, 0, id % 500) AS key"
    )
    lookup_df = write_and_reload(
        skewed_df.groupBy("key").agg(
            count("*").alias("n_rows"), F.min("id").alias("value")
        ),
        "test",
    )
    joined_pdf = (
        salted_lookup_join(skewed_df, col("key"), lookup_df, "least")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert (
        len(joined_pdf) == 30_000
        and (
            joined_pdf["least"] == joined_pdf.groupby("key")["id"].transform("min")
        ).all()
    )
    assert joined_pdf["task"].value_counts().max() < 30_000 / 5
