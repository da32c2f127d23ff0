"""Tests that skew joins match a regular join while spreading hot keys across partitions."""

import pytest
from pyspark.sql.functions import count, spark_partition_id

from talentlens.operators import skew
from tests.support import assert_same_rows, rows


@pytest.mark.parametrize("join", [skew.join_groups, skew.join_lookup])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_is_split_across_partitions(
    spark, nothing_fits, many_partitions, join, how
):
    facts = spark.range(300).selectExpr("if(id < 200, 0, id) AS key", "id")
    groups = (
        facts.filter("key % 7 != 1").groupBy("key").agg(count("*").alias("members"))
    )
    joined = rows(
        join(facts, groups, "key", "id", how).withColumn("task", spark_partition_id())
    )
    assert_same_rows([row[:-1] for row in joined], rows(facts.join(groups, "key", how)))
    assert len({partition_id for key, *_, partition_id in joined if key == 0}) > 1


def test_few_wide_rows_exceed_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(skew, "_BROADCAST_BYTES", 1000)
    assert skew.fits_broadcast(spark.range(3).selectExpr("repeat('x', 10)"))
    assert not skew.fits_broadcast(spark.range(3).selectExpr("repeat('x', 1000)"))
