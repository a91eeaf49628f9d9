"""Tasks that parse messages: as many as the input needs, and each message once."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.quality import running_max_before
from ledgerlens.sources import tables

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def one_file(spark, tmp_path):
    tables.read_messages(spark, SMALL).coalesce(1).write.parquet(str(tmp_path / "txn_messages.parquet"))
    return str(tmp_path)


def test_tasks_grow_with_the_table(spark, one_file, monkeypatch):
    size = sum(tables.stored_files(spark, f"{one_file}/txn_messages.parquet"))
    monkeypatch.setattr(tables, "TASK_BYTES", size // 20)
    found = tables.read_messages(spark, one_file)
    assert found.rdd.getNumPartitions() >= 20
    assert found.count() == tables.read_messages(spark, SMALL).count()


@pytest.fixture
def few_shuffle_partitions(spark, monkeypatch):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "3")
    monkeypatch.setattr(tables, "TASK_BYTES", 1_000)
    yield lambda: int(spark.conf.get(name))
    spark.conf.set(name, before)


def test_shuffle_partitions_grow_with_the_table(spark, few_shuffle_partitions):
    tables.read_messages(spark, SMALL)
    enough = few_shuffle_partitions()
    assert enough >= 2 * sum(tables.stored_files(spark, f"{SMALL}/txn_messages.parquet")) / 1_000
    tables.size_shuffles(spark, 1)
    assert few_shuffle_partitions() == enough


def test_joined_partitions_stay_small(spark):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.getAll.get(name)
    try:
        spark.conf.unset(name)
        tables.size_shuffles(spark, 1)
        assert int(spark.conf.get(name)) == tables.JOINED_BYTES
        spark.conf.set(name, "5000000")
        tables.size_shuffles(spark, 1)
        assert spark.conf.get(name) == "5000000"
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)


def test_running_maximum_is_shared_out(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    try:
        found = running_max_before(spark.range(500_000).withColumn("value", F.col("id") % 300_000), "id", "value")
        wrong = F.count_if(~F.col("prior_max").eqNullSafe(F.expr("if(id = 0, null, least(id - 1, 299999))")))
        shares = found.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), wrong.alias("wrong")).collect()
    finally:
        spark.conf.unset(name)
    assert sum(r.n for r in shares) == 500_000 and sum(r.wrong for r in shares) == 0
    assert max(r.n for r in shares) <= 250_000
