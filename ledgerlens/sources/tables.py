"""Readers for the message topic and the two transaction archives.

Tables are Parquet files or folders named ``<name>.parquet`` under a data
folder. Each reader selects only the columns its callers need, so Parquet
column pruning applies.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGES = "txn_messages"
TYPED_ARCHIVE = "archive_typed"
RAW_ARCHIVE = "archive_raw"
LOOKUP_POINTS = "lookup_points"

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_seq", T.LongType()),
        T.StructField("msg_topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("msg_value", T.StringType()),
    ]
)

# Columns of the typed archive, in file order (dt is the partition column).
TYPED_ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_amount", T.DecimalType(18, 2)),
        T.StructField("timestamp_str", T.StringType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("transaction_id", T.IntegerType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("dep_or_withdraw", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("dt", T.StringType()),
    ]
)

# Columns of the raw archive, in file order (dt is the partition column).
RAW_ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("transaction_amount", T.FloatType()),
        T.StructField("dep_or_withdraw", T.StringType()),
        T.StructField("timestamp_str", T.StringType()),
        T.StructField("transaction_id", T.IntegerType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("raw_json", T.StringType()),
        T.StructField("dt", T.StringType()),
    ]
)

# Moments at which a user's indicators are asked for.
LOOKUP_POINT_SCHEMA = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("point_time", T.TimestampType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


# Stored bytes that one task parses, about 250,000 messages.
TASK_BYTES = 8 << 20

# Shuffled bytes up to which Spark joins small partitions. Rows with the statistics of every
# cell take some thirty times as much in a task's memory.
JOINED_BYTES = 16 << 20


def stored_files(spark: SparkSession, path: str) -> list[int]:
    """The sizes of the files at ``path``, a file, folder or pattern; largest first, none if there is nothing."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    files, sizes = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), []
    for top in files.globStatus(place) or []:
        found = files.listFiles(top.getPath(), True)
        while found.hasNext():
            sizes.append(found.next().getLen())
    return sorted(sizes, reverse=True)


def parse_tasks(spark: SparkSession, size: int) -> int:
    """How many tasks should parse ``size`` stored bytes: all slots, and more as the input grows."""
    return max(spark.sparkContext.defaultParallelism, -(-size // TASK_BYTES))


def size_shuffles(spark: SparkSession, size: int) -> None:
    """Give the session enough shuffle partitions for ``size`` stored bytes; never fewer than it has.

    With a fixed number of partitions, the memory of a task grows with the input. Batch jobs
    join small partitions again, up to ``JOINED_BYTES`` unless the session says otherwise; streams
    keep them, so small inputs change nothing.
    """
    joined = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if joined not in spark.conf.getAll:
        spark.conf.set(joined, str(JOINED_BYTES))
    name, least = "spark.sql.shuffle.partitions", 2 * -(-size // TASK_BYTES)
    if int(spark.conf.get(name)) < least:
        spark.conf.set(name, str(least))


def spread(df: DataFrame, path: str, key: str | None = None) -> DataFrame:
    """Spread the scan of the table at ``path`` over enough tasks to parse it.

    A file is split between its row groups only. One large group would be parsed,
    sorted and written by a single task, whose time and memory grow with it. So the
    raw rows are dealt out first, by a unique ``key`` if there is one: dealing them
    in turn sorts each split.
    """
    size = sum(stored_files(df.sparkSession, path))
    size_shuffles(df.sparkSession, size)
    tasks = parse_tasks(df.sparkSession, size)
    if df.rdd.getNumPartitions() < tasks:
        return df.repartition(tasks, *([key] if key else []))
    return df


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType, key: str | None = None) -> DataFrame:
    path = table_path(data_dir, name)
    return spread(spark.read.schema(schema).parquet(path), path, key)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic: one row per delivered message."""
    return read_table(spark, data_dir, MESSAGES, MESSAGE_SCHEMA, "msg_seq")


def read_typed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TYPED_ARCHIVE, TYPED_ARCHIVE_SCHEMA)


def read_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_ARCHIVE, RAW_ARCHIVE_SCHEMA)


def read_lookup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOOKUP_POINTS, LOOKUP_POINT_SCHEMA, "point_id")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read a table, or an empty one when the location does not exist.

    A location that exists but holds no files also reads as empty, because the
    schema is given. Any other error is raised.
    """
    reader = spark.read.schema(schema).options(**options)
    try:
        df = reader.format(fmt).load(path)
        # Resolve files now so that a missing path is seen here, not later.
        df.schema
        return df
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
