"""Merging the small files that micro-batches leave in the typed archive.

Batches stay where they are. For the dates with many of them, their rows are copied into a few
large Parquet files under ``<root>/_merged/run=<id>``, sorted by event time, so that
readers can skip files and split them. One record, ``<root>/_merged/manifest.json``, says which
runs count and which batches they stand for; it is replaced in one step when a run's files are
complete. Until then readers see the batches, after that the merged files. So a run that stops
midway changes nothing, and batches that arrive meanwhile are read as before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.records import list_names, read_record, write_record
from ledgerlens.sources.tables import TYPED_ARCHIVE_SCHEMA

MERGED = "_merged"
FILE_BYTES = 256 << 20


def _manifest(spark: SparkSession, root: str) -> dict:
    """``runs``, and by date the ``batches`` merged, as ranges of ids."""
    return read_record(spark, f"{root}/{MERGED}/manifest.json") or {"runs": [], "batches": {}}


def _ranges(ids: list[int]) -> list[list[int]]:
    out: list[list[int]] = []
    for k in sorted(ids):
        if out and k == out[-1][1] + 1:
            out[-1][1] = k
        else:
            out.append([k, k])
    return out


def _is_in(ranges: list[list[int]], k: int) -> bool:
    return any(low <= k <= high for low, high in ranges)


def unmerged(spark: SparkSession, root: str) -> Column:
    """True for rows of batches that no finished run stands for; it reads only the folders' names."""
    parts = [f"(dt = '{dt}' AND ({' OR '.join(f'batch_id BETWEEN {low} AND {high}' for low, high in ranges)}))" for dt, ranges in _manifest(spark, root)["batches"].items()]
    return F.expr(f"NOT ({' OR '.join(parts)})" if parts else "true")


def merged_rows(spark: SparkSession, root: str) -> DataFrame | None:
    """The rows of all finished runs, with ``batch_id``; None before the first one."""
    runs = _manifest(spark, root)["runs"]
    if not runs:
        return None
    schema = T.StructType([*TYPED_ARCHIVE_SCHEMA.fields, T.StructField("batch_id", T.LongType()), T.StructField("run", T.StringType())])
    return spark.read.schema(schema).option("basePath", f"{root}/{MERGED}").parquet(*(f"{root}/{MERGED}/run={run}" for run in runs)).drop("run")


def small_batches(spark: SparkSession, root: str, least: int) -> dict[str, dict[int, int]]:
    """Bytes of the unmerged batches by date and id, for dates with ``least`` of them or more."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(root)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done, out = _manifest(spark, root)["batches"], {}
    for name in list_names(spark, root):
        if name.startswith("dt="):
            dt, sizes = name[3:], {}
            for f in files.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/batch_id=*/*.csv")):
                batch = int(f.getPath().getParent().getName().split("=")[1])
                if not _is_in(done.get(dt, []), batch):
                    sizes[batch] = sizes.get(batch, 0) + f.getLen()
            if len(sizes) >= least:
                out[dt] = sizes
    return out


def compact_typed_archive(spark: SparkSession, root: str, least: int = 2, file_bytes: int = FILE_BYTES) -> list[str]:
    """Merge the batches of each date that has ``least`` or more, into files of about ``file_bytes``.

    Returns the batch folders that readers no longer need. They are left in place, for whoever keeps the
    storage to remove. One compaction may run at a time. With nothing to merge nothing is written.
    """
    from ledgerlens.sources.archive import read_archive_batches

    root = root.rstrip("/")
    todo = small_batches(spark, root, least)
    if not todo:
        return []
    manifest, run = _manifest(spark, root), uuid.uuid4().hex[:12]
    dates = spark.createDataFrame([(dt, low, high, max(1, round(sum(sizes.values()) / file_bytes))) for dt, sizes in todo.items() for low, high in _ranges(list(sizes))], "dt string, low bigint, high bigint, files int")
    # One small row for each date and gap in its batches.
    chosen = read_archive_batches(spark, root).join(F.broadcast(dates), "dt").where("batch_id BETWEEN low AND high").drop("low", "high")
    file = F.pmod(F.monotonically_increasing_id(), F.col("files"))
    tasks = sum(max(1, round(sum(sizes.values()) / file_bytes)) for sizes in todo.values())
    dealt = chosen.withColumn("_file", file).repartition(tasks, "dt", "_file").sortWithinPartitions("dt", "event_timestamp").drop("_file", "files")
    dealt.write.partitionBy("dt").parquet(f"{root}/{MERGED}/run={run}")
    for dt, sizes in todo.items():
        earlier = [k for low, high in manifest["batches"].get(dt, []) for k in range(low, high + 1)]
        manifest["batches"][dt] = _ranges([*earlier, *sizes])
    manifest["runs"].append(run)
    write_record(spark, f"{root}/{MERGED}/manifest.json", manifest)
    return [f"{root}/dt={dt}/batch_id={batch}" for dt, sizes in todo.items() for batch in sizes]
