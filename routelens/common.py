"""Shared helpers: reading tables and working folders."""

from __future__ import annotations

import hashlib
import math
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# a hash table of so many log rows takes some 50 MB
ROWS_PER_PART = 200_000
# parts may grow to so many rows where more parts would cost the tasks that deal rows more memory
MOST_ROWS_PER_PART = 10 * ROWS_PER_PART


def read_table(spark: SparkSession, base_dir: str, name: str, spread_by: list[str] | None = None) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``.

    Log tables repeat deliveries as identical rows, so loaders drop repeats
    with ``distinct()``: a hash aggregate with map-side combining, where
    ``dropDuplicates(key)`` would sort every row to keep the first of each key.

    With `spread_by`, rows are dealt by those columns as they are read, so that
    per-row work runs in parallel however few splits the table has, and a later
    de-duplication or aggregation on the same key needs no second exchange.
    The number of parts follows the number of rows, which Parquet files state in their
    footers, so that a part, and the hash table built from it, stays small
    however large the log is.  See `count_parts`.
    """
    df = spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))
    if not spread_by:
        return df
    return df.repartition(count_parts(spark, df.count()), *spread_by)


def count_parts(spark: SparkSession, rows: int) -> int:
    """Into how many parts to deal so many log rows.

    Up to ``spark.shuffle.sort.bypassMergeThreshold`` parts, a task writes each row straight
    to the file of its part.  With more, it first gathers all rows of its split in memory,
    2 GB for a full split of a log.  So parts grow before their number passes that threshold.
    """
    direct = int(spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    parts = min(math.ceil(rows / ROWS_PER_PART), max(direct, math.ceil(rows / MOST_ROWS_PER_PART)))
    return max(2 * spark.sparkContext.defaultParallelism, parts)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's).

    Jobs write their intermediate and output tables under it, never to a
    machine-local temporary folder, so that lost executors can be replaced.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        # a single-machine session has no shared storage to name; give it its own folder
        d = tempfile.mkdtemp(prefix="routelens-")
        spark.sparkContext.setCheckpointDir(d)
    if d.startswith("file:"):
        d = d[len("file:"):]
    return d


def job_dir(spark: SparkSession, name: str, source: str = "", fresh: bool = False) -> str:
    """Folder for a job's tables under the checkpoint root.

    Each input folder `source` gets a folder of its own, so that results of one
    input never mix with those of another.
    ``fresh`` gives a new, unique folder (for one-off runs such as streams
    that must start from an empty checkpoint).
    """
    parts = [checkpoint_root(spark), "routelens", name]
    if source:
        parts.append(hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16])
    if fresh:
        parts.append(uuid.uuid4().hex)
    return os.path.join(*parts)


def utc_day(ts) -> "F.Column":
    """UTC calendar date of a timestamp column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz")))


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a derived table under the checkpoint folder and read it back.

    Used for lookup tables that many joins reuse and for results of Python
    helpers, so their derivation runs once, the lineage is cut, and a lost
    executor does not recompute them.
    """
    path = os.path.join(job_dir(df.sparkSession, "stage", fresh=True), name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_apart(df: DataFrame, name: str, by: str) -> tuple[DataFrame, Callable[[str], DataFrame]]:
    """`stage` with a folder for each value of the column `by`, and a function that reads one value's rows.

    Read alone, a part has its own size, by which Spark decides whether to broadcast it.
    """
    path = os.path.join(job_dir(df.sparkSession, "stage", fresh=True), name)
    df.write.partitionBy(by).parquet(path)
    whole = df.sparkSession.read.schema(df.schema).parquet(path)
    return whole, lambda value: df.sparkSession.read.schema(df.drop(by).schema).parquet(os.path.join(path, f"{by}={value}"))


def number_rows(df: DataFrame, order: list, name: str) -> DataFrame:
    """Add `name`, the position from 1 in the given order over the whole table.

    Rows are sorted over the cluster; only one count per partition is summed up.
    """
    ranked = stage(df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_row", 33)  # the upper bits of the generated numbers are the partition's
    counts = ranked.groupBy(part.alias("_part")).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("_part", (before - F.col("_first") + 1).alias("_shift"))
    numbered = ranked.withColumn("_part", part).join(counts, "_part").withColumn(name, (F.col("_row") + F.col("_shift")).cast("int"))
    return numbered.drop("_row", "_part", "_shift")
