"""Small helpers for DataFrames whose columns are not known in advance."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def free_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def shared_folder(df: DataFrame, name: str) -> str:
    """A new path under the folder that ``spark.checkpoint.dir`` names, which all executors share.

    A session without that setting gets the folder ``checkpoints`` of its warehouse.
    """
    conf = df.sparkSession.conf
    root = conf.get("spark.checkpoint.dir", None) or f"{conf.get('spark.sql.warehouse.dir')}/checkpoints"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """`df`, written once to the shared folder and read back: later steps neither recompute it nor need its executors."""
    path = shared_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
