import re

from routelens import common
from routelens.common import count_parts, read_table


def test_rows_are_dealt_by_key_before_repeats_are_dropped(spark, tmp_path):
    # more files than cores, each with the same rows
    rows = spark.range(50).selectExpr("id as request_id", "cast(id % 7 as string) as host")
    for _ in range(12):
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/conn_log.parquet")
    distinct = read_table(spark, str(tmp_path), "conn_log", ["request_id"]).distinct()
    steps = re.findall(r"HashAggregate|Exchange|Scan", distinct._jdf.queryExecution().executedPlan().toString())
    # the plan reads from the last step to the first: no hash table holds a whole file's rows
    assert steps == ["HashAggregate", "HashAggregate", "Exchange", "Scan"]
    assert sorted(distinct.collect()) == sorted(rows.collect())


def test_parts_follow_the_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_PART", 50)
    least = 2 * spark.sparkContext.defaultParallelism
    for rows, parts in ((10, least), (5_000, 100)):
        spark.range(rows).coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/conn_log.parquet")
        assert read_table(spark, str(tmp_path), "conn_log", ["id"]).rdd.getNumPartitions() == parts


def test_rows_of_large_logs_are_written_without_gathering_them(spark):
    # beyond 200 parts a task holds its whole split in memory
    assert [count_parts(spark, n * 1_000_000) for n in (20, 40, 42, 250, 400, 1_000)] == [100, 200, 200, 200, 200, 500]
