"""routelens: first-match rule analysis of network logs and proxy profiles on Spark.

The library applies ordered host, address-block, country and catch-all rules
to connection logs, crawled URLs and DNS answers, picks endpoints from recorded
health checks, and audits corpora of YAML rule profiles.  Everything is plain
DataFrame / Structured Streaming work: functions take DataFrames (or a
SparkSession and a folder of Parquet tables) and return DataFrames.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
