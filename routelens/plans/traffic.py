"""Connection-log jobs: classification, filters and traffic reports.

Each public function here takes a SparkSession and the folder holding the
input Parquet tables (``conn_log``, ``rule_lines``, ``geo_blocks``,
``pages``) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routelens.common import job_dir, read_table, utc_day
from routelens.functions.addresses import ip_family
from routelens.functions.hosts import normalize_host, registrable_domain, url_host
from routelens.operators.classify import RuleIndex, classify, geoip_lookup as lookup_country, match_kind
from routelens.operators.rules import default_rules as first_match_rules
from routelens.operators.rules import CIDR_KINDS, parse_rules, valid_rules

CLASSIFIED_COLUMNS = ["request_id", "profile_id", "rule_no", "kind", "target", "action"]


def load_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    """conn_log with one row per request_id (repeated deliveries are identical)."""
    return read_table(spark, base_dir, "conn_log", ["request_id"]).distinct()


def load_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed rule lines of every profile."""
    return parse_rules(read_table(spark, base_dir, "rule_lines"))


def load_geo(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "geo_blocks")


def classified(spark: SparkSession, base_dir: str, conn: DataFrame | None = None) -> DataFrame:
    """Distinct connections with all their columns plus rule_no, kind, target, action."""
    conn = conn if conn is not None else load_connections(spark, base_dir)
    return classify(conn, load_rules(spark, base_dir), load_geo(spark, base_dir))


def write_by_day(df: DataFrame, path: str, ts: str = "ts") -> None:
    """Write `df` partitioned by UTC day of `ts`, replacing only the days present."""
    (
        df.withColumn("day", utc_day(ts))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def parse_rule_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rule line split into kind, pattern, target and option, with errors marked."""
    return load_rules(spark, base_dir)


def default_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first valid MATCH rule of each profile and how many rules follow it."""
    return first_match_rules(load_rules(spark, base_dir))


def normalize_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    """request_id, host and its normalized form."""
    conn = load_connections(spark, base_dir)
    return conn.select("request_id", "host", normalize_host("host").alias("host_norm"))


def classify_connections(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """First matching rule and action of every distinct connection.

    The result is written partitioned by UTC day (a rerun replaces those
    days) and read back, so later work starts from the stored table.
    """
    out_dir = out_dir or os.path.join(job_dir(spark, "classified_connections", base_dir), "table")
    result = classified(spark, base_dir).select(*CLASSIFIED_COLUMNS, "ts")
    write_by_day(result, out_dir)
    return spark.read.parquet(out_dir).select(*CLASSIFIED_COLUMNS)


def _match(spark, base_dir, kinds, geo=False):
    conn = load_connections(spark, base_dir)
    return match_kind(conn, load_rules(spark, base_dir), kinds, load_geo(spark, base_dir) if geo else None)


def match_domain_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest valid DOMAIN rule equal to each connection's host."""
    return _match(spark, base_dir, ["DOMAIN"])


def match_domain_suffix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest valid DOMAIN-SUFFIX rule whose domain is the host or a parent of it."""
    return _match(spark, base_dir, ["DOMAIN-SUFFIX"])


def match_domain_keyword(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest valid DOMAIN-KEYWORD rule occurring in the host."""
    return _match(spark, base_dir, ["DOMAIN-KEYWORD"])


def match_cidr_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest valid IP-CIDR / IP-CIDR6 rule containing the address, honouring no-resolve."""
    return _match(spark, base_dir, ["IP-CIDR", "IP-CIDR6"])


def geoip_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country of each connection's effective address (dst_ip, else resolved_ip)."""
    return lookup_country(load_connections(spark, base_dir), load_geo(spark, base_dir))


def filter_by_action(spark: SparkSession, base_dir: str, actions=("direct", "group")) -> DataFrame:
    """Connections whose classified action is in `actions`, with all their columns."""
    conn_cols = [
        "request_id", "ts", "profile_id", "client_id", "host", "dst_ip",
        "resolved_ip", "dst_port", "network", "bytes",
    ]
    out = classified(spark, base_dir)
    return out.where(F.col("action").isin(*actions)).select(*conn_cols, "action")


def crawl_url_actions(spark: SparkSession, base_dir: str, profile: str = "profiles/base.yaml") -> DataFrame:
    """Pages and distinct hosts of a crawl that one rule list sends direct, rejects or proxies.

    Only host rules and MATCH can apply: pages carry no addresses.
    """
    pages = read_table(spark, base_dir, "pages").select(
        "page_id",
        F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/:?#]*)", 1).alias("host"),
        url_host("url").alias("host_norm"),
    )
    rules = load_rules(spark, base_dir).where(F.col("profile_id") == profile)
    requests = pages.withColumn("profile_id", F.lit(profile))
    idx = RuleIndex.build(rules, None, kinds=["DOMAIN", "DOMAIN-SUFFIX", "DOMAIN-KEYWORD", "MATCH"])
    out = classify(requests, rules, idx=idx)
    return out.groupBy("action").agg(
        F.count_distinct("page_id").alias("pages"),
        F.count_distinct("host_norm").alias("hosts"),
    )


def rule_change_impact(
    spark: SparkSession,
    base_dir: str,
    old_profile: str = "profiles/base.yaml",
    new_profile: str | None = None,
) -> DataFrame:
    """How the connections of `old_profile` would move between actions under another rule list.

    Without `new_profile`, the profile with the most connections besides the
    old one is used.
    """
    conn = load_connections(spark, base_dir)
    if new_profile is None:
        top = (
            conn.where(F.col("profile_id") != old_profile)
            .groupBy("profile_id")
            .count()
            .orderBy(F.desc("count"), "profile_id")
            .first()
        )
        new_profile = top["profile_id"]
    rules = load_rules(spark, base_dir)
    geo = load_geo(spark, base_dir)
    mine = conn.where(F.col("profile_id") == old_profile)
    old = classify(mine, rules.where(F.col("profile_id") == old_profile), geo).select(
        "request_id", "bytes", F.col("action").alias("old_action")
    )
    new = classify(
        mine.withColumn("profile_id", F.lit(new_profile)),
        rules.where(F.col("profile_id") == new_profile),
        geo,
    ).select("request_id", F.col("action").alias("new_action"))
    return (
        old.join(new, "request_id")
        .groupBy("old_action", "new_action")
        .agg(F.count("*").alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"))
    )


def _reports_base(spark, base_dir):
    out = classified(spark, base_dir)
    return out.withColumn("host_norm", normalize_host("host")).withColumn("day", utc_day("ts"))


def _bytes():
    return F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint")


def traffic_by_action_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, bytes, clients and hosts per UTC day, profile and action."""
    return _reports_base(spark, base_dir).groupBy("day", "profile_id", "action").agg(
        F.count("*").alias("requests"),
        _bytes().alias("bytes"),
        F.count_distinct("client_id").alias("clients"),
        F.count_distinct("host_norm").alias("hosts"),
    )


def rule_hit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, bytes and distinct hosts won by every rule, rules never won included."""
    hits = (
        _reports_base(spark, base_dir)
        .groupBy("profile_id", "rule_no")
        .agg(
            F.count("*").alias("requests"),
            _bytes().alias("bytes"),
            F.count_distinct("host_norm").alias("hosts"),
        )
    )
    rules = read_table(spark, base_dir, "rule_lines").select("profile_id", "rule_no").distinct()
    zero = F.lit(0).cast("bigint")
    listed = rules.join(hits, ["profile_id", "rule_no"], "left").select(
        "profile_id",
        "rule_no",
        F.coalesce("requests", zero).alias("requests"),
        F.coalesce("bytes", zero).alias("bytes"),
        F.coalesce("hosts", zero).alias("hosts"),
    )
    unmatched = hits.where(F.col("rule_no").isNull())
    return listed.unionByName(unmatched)


def unmatched_host_discovery(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Per profile, the k registrable domains with the most requests that only MATCH handled."""
    from pyspark.sql import Window

    base = _reports_base(spark, base_dir).where((F.col("kind") == "MATCH") & F.col("host_norm").isNotNull())
    per = base.groupBy("profile_id", registrable_domain("host_norm").alias("domain")).agg(
        F.count("*").alias("requests"),
        _bytes().alias("bytes"),
        F.count_distinct("host_norm").alias("hosts"),
    )
    w = Window.partitionBy("profile_id").orderBy(F.desc("requests"), "domain")
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("profile_id", "domain", "rank", "requests", "bytes", "hosts")
    )


def top_hosts_per_action(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k hosts with the most bytes for each action, across all profiles."""
    per = (
        _reports_base(spark, base_dir)
        .where(F.col("host_norm").isNotNull())
        .groupBy("action", F.col("host_norm").alias("host"))
        .agg(_bytes().alias("bytes"), F.count("*").alias("requests"))
    )
    w = Window.partitionBy("action").orderBy(F.desc("bytes"), "host")
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("action", "rank", "host", "bytes", "requests")
    )


def client_block_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client: requests, rejected requests, their share and the most rejected host."""
    base = _reports_base(spark, base_dir)
    totals = base.groupBy("client_id").agg(
        F.count("*").alias("requests"),
        F.count(F.when(F.col("action") == "reject", 1)).alias("rejected"),
    )
    per_host = (
        base.where((F.col("action") == "reject") & F.col("host_norm").isNotNull())
        .groupBy("client_id", "host_norm")
        .agg(F.count("*").alias("n"))
    )
    top = per_host.groupBy("client_id").agg(
        F.min_by("host_norm", F.struct(-F.col("n"), F.col("host_norm"))).alias("top_reject_host")
    )
    return totals.join(top, "client_id", "left").select(
        "client_id",
        "requests",
        "rejected",
        (F.col("rejected") / F.col("requests")).alias("reject_share"),
        "top_reject_host",
    )


def geo_traffic_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and bytes by destination country and action."""
    conn = load_connections(spark, base_dir)
    geo = load_geo(spark, base_dir)
    cls = classify(conn, load_rules(spark, base_dir), geo).select("request_id", "action", "bytes")
    countries = lookup_country(conn, geo).select("request_id", "country")
    return (
        cls.join(countries, "request_id")
        .groupBy("country", "action")
        .agg(F.count("*").alias("requests"), _bytes().alias("bytes"))
    )


def distinct_hosts_per_rule_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per profile, rule and day: exact requests and a sketch-based estimate of distinct hosts."""
    return (
        _reports_base(spark, base_dir)
        .groupBy("profile_id", "rule_no", "day")
        .agg(
            F.count("*").alias("requests"),
            F.hll_sketch_estimate(F.hll_sketch_agg("host_norm", 14)).alias("hosts_approx"),
        )
    )


def bytes_quantiles_per_action(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of bytes per action."""
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], 10000)
    return (
        _reports_base(spark, base_dir)
        .where(F.col("bytes").isNotNull())
        .groupBy("action")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select(
            "action",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def port_network_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, bytes and literal-address requests per action, transport and port."""
    return (
        _reports_base(spark, base_dir)
        .groupBy("action", "network", "dst_port")
        .agg(
            F.count("*").alias("requests"),
            _bytes().alias("bytes"),
            F.count(F.when(F.col("host_norm").isNull(), 1)).alias("literal"),
        )
    )


def rule_kind_effectiveness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each profile's requests decided by each rule kind."""
    per = (
        _reports_base(spark, base_dir)
        .groupBy("profile_id", "kind")
        .agg(F.count("*").alias("requests"), _bytes().alias("bytes"))
    )
    total = F.sum("requests").over(Window.partitionBy("profile_id"))
    return per.select("profile_id", "kind", "requests", "bytes", (F.col("requests") / total).alias("share"))


def client_profile_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients seen under several profiles on one UTC day, and how often they changed over."""
    conn = load_connections(spark, base_dir).select("client_id", utc_day("ts").alias("day"), "ts", "request_id", "profile_id")
    in_order = Window.partitionBy("client_id", "day").orderBy("ts", "request_id")
    return (
        conn.withColumn("before", F.lag("profile_id").over(in_order))
        .groupBy("client_id", "day")
        .agg(
            F.array_sort(F.collect_set("profile_id")).alias("profile_ids"),
            F.count("*").alias("requests"),
            F.count_if(F.col("profile_id") != F.col("before")).alias("switches"),
        )
        .where(F.size("profile_ids") > 1)
    )


def dns_leak_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hosts that clients had to look up themselves before their traffic went through a node.

    A profile's first address rule without no-resolve cannot be tested without a
    lookup, so each connection by name that no earlier rule decides needed one.
    """
    needs_address = F.col("kind").isin(*CIDR_KINDS, "GEOIP") & ~F.col("no_resolve")
    lookup = valid_rules(load_rules(spark, base_dir)).where(needs_address).groupBy("profile_id").agg(F.min("rule_no").alias("lookup_rule"))
    by_name = classified(spark, base_dir).withColumn("host", normalize_host("host")).where(
        F.col("host").isNotNull() & ip_family("dst_ip").isNull()
    )
    leaked = F.coalesce(F.col("action") == "group", F.lit(False))
    return (
        by_name.join(lookup, "profile_id")
        .where("rule_no is null or rule_no >= lookup_rule")
        .groupBy("profile_id", "host", "lookup_rule")
        .agg(
            F.count("*").alias("lookups"),
            F.count_if(leaked).alias("leaked"),
            F.sum(F.when(leaked, F.coalesce("bytes", F.lit(0))).otherwise(0)).cast("bigint").alias("bytes"),
        )
    )
