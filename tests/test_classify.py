"""First-match classification checked against a plain loop over every rule."""

import bisect
import ipaddress

import pytest
from pyspark.sql import functions as F

from tests import brute
from routelens.common import read_table
from routelens.operators.classify import RuleIndex, classify, geoip_lookup
from routelens.operators.rules import parse_rules

RULES = [
    # (profile_id, rule_no, raw) -- invented rule lists with the usual defects
    ("p1", 1, "DOMAIN,login.kalomi.example,DIRECT"),
    ("p1", 2, "DOMAIN-SUFFIX, kalomi.example ,Proxy"),
    ("p1", 3, "DOMAIN-KEYWORD,usage,REJECT"),
    ("p1", 4, "DOMAIN-SUFFIX,kalomi.example,DIRECT"),
    ("p1", 5, "DOMAIN-KEYWORD,,REJECT"),
    ("p1", 6, "IP-CIDR,198.51.100.0/24,Proxy,no-resolve"),
    ("p1", 7, "IP-CIDR,10.0.0.0/8,DIRECT"),
    ("p1", 8, "IP-CIDR,300.1.2.0/24,DIRECT"),
    ("p1", 9, "IP-CIDR6,2001:db8::/32,Proxy"),
    ("p1", 10, "IP-CIDR6,8000::/1,REJECT"),
    ("p1", 11, "IP-CIDR,0.0.0.0/4,REJECT,no-resolve"),
    ("p1", 12, "GEOIP,xa,DIRECT"),
    ("p1", 13, "PROCESS-NAME,curl,DIRECT"),
    ("p1", 14, "domain,UPPER.example,DIRECT"),
    ("p1", 15, "MATCH,Proxy"),
    ("p1", 16, "DOMAIN,after.example,REJECT"),
    ("p2", 1, "IP-CIDR,192.0.2.0/25,DIRECT"),
    ("p2", 2, "IP-CIDR,192.0.2.0/24,REJECT"),
    ("p2", 3, "DOMAIN-SUFFIX,example,Proxy"),
    ("p2", 4, "IP-CIDR,203.0.113.7/33,DIRECT"),
]

GEO = [("203.0.112.0/20", "XA"), ("2001:db8:8000::/33", "XB"), ("100.64.0.0/10", "XA")]

REQUESTS = [
    # (request_id, profile_id, host, dst_ip, resolved_ip) -- made-up log rows
    (1, "p1", "login.kalomi.example", None, None),
    (2, "p1", "LOGIN.Kalomi.Example.", None, None),
    (3, "p1", "a.b.kalomi.example", None, None),
    (4, "p1", "sausage.example", None, None),
    (5, "p1", "notkalomi.example", None, None),
    (6, "p1", None, "198.51.100.9", None),
    (7, "p1", "x.example", None, "198.51.100.9"),
    (8, "p1", "x.example", None, "10.1.2.3"),
    (9, "p1", None, "2001:DB8::1", None),
    (10, "p1", None, "fe80::1%eth0", None),
    (11, "p1", None, "010.1.2.3", None),
    (12, "p1", None, "9000::5", None),
    (13, "p1", None, "1.2.3.4", None),
    (14, "p1", "y.example", None, "203.0.113.99"),
    (15, "p1", "y.example", None, "100.127.0.1"),
    (16, "p1", "", "", ""),
    (17, "p1", "upper.example", None, None),
    (18, "p2", "a.example", "192.0.2.200", None),
    (19, "p2", "a.example", "192.0.2.5", None),
    (20, "p2", None, None, None),
    (21, "p3", "kalomi.example", None, None),
    (22, "p1", "   ", "::ffff:192.0.2.4", None),
]


def _brute(rules, requests, geo):
    nets = [(ipaddress.ip_network(c), k) for c, k in geo]
    by_profile = {}
    for pid, no, raw in rules:
        by_profile.setdefault(pid, []).append((no, brute.parse_rule(raw)))
    out = {}
    for rid, pid, host, dst, res in requests:
        lst = sorted(by_profile.get(pid, []), key=lambda t: t[0])
        out[rid] = brute.first_match(lst, host, dst, res, nets)
    return out


def test_classify_matches_plain_loop(spark):
    rules = parse_rules(spark.createDataFrame(RULES, "profile_id string, rule_no int, raw string"))
    req = spark.createDataFrame(
        REQUESTS, "request_id long, profile_id string, host string, dst_ip string, resolved_ip string"
    )
    geo = spark.createDataFrame(GEO, "cidr string, country string")
    got = {r["request_id"]: r["rule_no"] for r in classify(req, rules, geo).collect()}
    assert got == _brute(RULES, REQUESTS, GEO)


def test_classify_keeps_rows_and_actions(spark):
    rules = parse_rules(spark.createDataFrame(RULES, "profile_id string, rule_no int, raw string"))
    req = spark.createDataFrame(
        REQUESTS, "request_id long, profile_id string, host string, dst_ip string, resolved_ip string"
    )
    out = classify(req.unionByName(req), rules).collect()
    assert len(out) == 2 * len(REQUESTS)
    acts = {r["request_id"]: r["action"] for r in out}
    assert acts[1] == "direct" and acts[4] == "reject" and acts[3] == "group" and acts[21] == "unmatched"


def test_duplicate_rule_and_repartition_change_nothing(spark):
    base = spark.createDataFrame(RULES, "profile_id string, rule_no int, raw string")
    extra = spark.createDataFrame([("p1", 99, "DOMAIN-SUFFIX,kalomi.example,REJECT")], base.schema)
    req = spark.createDataFrame(
        REQUESTS, "request_id long, profile_id string, host string, dst_ip string, resolved_ip string"
    )
    a = {r["request_id"]: r["rule_no"] for r in classify(req, parse_rules(base)).collect()}
    b = {r["request_id"]: r["rule_no"] for r in classify(req.repartition(7), parse_rules(base.unionByName(extra))).collect()}
    assert a == b


def _geo_lookup_table(rows):
    """Sorted (first, last, country) ranges per family for bisect lookups."""
    tables = {4: [], 6: []}
    for cidr, country in rows:
        n = ipaddress.ip_network(cidr)
        tables[n.version].append((int(n.network_address), int(n.broadcast_address), country))
    for t in tables.values():
        t.sort()
    return tables


def _country(tables, addr):
    if addr is None:
        return None
    t = tables[addr.version]
    i = bisect.bisect_right(t, (int(addr), float("inf"), "")) - 1
    if i >= 0 and t[i][0] <= int(addr) <= t[i][1]:
        return t[i][2]
    return None


def test_classify_on_logged_connections(spark, data_dir):
    raw_rules = read_table(spark, data_dir, "rule_lines")
    conn = read_table(spark, data_dir, "conn_log").select("request_id", "profile_id", "host", "dst_ip", "resolved_ip")
    geo_rows = [(r[0], r[1]) for r in read_table(spark, data_dir, "geo_blocks").collect()]
    got = {}
    for r in classify(conn, parse_rules(raw_rules), read_table(spark, data_dir, "geo_blocks")).collect():
        got[r["request_id"]] = r["rule_no"]
    tables = _geo_lookup_table(geo_rows)
    by_profile = {}
    for pid, no, raw in raw_rules.select("profile_id", "rule_no", "raw").collect():
        by_profile.setdefault(pid, []).append((no, brute.parse_rule(raw)))
    for lst in by_profile.values():
        lst.sort(key=lambda t: t[0])

    class Geo(list):
        pass

    # country lookups go through the sorted ranges instead of a scan of every block
    orig = brute.country_of
    brute.country_of = lambda addr, geo: _country(tables, addr)
    try:
        want = {
            r["request_id"]: brute.first_match(by_profile.get(r["profile_id"], []), r["host"], r["dst_ip"], r["resolved_ip"], [])
            for r in conn.collect()
        }
    finally:
        brute.country_of = orig
    assert got == want


def test_geoip_lookup_matches_ranges(spark, data_dir):
    conn = read_table(spark, data_dir, "conn_log")
    geo = read_table(spark, data_dir, "geo_blocks")
    tables = _geo_lookup_table([(r[0], r[1]) for r in geo.collect()])
    got = {r["request_id"]: r["country"] for r in geoip_lookup(conn, geo).collect()}
    for r in conn.select("request_id", "dst_ip", "resolved_ip").collect():
        d = brute.parse_ip(r["dst_ip"])
        a = d if d is not None else brute.parse_ip(r["resolved_ip"])
        assert got[r["request_id"]] == _country(tables, a), r


def test_classify_on_odd_tables(spark):
    # the odd copy of the tables carries nulls, repeated rows and repeated keys
    import os

    test_classify_on_logged_connections(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))


def test_large_block_index_leaves_the_small_ones_broadcast(spark):
    lines = [("p", i, f"IP-CIDR,10.{i // 256}.{i % 256}.0/24,DIRECT") for i in range(1, 20_001)] + [("p", 20_001, "MATCH,DIRECT")]
    rules = parse_rules(spark.createDataFrame(lines, "profile_id string, rule_no int, raw string"))
    asked = spark.createDataFrame([(1, "p", "10.3.4.5")], "request_id bigint, profile_id string, dst_ip string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    idx = RuleIndex.build(rules)
    size = lambda df: df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert size(idx.profiles) * 10 < size(idx.cidr)
    try:
        for bytes_ in ("-1", limit):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", bytes_)
            assert classify(asked, rules, idx=idx).first()["rule_no"] == 3 * 256 + 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_wide_blocks_are_listed_once(spark):
    lines = ["IP-CIDR,10.0.0.0/8,REJECT,no-resolve", "IP-CIDR,10.1.0.0/16,DIRECT", "IP-CIDR6,fc00::/7,REJECT", "IP-CIDR,0.0.0.0/0,DIRECT"]
    rules = parse_rules(spark.createDataFrame([("p", i, raw) for i, raw in enumerate(lines, 1)], "profile_id string, rule_no int, raw string"))
    idx = RuleIndex.build(rules)
    assert idx.cidr.count() + idx.profiles.count() == 2
    asked = [("10.1.2.3", None, 1), (None, "10.1.2.3", 2), ("fd00::1", None, 3), ("192.0.2.1", None, 4), ("2001:db8::1", None, None)]
    requests = spark.createDataFrame([("p", *row) for row in asked], "profile_id string, dst_ip string, resolved_ip string, expected int")
    assert classify(requests, rules, idx=idx).where("not (rule_no <=> expected)").count() == 0


def test_host_patterns_are_kept_apart_by_depth(spark):
    lines = [(p, i, raw) for p in ("p", "q") for i, raw in enumerate(["DOMAIN,a.b.example,REJECT", "DOMAIN-SUFFIX,b.example,DIRECT", "DOMAIN-SUFFIX,example,Proxy"], 1)]
    idx = RuleIndex.build(parse_rules(spark.createDataFrame(lines, "profile_id string, rule_no int, raw string")))
    assert {d: sorted(r.pattern for r in df.collect()) for d, df in idx.hosts.items()} == {
        1: ["example"] * 2, 2: ["b.example"] * 2, 3: ["a.b.example"] * 2,
    }
    # the long name of a profile stands in one small table only
    assert all("profile_id" not in df.columns for df in (*idx.hosts.values(), idx.cidr, idx.geoip, idx.targets))


def test_rule_targets_are_listed_once_per_profile(spark):
    lines = [(p, i, f"DOMAIN,h{i}.example,{('REJECT', 'DIRECT', 'Proxy')[i % 3]}") for p in ("p", "q") for i in range(1, 301)]
    lines += [("p", 301, "DOMAIN-SUFFIX,example,DIRECT"), ("q", 301, "MATCH,Proxy")]
    rules = parse_rules(spark.createDataFrame(lines, "profile_id string, rule_no int, raw string"))
    idx = RuleIndex.build(rules)
    assert idx.targets.count() == 8
    asked = spark.createDataFrame(
        [("p", "h299.example"), ("p", "h300.example"), ("p", "other.example"), ("q", "h1.example"), ("q", "other.example"), ("p", "other.test"), ("r", "h1.example")],
        "profile_id string, host string",
    )
    got = {(r.profile_id, r.host): (r.rule_no, r.kind, r.target, r.action) for r in classify(asked, rules, idx=idx).collect()}
    assert got == {
        ("p", "h299.example"): (299, "DOMAIN", "Proxy", "group"),
        ("p", "h300.example"): (300, "DOMAIN", "REJECT", "reject"),
        ("p", "other.example"): (301, "DOMAIN-SUFFIX", "DIRECT", "direct"),
        ("q", "h1.example"): (1, "DOMAIN", "DIRECT", "direct"),
        ("q", "other.example"): (301, "MATCH", "Proxy", "group"),
        ("p", "other.test"): (None, None, None, "unmatched"),
        ("r", "h1.example"): (None, None, None, "unmatched"),
    }
