"""Reports over the connection log against plain Python over the same rows."""

from collections import defaultdict

from routelens.common import read_table
from routelens.plans import traffic
from tests import brute


def test_client_profile_drift(spark, data_dir):
    rows = {r.request_id: r for r in read_table(spark, data_dir, "conn_log").collect()}
    days = defaultdict(list)
    for r in sorted(rows.values(), key=lambda r: (r.ts, r.request_id)):
        days[r.client_id, r.ts.date()].append(r.profile_id)
    want = {
        key: (sorted(set(used)), len(used), sum(a != b for a, b in zip(used, used[1:])))
        for key, used in days.items() if len(set(used)) > 1
    }
    got = {(r.client_id, r.day): (r.profile_ids, r.requests, r.switches) for r in traffic.client_profile_drift(spark, data_dir).collect()}
    assert got == want


def test_dns_leaks_follow_the_first_rule_that_needs_an_address(spark, data_dir):
    lookup = {}
    for r in read_table(spark, data_dir, "rule_lines").collect():
        rule = brute.parse_rule(r.raw)
        if rule["error"] is None and rule["kind"] in ("IP-CIDR", "IP-CIDR6", "GEOIP") and not rule["no_resolve"]:
            lookup[r.profile_id] = min(r.rule_no, lookup.get(r.profile_id, r.rule_no))
    decided = {r.request_id: r for r in traffic.classify_connections(spark, data_dir).collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for r in {r.request_id: r for r in read_table(spark, data_dir, "conn_log").collect()}.values():
        host, first, won = brute.norm_host(r.host), lookup.get(r.profile_id), decided[r.request_id]
        if host is None or first is None or brute.parse_ip(r.dst_ip) is not None:
            continue
        if won.rule_no is None or won.rule_no >= first:
            sums = want[r.profile_id, host, first]
            sums[0] += 1
            if won.action == "group":
                sums[1] += 1
                sums[2] += r.bytes or 0
    got = {(r.profile_id, r.host, r.lookup_rule): [r.lookups, r.leaked, r.bytes] for r in traffic.dns_leak_report(spark, data_dir).collect()}
    assert want and got == dict(want)
