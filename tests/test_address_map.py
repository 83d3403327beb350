"""The map of address ranges against a plain loop over all rules."""

import ipaddress
import random
from collections import defaultdict

from routelens.common import read_table
from routelens.operators.rules import parse_rules
from routelens.plans import address_map
from routelens.plans.traffic import load_geo
from tests import brute

RULES = [
    "IP-CIDR,10.0.0.0/9,DIRECT", "IP-CIDR,10.128.0.0/9,REJECT,no-resolve", "IP-CIDR,10.0.0.0/8,Proxy", "IP-CIDR,127.255.255.255/32,DIRECT",
    "IP-CIDR,255.255.255.255/32,DIRECT", "GEOIP,XX,Proxy", "IP-CIDR6,7fff:ffff:ffff:ffff::/64,DIRECT", "IP-CIDR6,2001:db8::7fff:ffff:ffff:ffff/128,REJECT",
    "IP-CIDR6,ffff::/16,DIRECT", "IP-CIDR,1.2.3.0/33,DIRECT", "DOMAIN,a.example,DIRECT",
]


def _check(rows, lines, geo):
    """Ranges join up, differ from their neighbours and give addresses at and between their ends the right rule."""
    rules = defaultdict(list)
    for profile, no, raw in sorted(set(lines)):
        rules[profile].append((no, brute.parse_rule(raw)))
    ranges = defaultdict(list)
    for r in rows:
        ranges[r.profile_id, r.family].append((ipaddress.ip_address(r.first_ip), ipaddress.ip_address(r.last_ip), r.rule_no))
    assert set(ranges) == {(p, f) for p in rules for f in (4, 6)}
    draw = random.Random(3)
    for (profile, family), found in ranges.items():
        found.sort()
        assert int(found[0][0]) == 0 and int(found[-1][1]) == 2 ** (32 if family == 4 else 128) - 1
        assert all(int(a[1]) + 1 == int(b[0]) and a[2] != b[2] for a, b in zip(found, found[1:]))
        for first, last, no in draw.sample(found, min(len(found), 30)):
            for at in (first, last, type(first)(draw.randint(int(first), int(last)))):
                assert brute.first_match(rules[profile], None, at.compressed, None, geo) == no, (profile, at)


def test_ranges_at_the_edges_of_the_number_space(spark):
    lines = [("a", i, raw) for i, raw in enumerate(RULES, 1)] + [("b", 1, "nonsense"), ("c", 1, "MATCH,Proxy")]
    blocks = [("11.0.0.0/8", "XX"), ("2001:db8::/32", "XX"), ("12.0.0.0/8", "YY")]
    rules = parse_rules(spark.createDataFrame(lines, "profile_id string, rule_no int, raw string"))
    rows = address_map.address_outcomes(rules, spark.createDataFrame(blocks, "cidr string, country string")).collect()
    _check(rows, lines, [(ipaddress.ip_network(c), country) for c, country in blocks])
    assert {r.rule_no for r in rows if r.profile_id == "a"} == {None, 1, 2, 4, 5, 6, 7, 9}  # 1 and 2 together cover 3, and 6 covers 8


def test_map_of_all_profiles(spark, data_dir, tmp_path):
    rows = address_map.address_outcome_map(spark, data_dir, str(tmp_path)).collect()
    lines = [(r.profile_id, r.rule_no, r.raw) for r in read_table(spark, data_dir, "rule_lines").collect()]
    _check(rows, lines, [(ipaddress.ip_network(g.cidr), g.country) for g in load_geo(spark, data_dir).collect()])
    won = {(r.profile_id, r.rule_no) for r in rows}
    idle = {(r.profile_id, r.rule_no) for r in spark.read.parquet(str(tmp_path / "idle_rules")).collect()}
    kinds = ("IP-CIDR", "IP-CIDR6", "GEOIP")
    assert idle == {(p, n) for p, n, raw in lines if (rule := brute.parse_rule(raw))["error"] is None and rule["kind"] in kinds} - won
