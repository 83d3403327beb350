"""Plain-Python versions of the rule semantics, used to check the Spark jobs.

They follow the documented semantics literally (a loop over every rule for
every request) and use Python's ``ipaddress`` module, so they share no code
with the library.
"""

from __future__ import annotations

import ipaddress
import re

V4 = re.compile(r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}")
HOST_KINDS = {"DOMAIN", "DOMAIN-SUFFIX", "DOMAIN-KEYWORD"}
KINDS = HOST_KINDS | {"IP-CIDR", "IP-CIDR6", "GEOIP", "MATCH"}


def parse_ip(text):
    if text is None:
        return None
    if V4.fullmatch(text):
        return ipaddress.IPv4Address(text)
    if re.fullmatch(r"[0-9A-Fa-f:]+", text):
        try:
            return ipaddress.IPv6Address(text)
        except ValueError:
            return None
    return None


def canonical(text):
    a = parse_ip(text)
    return None if a is None else a.compressed


def parse_cidr(text):
    if text is None or text.count("/") != 1:
        return None
    a, p = text.split("/")
    addr = parse_ip(a)
    if addr is None or not re.fullmatch(r"0|[1-9][0-9]{0,2}", p):
        return None
    p = int(p)
    if p > addr.max_prefixlen:
        return None
    return ipaddress.ip_network(f"{addr}/{p}", strict=False)


def norm_host(h):
    if h is None:
        return None
    h = h.strip(" \t\n\r\f\v").lower()
    if h.endswith("."):
        h = h[:-1]
    return h or None


def parse_rule(raw):
    fields = [f.strip(" \t\n\r\f\v") for f in raw.split(",")]
    kind = fields[0]
    n = len(fields)
    is_match = kind == "MATCH"
    f2 = fields[1] if n > 1 else None
    f3 = fields[2] if n > 2 else None
    option = None if is_match else (fields[3] if n > 3 else None)
    pattern = None if is_match else f2
    if pattern is not None:
        if kind in HOST_KINDS:
            pattern = pattern.lower()
        elif kind == "GEOIP":
            pattern = pattern.upper()
    target = f2 if is_match else f3
    err = None
    if kind not in KINDS:
        err = "unknown_kind"
    elif (is_match and n != 2) or (not is_match and n not in (3, 4)):
        err = "field_count"
    elif option is not None and (option != "no-resolve" or kind in HOST_KINDS):
        err = "bad_option"
    elif not is_match and pattern == "":
        err = "empty_pattern"
    elif kind in HOST_KINDS and not re.fullmatch(r"[a-z0-9._-]+", pattern):
        err = "bad_pattern"
    elif kind in ("IP-CIDR", "IP-CIDR6"):
        net = parse_cidr(pattern)
        want = 4 if kind == "IP-CIDR" else 6
        if net is None or net.version != want:
            err = "bad_pattern"
    if err is None and target == "":
        err = "empty_target"
    return dict(kind=kind, pattern=pattern, target=target, no_resolve=option == "no-resolve", error=err)


def country_of(addr, geo):
    if addr is None:
        return None
    for net, country in geo:
        if net.version == addr.version and addr in net:
            return country
    return None


def first_match(rules, host, dst_ip, resolved_ip, geo):
    """rules: list of (rule_no, parsed dict) sorted by rule_no."""
    h = norm_host(host)
    d = parse_ip(dst_ip)
    r = parse_ip(resolved_ip)
    eff = d if d is not None else r
    country = None
    for no, rule in rules:
        if rule["error"] is not None:
            continue
        k, p = rule["kind"], rule["pattern"]
        if k == "MATCH":
            return no
        if k == "DOMAIN" and h is not None and h == p:
            return no
        if k == "DOMAIN-SUFFIX" and h is not None and (h == p or h.endswith("." + p)):
            return no
        if k == "DOMAIN-KEYWORD" and h is not None and p in h:
            return no
        if k in ("IP-CIDR", "IP-CIDR6"):
            a = d if rule["no_resolve"] else eff
            net = parse_cidr(p)
            if a is not None and a.version == net.version and a in net:
                return no
        if k == "GEOIP" and eff is not None:
            if country is None:
                country = country_of(eff, geo) or ""
            if country == p:
                return no
    return None
