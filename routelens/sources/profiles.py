"""Corpus of YAML proxy-client profiles.

Each file is parsed once on an executor (PyYAML ``safe_load``, YAML 1.1) by a
small Arrow-batched helper, which keeps only the keys the analyses use, with
their expected types, and drops every ``password`` before anything leaves
the Python worker.  The typed document travels as JSON and is expanded into
settings, resolver, node, group, member and rule tables with built-in Spark
functions (``from_json``, ``posexplode``).
"""

from __future__ import annotations

import json
import os
import re
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from routelens.functions.endpoints import parse_endpoint

STATUS_SCHEMA = StructType(
    [
        StructField("profile_id", StringType()),
        StructField("ok", BooleanType()),
        StructField("error_class", StringType()),
        StructField("error_line", IntegerType()),
        StructField("mode", StringType()),
        StructField("n_nodes", IntegerType()),
        StructField("n_groups", IntegerType()),
        StructField("n_rules", IntegerType()),
        StructField("doc", StringType()),
    ]
)

DOC_SCHEMA = (
    "struct<"
    "mixed_port:int,allow_lan:boolean,bind_address:string,mode:string,log_level:string,"
    "external_controller:string,"
    "dns:struct<enable:boolean,ipv6:boolean,default_nameserver:array<string>,enhanced_mode:string,"
    "fake_ip_range:string,use_hosts:boolean,nameserver:array<string>,fallback:array<string>,"
    "filter_geoip:boolean,filter_cidrs:array<string>>,"
    "proxies:array<struct<name:string,type:string,server:string,port:int,cipher:string,udp:boolean>>,"
    "groups:array<struct<name:string,type:string,url:string,interval:bigint,proxies:array<string>>>,"
    "rules:array<string>>"
)


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _bool(v):
    return v if isinstance(v, bool) else None


def _str(v):
    return v if isinstance(v, str) else None


def _str_list(v):
    if not isinstance(v, list):
        return None
    return [x if isinstance(x, str) else (None if x is None else str(x)) for x in v]


def _passwords(obj, out):
    if isinstance(obj, dict):
        for k, v in obj.items():
            if k == "password" and v is not None:
                out.add(str(v))
            else:
                _passwords(v, out)
    elif isinstance(obj, list):
        for v in obj:
            _passwords(v, out)


def _scrub(value, secrets):
    """Mask any secret that appears inside a kept string."""
    if isinstance(value, str):
        for s in secrets:
            if s and s in value:
                value = value.replace(s, "***")
        return value
    if isinstance(value, list):
        return [_scrub(v, secrets) for v in value]
    if isinstance(value, dict):
        return {k: _scrub(v, secrets) for k, v in value.items()}
    return value


def _typed(doc: dict) -> dict:
    """Keep the used keys of a profile with their expected types; no passwords."""
    dns = doc.get("dns") if isinstance(doc.get("dns"), dict) else {}
    ff = dns.get("fallback-filter") if isinstance(dns.get("fallback-filter"), dict) else {}
    proxies = doc.get("proxies") if isinstance(doc.get("proxies"), list) else []
    groups = doc.get("proxy-groups") if isinstance(doc.get("proxy-groups"), list) else []
    rules = doc.get("rules") if isinstance(doc.get("rules"), list) else []
    out = {
        "mixed_port": _int(doc.get("mixed-port")),
        "allow_lan": _bool(doc.get("allow-lan")),
        "bind_address": _str(doc.get("bind-address")),
        "mode": _str(doc.get("mode")),
        "log_level": _str(doc.get("log-level")),
        "external_controller": _str(doc.get("external-controller")),
        "dns": {
            "enable": _bool(dns.get("enable")),
            "ipv6": _bool(dns.get("ipv6")),
            "default_nameserver": _str_list(dns.get("default-nameserver")),
            "enhanced_mode": _str(dns.get("enhanced-mode")),
            "fake_ip_range": _str(dns.get("fake-ip-range")),
            "use_hosts": _bool(dns.get("use-hosts")),
            "nameserver": _str_list(dns.get("nameserver")),
            "fallback": _str_list(dns.get("fallback")),
            "filter_geoip": _bool(ff.get("geoip")),
            "filter_cidrs": _str_list(ff.get("ipcidr")),
        },
        "proxies": [
            {
                "name": _str(p.get("name")),
                "type": _str(p.get("type")),
                "server": _str(p.get("server")),
                "port": _int(p.get("port")),
                "cipher": _str(p.get("cipher")),
                "udp": _bool(p.get("udp")),
            }
            if isinstance(p, dict)
            else {}
            for p in proxies
        ],
        "groups": [
            {
                "name": _str(g.get("name")),
                "type": _str(g.get("type")),
                "url": _str(g.get("url")),
                "interval": _int(g.get("interval")),
                "proxies": _str_list(g.get("proxies")) or [],
            }
            if isinstance(g, dict)
            else {}
            for g in groups
        ],
        "rules": [r if isinstance(r, str) else None for r in rules],
    }
    return out


def parse_profile(profile_id: str, body: str | None) -> dict:
    """One status row (with the typed document as JSON) for one profile file."""
    import yaml

    row = dict(profile_id=profile_id, ok=False, error_class=None, error_line=None, mode=None,
               n_nodes=None, n_groups=None, n_rules=None, doc=None)
    text = body or ""
    if text.startswith("\ufeff"):
        text = text[1:]
    text = text.replace("\r\n", "\n")
    if not text.strip():
        row["error_class"] = "empty"
        return row
    try:
        doc = yaml.safe_load(text)
    except yaml.YAMLError as e:
        row["error_class"] = "syntax"
        mark = getattr(e, "problem_mark", None) or getattr(e, "context_mark", None)
        row["error_line"] = mark.line + 1 if mark is not None else None
        return row
    except Exception:
        row["error_class"] = "syntax"
        return row
    if doc is None:
        row["error_class"] = "empty"
        return row
    if not isinstance(doc, dict):
        row["error_class"] = "not_mapping"
        return row
    secrets: set[str] = set()
    _passwords(doc, secrets)
    typed = _scrub(_typed(doc), secrets)

    def count(key):
        v = doc.get(key)
        return len(v) if isinstance(v, list) else 0

    row.update(
        ok=True,
        mode=typed["mode"],
        n_nodes=count("proxies"),
        n_groups=count("proxy-groups"),
        n_rules=count("rules"),
        doc=json.dumps(typed, ensure_ascii=False),
    )
    return row


def _parse_batches(batches):
    for pdf in batches:
        rows = [parse_profile(p, b) for p, b in zip(pdf["profile_id"], pdf["body"])]
        out = pd.DataFrame(rows, columns=[f.name for f in STATUS_SCHEMA.fields])
        for c in ("error_line", "n_nodes", "n_groups", "n_rules"):
            out[c] = out[c].astype("Int32")
        yield out


def read_profile_docs(spark, path: str) -> DataFrame:
    """Read a folder tree of YAML files: profile_id (path below the folder), body and fetched_at (null for an empty file)."""
    scheme = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    root = (path if re.match(scheme, path) else os.path.abspath(path)).rstrip("/")
    # the folder's own name is no pattern, whatever signs it holds
    literal = re.sub(r"([\\{}\[\]*?])", r"\\\1", root)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(literal)
    below = len(re.sub(scheme, "", root)) + 2
    profile_id = F.regexp_replace("path", scheme, "").substr(F.lit(below), F.length("path")).alias("profile_id")
    docs = files.select(profile_id, F.col("content").cast("string").alias("body"), F.col("modificationTime").alias("fetched_at"))
    # Spark lists empty files but does not read them
    listed = spark.createDataFrame([(unquote(f),) for f in files.inputFiles()], "path string").select(profile_id)
    empty = listed.join(docs.select("profile_id"), "profile_id", "left_anti")
    return docs.unionByName(empty.withColumn("body", F.lit("")), allowMissingColumns=True)


def load_profiles(docs: DataFrame) -> DataFrame:
    """Parse every profile: status columns plus ``doc`` (typed document struct).

    One row per input row; files that do not load have ``ok`` false, an
    ``error_class`` and, where known, an ``error_line``; their ``doc`` is null.
    """
    parsed = docs.select("profile_id", "body").mapInPandas(_parse_batches, STATUS_SCHEMA)
    return parsed.withColumn("doc", F.from_json("doc", DOC_SCHEMA))


def status(profiles: DataFrame) -> DataFrame:
    return profiles.select("profile_id", "ok", "error_class", "error_line", "mode", "n_nodes", "n_groups", "n_rules")


def _loaded(profiles: DataFrame) -> DataFrame:
    return profiles.where(F.col("ok"))


def settings(profiles: DataFrame) -> DataFrame:
    """General and DNS settings of every loadable profile, one row each."""
    d = F.col("doc")
    return _loaded(profiles).select(
        "profile_id",
        d.mixed_port.alias("mixed_port"),
        d.allow_lan.alias("allow_lan"),
        d.mode.alias("mode"),
        d.log_level.alias("log_level"),
        d.dns.enable.alias("dns_enable"),
        d.dns.ipv6.alias("dns_ipv6"),
        d.dns.enhanced_mode.alias("enhanced_mode"),
        d.dns.fake_ip_range.alias("fake_ip_range"),
        d.dns.use_hosts.alias("use_hosts"),
        d.dns.filter_geoip.alias("filter_geoip"),
        d.dns.filter_cidrs.alias("filter_cidrs"),
    )


def resolvers(profiles: DataFrame) -> DataFrame:
    """DNS resolvers by role (default, primary, fallback) and 1-based position."""
    d = F.col("doc").dns
    lists = F.array(
        F.struct(F.lit("default").alias("role"), d.default_nameserver.alias("items")),
        F.struct(F.lit("primary").alias("role"), d.nameserver.alias("items")),
        F.struct(F.lit("fallback").alias("role"), d.fallback.alias("items")),
    )
    roles = _loaded(profiles).select("profile_id", F.inline(lists))
    entries = roles.select("profile_id", "role", F.posexplode("items").alias("pos", "raw"))
    ep = parse_endpoint(F.col("raw"))
    return entries.select(
        "profile_id",
        "role",
        (F.col("pos") + 1).alias("resolver_no"),
        "raw",
        ep.scheme.alias("scheme"),
        ep.host.alias("host"),
        ep.port.alias("port"),
        ep.path.alias("path"),
    )


def nodes(profiles: DataFrame) -> DataFrame:
    """Nodes of every loadable profile in file order; no secrets."""
    n = _loaded(profiles).select("profile_id", F.posexplode("doc.proxies").alias("pos", "n"))
    return n.select(
        "profile_id",
        (F.col("pos") + 1).alias("node_no"),
        "n.name",
        "n.type",
        "n.server",
        "n.port",
        "n.cipher",
        "n.udp",
    )


def groups(profiles: DataFrame) -> DataFrame:
    """Node-choosing groups with policy, test URL, interval and member count."""
    g = _loaded(profiles).select("profile_id", F.posexplode("doc.groups").alias("pos", "g"))
    return g.select(
        "profile_id",
        (F.col("pos") + 1).alias("group_no"),
        F.col("g.name").alias("group_name"),
        "g.type",
        "g.url",
        F.col("g.interval").alias("interval_s"),
        F.size(F.coalesce(F.col("g.proxies"), F.array())).cast("int").alias("n_members"),
    )


def members(profiles: DataFrame) -> DataFrame:
    """Ordered membership edges; member_kind is group, node or unknown."""
    g = _loaded(profiles).select("profile_id", F.explode("doc.groups").alias("g"))
    edges = g.select(
        "profile_id",
        F.col("g.name").alias("group_name"),
        F.posexplode("g.proxies").alias("pos", "member"),
    ).select("profile_id", "group_name", (F.col("pos") + 1).alias("member_no"), "member")
    group_names = groups(profiles).select("profile_id", F.col("group_name").alias("member")).distinct()
    node_names = nodes(profiles).select("profile_id", F.col("name").alias("member")).distinct()
    kind = (
        F.when(F.col("_g"), "group").when(F.col("_n"), "node").otherwise("unknown")
    )
    return (
        edges.join(group_names.withColumn("_g", F.lit(True)), ["profile_id", "member"], "left")
        .join(node_names.withColumn("_n", F.lit(True)), ["profile_id", "member"], "left")
        .select("profile_id", "group_name", "member_no", "member", kind.alias("member_kind"))
    )


def profile_rules(profiles: DataFrame) -> DataFrame:
    """Rule lines as listed in each profile file: profile_id, rule_no, raw."""
    r = _loaded(profiles).select("profile_id", F.posexplode("doc.rules").alias("pos", "raw"))
    return r.select("profile_id", (F.col("pos") + 1).alias("rule_no"), "raw")
