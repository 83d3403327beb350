"""First-match classification of requests against ordered rule lists.

Every request gets the lowest-numbered rule of its profile that matches it.
Joining on ``contains`` or on address ranges would plan as a nested-loop join
(rows x rules), and ranking candidates with ``row_number`` would shuffle the
requests.  Instead each rule kind is reduced to an index with one row per
lookup key holding the lowest rule number, and the requests probe it with
plain equi-joins:

* exact and suffix rules: one probe per label depth that occurs in the
  patterns, on the last ``d`` labels of the host, into the patterns of that depth;
* address blocks and country blocks: one probe on the address family and its
  leading 16 bits (its bucket); each bucket row holds the blocks that overlap
  it in rule order, and the row scans that short list with masked compares;
* keywords and address blocks wider than /16: one row per profile with its few
  ones in rule order, scanned inside the task;
* catch-all: the first valid MATCH rule per profile.

Profiles are numbered, so that index rows carry a number and not the name of their
profile: every task holds these tables, and they grow with the rule lists.
For the same reason no table lists what each single rule does.  A rule stands in the
indexes as its place: the rule number, followed by the number of its kind and target
among the few that its profile uses.
The winner is ``least`` of the candidates.  The indexes are stored tables, so Spark
knows their size: up to ``spark.sql.autoBroadcastJoinThreshold`` it sends them to
all tasks and the requests are not shuffled, beyond it shuffles both sides.  The
plan is the same for batches and for streams, where the indexes are static.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routelens.common import stage, stage_apart
from routelens.functions.addresses import cidr_family, format_ip, parse_ip, prefix_masks, with_cidr
from routelens.functions.hosts import host_suffix, label_count, normalize_host
from routelens.operators.rules import action_of, valid_rules

OUTPUT_COLUMNS = ["rule_no", "kind", "target", "action"]

_HOST, _DST, _RES, _EFF, _PROFILE, _TARGET = "_cl_host", "_cl_dst", "_cl_res", "_cl_eff", "_cl_profile", "_cl_target"
ALL_KINDS = ("DOMAIN", "DOMAIN-SUFFIX", "DOMAIN-KEYWORD", "IP-CIDR", "IP-CIDR6", "GEOIP", "MATCH")


def mask_longs(p: int) -> tuple[int, int]:
    """(mask_hi, mask_lo) of a prefix length as signed 64-bit ints."""
    full = (1 << 128) - 1
    m = (full << (128 - p)) & full if p else 0
    hi, lo = m >> 64, m & ((1 << 64) - 1)
    return _signed(hi), _signed(lo)


def _signed(v: int) -> int:
    return v - (1 << 64) if v >= 1 << 63 else v


BUCKET_BITS = 16


def bucket_of(hi) -> F.Column:
    """Bucket of an address or network: the leading `BUCKET_BITS` of ``hi``."""
    return F.shiftrightunsigned(hi, 64 - BUCKET_BITS)


def block_index(df: DataFrame, cidr_col: str, *keep) -> DataFrame:
    """Parse a CIDR column into ``family, prefix_len, net_hi, net_lo`` plus `keep`.

    Malformed blocks are dropped by a cheap text check before parsing.
    """
    return (
        with_cidr(df.where(cidr_family(F.col(cidr_col)).isNotNull()), cidr_col, "_blk")
        .where(F.col("_blk").isNotNull())
        .select(
            *keep,
            F.col("_blk.family").alias("family"),
            F.col("_blk.prefix_len").alias("prefix_len"),
            F.col("_blk.hi").alias("net_hi"),
            F.col("_blk.lo").alias("net_lo"),
        )
    )


def block_entry(order: str, payload: list[str]) -> F.Column:
    """``struct(ord, mhi, mlo, net_hi, net_lo, *payload)`` of a parsed block, as `first_block` scans it."""
    mhi, mlo = prefix_masks(F.col("prefix_len"))
    return F.struct(F.col(order).alias("ord"), mhi.alias("mhi"), mlo.alias("mlo"), "net_hi", "net_lo", *payload)


def bucket_blocks(blocks: DataFrame, keys: list[str], order: str, payload: list[str]) -> DataFrame:
    """Group parsed blocks by ``keys + family, bucket`` into a sorted block list.

    `blocks` comes from `block_index`.  Each output row holds ``blocks``, an
    array of ``struct(order, mhi, mlo, net_hi, net_lo, *payload)`` sorted by
    `order`, so the first element that contains an address is the lowest.
    A block shorter than /16 is listed in each of the ``2^(16 - prefix)``
    buckets it spans, so one equi-join on the bucket finds every candidate.
    """
    plen = F.col("prefix_len")
    first = bucket_of(F.col("net_hi"))
    span = F.when(plen < BUCKET_BITS, F.call_function("shiftleft", F.lit(1).cast("bigint"), F.lit(BUCKET_BITS) - plen)).otherwise(
        F.lit(1).cast("bigint")
    )
    spread = blocks.select(
        *keys,
        "family",
        F.explode(F.sequence(first, first + span - 1)).alias("bucket"),
        block_entry(order, payload).alias("_b"),
    )
    return spread.groupBy(*keys, "family", "bucket").agg(F.array_sort(F.collect_list("_b")).alias("blocks"))


def first_block_sql(blocks: str, addr: str, extra: str = "") -> str:
    """SQL: the first block of the list `blocks` that contains address `addr`."""
    cond = f"({addr}.hi & b.mhi) = b.net_hi AND ({addr}.lo & b.mlo) = b.net_lo"
    if extra:
        cond += f" AND ({extra})"
    return f"try_element_at(filter({blocks}, b -> {cond}), 1)"


def blocks_holding(blocks, addr, extra=None) -> F.Column:
    """All blocks of a list that contain an address; `extra(b)` adds a condition per block."""
    a = F.col(addr) if isinstance(addr, str) else addr
    bl = F.col(blocks) if isinstance(blocks, str) else blocks

    def hit(b):
        c = (a.getField("hi").bitwiseAND(b.getField("mhi")) == b.getField("net_hi")) & (
            a.getField("lo").bitwiseAND(b.getField("mlo")) == b.getField("net_lo")
        )
        return c & extra(b) if extra is not None else c

    return F.filter(bl, hit)


def first_block(blocks, addr, extra=None) -> F.Column:
    """Column form of `first_block_sql`."""
    return F.try_element_at(blocks_holding(blocks, addr, extra), F.lit(1))


def probe_bucketed(df: DataFrame, addr_col: str, index: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join `df` with a `bucket_blocks` index on ``keys``, family and bucket.

    Adds the matching bucket's ``blocks`` list (null when none); the caller
    picks the block with `first_block`.
    """
    a = F.col(addr_col)
    probe = df.withColumn("_pf", a.getField("family")).withColumn("_pb", bucket_of(a.getField("hi")))
    idx = index.select(*keys, F.col("family").alias("_pf"), F.col("bucket").alias("_pb"), "blocks")
    return probe.join(idx, keys + ["_pf", "_pb"], "left").drop("_pf", "_pb")


@dataclass
class RuleIndex:
    """Lookup tables derived from parsed rules, with their probe keys."""

    hosts: dict[int, DataFrame]  # by label depth
    cidr: DataFrame
    profiles: DataFrame
    geoip: DataFrame
    has_geoip: bool
    targets: DataFrame
    geo: DataFrame | None
    kinds: tuple = field(default=())

    @classmethod
    def build(
        cls,
        parsed: DataFrame,
        geo: DataFrame | None = None,
        kinds=None,
    ) -> "RuleIndex":
        """Build the indexes from `parse_rules` output (errors are skipped).

        `kinds` restricts matching to some rule kinds (default: all).
        `geo` is a table of ``cidr, country`` blocks that do not overlap.
        The valid rules (and the parsed country blocks) are written once to
        a table under the checkpoint folder; every index reads that table.
        """
        kinds = tuple(kinds or ALL_KINDS)
        # the rule lines are parsed once; every index reads this small table
        valid = (
            valid_rules(parsed)
            .where(F.col("kind").isin(*kinds))
            .select("profile_id", "rule_no", "kind", "pattern", "target", "no_resolve", F.monotonically_increasing_id().alias("row"))
        )
        # a profile is numbered by one of its rows; ranked first, the rows need no second sort
        number = F.min("row").over(Window.partitionBy("profile_id"))
        target_no = F.dense_rank().over(Window.partitionBy("profile_id").orderBy("kind", "target"))
        valid = valid.withColumn("target_no", target_no).withColumn("profile_no", number)
        # rule numbers fill the upper half of a place, so that places sort as they do
        place = F.shiftleft(F.col("rule_no").cast("bigint"), 32) + F.col("target_no")
        valid = stage(valid.withColumn("place", place).drop("row", "rule_no"), "valid_rules")
        k = F.col("kind")
        host = (
            valid.where(k.isin("DOMAIN", "DOMAIN-SUFFIX"))
            .groupBy("profile_no", "pattern")
            .agg(
                F.min(F.when(k == "DOMAIN", F.col("place"))).alias("exact_no"),
                F.min(F.when(k == "DOMAIN-SUFFIX", F.col("place"))).alias("suffix_no"),
            )
        )
        blocks = block_index(valid.where(k.isin("IP-CIDR", "IP-CIDR6")), "pattern", "profile_no", "place", "no_resolve")
        narrow = F.col("prefix_len") >= BUCKET_BITS
        cidr = bucket_blocks(blocks.where(narrow), ["profile_no"], "place", ["no_resolve"])
        # in buckets, the few wide blocks of a profile would take hundreds of rows
        wide = blocks.where(~narrow).groupBy("profile_no").agg(
            F.array_sort(F.collect_list(block_entry("place", ["no_resolve", "family"]))).alias("wide_blocks")
        )
        keyword = F.when(k == "DOMAIN-KEYWORD", F.struct("place", "pattern"))
        profiles = (
            valid.groupBy("profile_id", "profile_no")
            .agg(
                F.array_sort(F.collect_list(keyword)).alias("keywords"),
                F.min(F.when(k == "MATCH", F.col("place"))).alias("default_no"),
            )
            .join(wide, "profile_no", "left")
        )
        geoip = (
            valid.where(k == "GEOIP")
            .groupBy("profile_no", F.col("pattern").alias("country"))
            .agg(F.min("place").alias("geoip_no"))
        )
        targets = valid.select("profile_no", "target_no", "kind", "target").distinct()

        # all indexes are written together as one table, stored apart by `what`, so
        # that a large one does not keep small ones from being broadcast
        indexes = [
            host.withColumn("what", F.concat(F.lit("host"), label_count("pattern"))),
            cidr.withColumn("what", F.lit("cidr")),
            profiles.withColumn("what", F.lit("profiles")),
            geoip.withColumn("what", F.lit("geoip")),
            targets.withColumn("what", F.lit("targets")),
        ]
        tagged = indexes[0]
        for index in indexes[1:]:
            tagged = tagged.unionByName(index, allowMissingColumns=True)
        staged, read_part = stage_apart(tagged, "index", "what")
        present = {r["what"] for r in staged.select("what").distinct().collect()}

        def part(what, *cols):
            return (read_part(what) if what in present else staged.limit(0)).select(*cols)

        depths = sorted(int(what.removeprefix("host")) for what in present if what.startswith("host"))
        has_geoip = "geoip" in present

        geo_idx = country_index(geo) if geo is not None and has_geoip else None
        return cls(
            hosts={d: part(f"host{d}", "profile_no", "pattern", "exact_no", "suffix_no") for d in depths},
            cidr=part("cidr", "profile_no", "family", "bucket", "blocks"),
            profiles=part("profiles", "profile_id", "profile_no", "keywords", "default_no", "wide_blocks"),
            geoip=part("geoip", "profile_no", "country", "geoip_no"),
            has_geoip=has_geoip,
            targets=part("targets", "profile_no", "target_no", "kind", "target"),
            geo=geo_idx,
            kinds=kinds,
        )


def country_index(geo: DataFrame) -> DataFrame:
    """Country blocks bucketed for `probe_bucketed`, written once under the checkpoint folder."""
    return stage(bucket_blocks(block_index(geo, "cidr", "country"), [], "prefix_len", ["country"]), "geo")


def prepare_requests(df: DataFrame) -> DataFrame:
    """Add normalized host and parsed addresses; missing columns count as null."""
    cols = set(df.columns)

    def text(name):
        return F.col(name) if name in cols else F.lit(None).cast("string")

    out = df.withColumn(_HOST, normalize_host(text("host")))
    out = out.withColumn(_DST, parse_ip(text("dst_ip"))).withColumn(_RES, parse_ip(text("resolved_ip")))
    return out.withColumn(_EFF, F.coalesce(F.col(_DST), F.col(_RES)))


def add_country(df: DataFrame, geo_index: DataFrame, addr_col: str) -> DataFrame:
    """Add ``country`` of the block containing the address (blocks are disjoint)."""
    joined = probe_bucketed(df, addr_col, geo_index, [])
    return joined.withColumn("country", first_block("blocks", addr_col).getField("country")).drop("blocks")


def _view(df: DataFrame, stem: str) -> str:
    name = f"_rl_{stem}_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(name)
    return name


def decide(df: DataFrame, idx: RuleIndex) -> DataFrame:
    """Add ``rule_no``, the lowest of all candidates, and the numbers of its target and of the profile.

    The probe chain is written as one SQL statement (one left join per label
    depth, per prefix length and per lookup table), so the plan is analysed
    once however many probes the rule lists need.
    """
    spark = df.sparkSession
    f = _view(df, "req")
    prof = _view(idx.profiles, "prof")
    cidr = _view(idx.cidr, "cidr")
    joins, cands = [f"LEFT JOIN {prof} p ON p.profile_id = f.profile_id"], []
    for d, patterns in idx.hosts.items():
        a = f"h{d}"
        joins.append(
            f"LEFT JOIN {_view(patterns, 'host')} {a} ON {a}.profile_no = p.profile_no "
            f"AND {a}.pattern = substring_index(f.{_HOST}, '.', -{d})"
        )
        cands += [f"{a}.suffix_no", f"CASE WHEN {a}.pattern = f.{_HOST} THEN {a}.exact_no END"]
    cands += [
        f"CASE WHEN f.{_HOST} IS NOT NULL THEN "
        f"try_element_at(filter(p.keywords, k -> instr(f.{_HOST}, k.pattern) > 0), 1).place END",
        "p.default_no",
    ]

    # address blocks: one join on (family, leading 16 bits), then a scan of that
    # bucket's short, rule-ordered block list; the wide ones came with the profile
    eff = f"f.{_EFF}"
    bucket = f"shiftrightunsigned({eff}.hi, {64 - BUCKET_BITS})"
    joins.append(
        f"LEFT JOIN {cidr} cb ON cb.profile_no = p.profile_no AND cb.family = {eff}.family AND cb.bucket = {bucket}"
    )
    resolves = f"(f.{_DST} IS NOT NULL OR NOT b.no_resolve)"
    cands.append(f"{first_block_sql('cb.blocks', eff, resolves)}.ord")
    cands.append(f"{first_block_sql('p.wide_blocks', eff, f'{resolves} AND b.family = {eff}.family')}.ord")
    if idx.has_geoip and idx.geo is not None:
        geo = _view(idx.geo, "geo")
        geoip = _view(idx.geoip, "geoip")
        joins.append(f"LEFT JOIN {geo} g ON g.family = {eff}.family AND g.bucket = {bucket}")
        country = f"{first_block_sql('g.blocks', eff)}.country"
        joins.append(f"LEFT JOIN {geoip} gi ON gi.profile_no = p.profile_no AND gi.country = {country}")
        cands.append("gi.geoip_no")
    least = f"least({', '.join(cands)})" if len(cands) > 1 else cands[0]
    sql = f"SELECT f.*, {least} AS _place, p.profile_no AS {_PROFILE} FROM {f} f " + " ".join(joins)
    place = F.col("_place")
    return (
        spark.sql(sql)
        .withColumn("rule_no", F.shiftright(place, 32).cast("int"))
        .withColumn(_TARGET, place.bitwiseAND(F.lit((1 << 32) - 1)).cast("int"))
        .drop("_place")
    )


def classify_prepared(prepared: DataFrame, idx: RuleIndex) -> DataFrame:
    """Classify a frame that already went through `prepare_requests`."""
    targets = idx.targets.withColumnsRenamed({"profile_no": _PROFILE, "target_no": _TARGET})
    out = decide(prepared, idx).join(targets, [_PROFILE, _TARGET], "left")
    out = out.withColumn("action", F.coalesce(action_of("target"), F.lit("unmatched")))
    return out.drop(_HOST, _DST, _RES, _EFF, _PROFILE, _TARGET)


def classify(requests: DataFrame, parsed_rules: DataFrame, geo: DataFrame | None = None, idx: RuleIndex | None = None) -> DataFrame:
    """Add ``rule_no, kind, target, action`` to every request row.

    `requests` needs ``profile_id`` and any of ``host, dst_ip, resolved_ip``;
    other columns pass through.  Row count is kept: a request no rule matches
    gets action ``unmatched`` and null rule fields.
    """
    idx = idx or RuleIndex.build(parsed_rules, geo)
    return classify_prepared(prepare_requests(requests), idx)


def match_kind(requests: DataFrame, parsed_rules: DataFrame, kinds, geo: DataFrame | None = None) -> DataFrame:
    """``request_id, rule_no`` of the lowest matching rule among `kinds` only."""
    idx = RuleIndex.build(parsed_rules, geo, kinds=kinds)
    return decide(prepare_requests(requests), idx).select("request_id", "rule_no")


def geoip_lookup(requests: DataFrame, geo: DataFrame) -> DataFrame:
    """``request_id, ip, country``: country of ``dst_ip`` if it parses, else ``resolved_ip``.

    ``ip`` is the address that was looked up.
    """
    df = requests.select(
        "request_id",
        parse_ip(F.col("dst_ip")).alias("_d"),
        parse_ip(F.col("resolved_ip")).alias("_r"),
        "dst_ip",
        "resolved_ip",
    )
    df = df.select("request_id", F.coalesce("_d", "_r").alias(_EFF))
    out = add_country(df, country_index(geo), _EFF)
    return out.select("request_id", format_ip(F.col(_EFF)).alias("ip"), "country")
