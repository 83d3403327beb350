"""What each profile's rules make of the whole address space."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routelens.common import job_dir, stage
from routelens.functions.addresses import format_ip, with_cidr
from routelens.operators.classify import classify
from routelens.operators.rules import CIDR_KINDS, valid_rules
from routelens.plans.traffic import load_geo, load_rules

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def _next(x: Column) -> Column:
    """The next unsigned 64-bit number; the highest is followed by 0."""
    return F.when(x == HIGHEST, F.lit(LOWEST)).otherwise(x + 1)


def _previous(x: Column) -> Column:
    return F.when(x == LOWEST, F.lit(HIGHEST)).otherwise(x - 1)


def _behind(block: Column) -> Column:
    """The address behind a parsed block, as struct(family, hi, lo); null at the end of the address space."""
    hi, lo = block["last_hi"], block["last_lo"]
    # IPv4 addresses sit in the upper half of `hi`
    quad = F.shiftrightunsigned(hi, 32) + 1
    four = F.when(quad < 1 << 32, F.struct(block["family"].alias("family"), F.shiftleft(quad, 32).alias("hi"), F.lit(0).cast("bigint").alias("lo")))
    carried = F.when(lo == -1, _next(hi)).otherwise(hi)
    six = F.when((hi != -1) | (lo != -1), F.struct(block["family"].alias("family"), carried.alias("hi"), _next(lo).alias("lo")))
    return F.when(block["family"] == 4, four).otherwise(six)


def _before(address: Column) -> Column:
    """The address before another one of its family; from the first one it leads round to the last."""
    family, hi, lo = address["family"], address["hi"], address["lo"]
    quad = F.shiftrightunsigned(hi, 32)
    four = F.shiftleft(F.when(quad == 0, F.lit((1 << 32) - 1)).otherwise(quad - 1), 32)
    six = F.when(lo == 0, _previous(hi)).otherwise(hi)
    return F.struct(
        family.alias("family"), F.when(family == 4, four).otherwise(six).alias("hi"), F.when(family == 4, lo).otherwise(_previous(lo)).alias("lo")
    )


def address_outcomes(parsed: DataFrame, geo: DataFrame) -> DataFrame:
    """Disjoint address ranges per profile with the rule that wins them.

    The outcome can change only where a block of a rule, or of a country that a rule
    names, starts or ends.  So those addresses alone are classified, and neighbours with
    the same rule are joined.  The ranges of a profile cover both families without gaps.
    """
    rules = valid_rules(parsed)
    named = rules.where("kind = 'GEOIP'").select("profile_id", F.col("pattern").alias("country")).distinct()
    blocks = rules.where(F.col("kind").isin(*CIDR_KINDS)).select("profile_id", F.col("pattern").alias("cidr"))
    blocks = blocks.unionByName(named.join(geo, "country").select("profile_id", "cidr")).distinct()
    block = F.col("block")
    edges = with_cidr(blocks, "cidr", "block").where(block.isNotNull())
    start = F.struct(block["family"].alias("family"), block["hi"].alias("hi"), block["lo"].alias("lo"))
    edges = edges.select("profile_id", F.explode(F.array(start, _behind(block))).alias("first")).where("first is not null")
    zero = F.lit(0).cast("bigint")
    firsts = F.array(*[F.struct(F.lit(family).alias("family"), zero.alias("hi"), zero.alias("lo")) for family in (4, 6)])
    edges = edges.unionByName(parsed.select("profile_id").distinct().select("profile_id", F.explode(firsts).alias("first"))).distinct()
    found = classify(edges.withColumn("dst_ip", format_ip("first")), parsed, geo)

    # the longs hold unsigned numbers; turning their first bit gives their order
    order = [F.col(f"first.{half}").bitwiseXOR(F.lit(LOWEST)) for half in ("hi", "lo")]
    along = Window.partitionBy("profile_id", "first.family").orderBy(*order)
    # rule numbers start at 1, so 0 stands for no rule and null for no neighbour
    rule = F.coalesce("rule_no", F.lit(0))
    changes = found.withColumn("rule_before", F.lag(rule).over(along)).where(F.col("rule_before").isNull() | (F.col("rule_before") != rule))
    opening = F.struct(F.col("first.family").alias("family"), zero.alias("hi"), zero.alias("lo"))
    ranges = changes.withColumn("last", _before(F.coalesce(F.lead("first").over(along), opening)))
    return ranges.select(
        "profile_id", "first.family", F.col("dst_ip").alias("first_ip"), format_ip("last").alias("last_ip"), "rule_no", "kind", "target", "action"
    )


def address_outcome_map(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The address space of each profile as ranges with their winning rule.

    Address and country rules that win no range are stored as ``idle_rules`` in
    `out_dir`: earlier rules cover them, if only together.  A rerun replaces that table.
    """
    out_dir = out_dir or job_dir(spark, "address_map", base_dir)
    parsed = load_rules(spark, base_dir)
    ranges = stage(address_outcomes(parsed, load_geo(spark, base_dir)), "ranges")
    tested = valid_rules(parsed).where(F.col("kind").isin(*CIDR_KINDS, "GEOIP"))
    idle = tested.join(ranges.select("profile_id", "rule_no"), ["profile_id", "rule_no"], "left_anti")
    idle.select("profile_id", "rule_no", "kind", "pattern", "target").write.mode("overwrite").parquet(os.path.join(out_dir, "idle_rules"))
    return ranges
