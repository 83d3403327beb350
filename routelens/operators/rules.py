"""Rule lines: parsing, validation and the catch-all rule of each profile.

A rule line is ``KIND,pattern,target[,option]`` or ``MATCH,target``.  Parsing
keeps every line and its position; a malformed line gets an ``error`` code and
never matches anything, but still counts as a position in the ordered list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routelens.functions.addresses import cidr_family
from routelens.functions.hosts import strip_blanks

# rule kinds, grouped by what they test
HOST_KINDS = ("DOMAIN", "DOMAIN-SUFFIX", "DOMAIN-KEYWORD")
CIDR_KINDS = ("IP-CIDR", "IP-CIDR6")
KINDS = HOST_KINDS + CIDR_KINDS + ("GEOIP", "MATCH")
NO_RESOLVE = "no-resolve"
DIRECT, REJECT = "DIRECT", "REJECT"
HOST_PATTERN = r"^[a-z0-9._-]+$"

RULE_COLUMNS = ["profile_id", "rule_no", "raw", "kind", "pattern", "target", "no_resolve", "error"]


def action_of(target) -> F.Column:
    """direct / reject / group for a target; null when there is no target."""
    t = F.col(target) if isinstance(target, str) else target
    return F.when(t == DIRECT, "direct").when(t == REJECT, "reject").when(t.isNotNull(), "group")


def parse_rules(rule_lines: DataFrame) -> DataFrame:
    """Split ``raw`` into kind, pattern, target and option and mark errors.

    Input: any table with ``profile_id, rule_no, raw``.  Output: one row per
    input row with ``kind, pattern, target, no_resolve, error``.  Error codes,
    first that applies: unknown_kind, field_count, bad_option, empty_pattern,
    bad_pattern, empty_target.
    """
    fields = F.transform(F.split(F.col("raw"), ",", -1), lambda f: strip_blanks(f))
    n = F.size(fields)
    kind = F.try_element_at(fields, F.lit(1))
    is_match = kind == "MATCH"
    f2 = F.try_element_at(fields, F.lit(2))
    f3 = F.try_element_at(fields, F.lit(3))
    option = F.when(~is_match, F.try_element_at(fields, F.lit(4)))
    raw_pattern = F.when(~is_match, f2)
    pattern = (
        F.when(kind.isin(*HOST_KINDS), F.lower(raw_pattern))
        .when(kind == "GEOIP", F.upper(raw_pattern))
        .otherwise(raw_pattern)
    )
    target = F.when(is_match, f2).otherwise(f3)

    df = rule_lines.select(
        "profile_id",
        "rule_no",
        "raw",
        kind.alias("kind"),
        pattern.alias("pattern"),
        target.alias("target"),
        option.alias("_option"),
        n.alias("_fields"),
    )
    k, p, opt = F.col("kind"), F.col("pattern"), F.col("_option")
    want = F.when(k == "IP-CIDR", F.lit(4)).otherwise(F.lit(6))
    bad_cidr = F.coalesce(cidr_family(p) != want, F.lit(True))
    error = (
        F.when(~k.isin(*KINDS) | k.isNull(), "unknown_kind")
        .when((k == "MATCH") & (F.col("_fields") != 2), "field_count")
        .when((k != "MATCH") & ~F.col("_fields").isin(3, 4), "field_count")
        .when(opt.isNotNull() & ((opt != NO_RESOLVE) | k.isin(*HOST_KINDS)), "bad_option")
        .when((k != "MATCH") & (p == ""), "empty_pattern")
        .when(k.isin(*HOST_KINDS) & ~p.rlike(HOST_PATTERN), "bad_pattern")
        .when(k.isin(*CIDR_KINDS) & bad_cidr, "bad_pattern")
        .when(F.col("target") == "", "empty_target")
    )
    return df.select(
        "profile_id",
        "rule_no",
        "raw",
        "kind",
        "pattern",
        "target",
        F.coalesce(opt == NO_RESOLVE, F.lit(False)).alias("no_resolve"),
        error.alias("error"),
    )


def valid_rules(parsed: DataFrame) -> DataFrame:
    """Rules without an error, i.e. those that can match."""
    return parsed.where(F.col("error").isNull())


def default_rules(parsed: DataFrame) -> DataFrame:
    """First valid MATCH rule of each profile and how many rules follow it."""
    first = (
        valid_rules(parsed)
        .where(F.col("kind") == "MATCH")
        .groupBy("profile_id")
        .agg(F.min_by("target", "rule_no").alias("target"), F.min("rule_no").alias("rule_no"))
    )
    after = (
        parsed.select("profile_id", F.col("rule_no").alias("_r"))
        .join(first.select("profile_id", F.col("rule_no").alias("_m")), "profile_id")
        .groupBy("profile_id")
        .agg(F.sum(F.when(F.col("_r") > F.col("_m"), 1).otherwise(0)).cast("int").alias("later_rules"))
    )
    return first.join(after, "profile_id").select("profile_id", "rule_no", "target", "later_rules")


# Reference statement of the catch-all rule of each profile, in DuckDB SQL over
# the raw rule_lines table: fields are split on commas and trimmed of white
# space; a MATCH rule is valid with exactly two fields and a non-empty target.
DEFAULT_RULES_SQL = """
WITH r AS (
  SELECT DISTINCT profile_id, rule_no,
         list_transform(string_split(raw, ','),
                        lambda x: trim(x, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS f
  FROM rule_lines
), m AS (
  SELECT profile_id, rule_no, f[2] AS target FROM r
  WHERE f[1] = 'MATCH' AND len(f) = 2 AND f[2] <> ''
), first AS (
  SELECT profile_id, min(rule_no) AS rule_no FROM m GROUP BY profile_id
)
SELECT fi.profile_id, fi.rule_no, m.target,
       CAST((SELECT count(DISTINCT x.rule_no) FROM rule_lines x
             WHERE x.profile_id = fi.profile_id AND x.rule_no > fi.rule_no) AS INTEGER) AS later_rules
FROM first fi JOIN m ON m.profile_id = fi.profile_id AND m.rule_no = fi.rule_no
"""
