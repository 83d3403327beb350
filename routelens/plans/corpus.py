"""Profile-corpus jobs: loading, split-out tables, group graphs and audits.

Each public function takes a SparkSession and the folder holding the input
tables (``profile_docs``, ``rule_lines``, ``selector_log``) and returns a
DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routelens.common import job_dir, read_table, stage
from routelens.functions.endpoints import parse_endpoint
from routelens.functions.labels import parse_node_label
from routelens.operators.rules import parse_rules
from routelens.sources import profiles as P

SELECT, URL_TEST, FALLBACK = "select", "url-test", "fallback"


def loaded_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed profiles (status plus typed document), parsed once and staged."""
    docs = read_table(spark, base_dir, "profile_docs")
    return stage(P.load_profiles(docs), "profiles")


def load_profile_corpus(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status row per profile file; writes the split-out tables keyed by profile_id.

    Tables written under `out_dir`: settings, resolvers, nodes, groups,
    members and rules.  They are overwritten as a whole, so a rerun replaces
    each profile's rows.  No password reaches any column.
    """
    return _store_corpus(loaded_profiles(spark, base_dir), out_dir or job_dir(spark, "profile_corpus", base_dir))


def load_profile_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The same for a folder tree of YAML files; profile_id is a file's path below the folder.

    Files and folders whose names start with a dot or an underscore are not read.
    """
    prof = stage(P.load_profiles(P.read_profile_docs(spark, folder)), "profiles")
    return _store_corpus(prof, out_dir or job_dir(spark, "profile_folder", folder))


def _store_corpus(prof: DataFrame, out_dir: str) -> DataFrame:
    """Write the tables split out of parsed profiles and return the status rows."""
    tables = {
        "settings": P.settings(prof),
        "resolvers": P.resolvers(prof),
        "nodes": P.nodes(prof),
        "groups": P.groups(prof),
        "members": P.members(prof),
        "rules": P.profile_rules(prof),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    return P.status(prof)


def profile_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    """General and DNS settings of every loadable profile."""
    return P.settings(loaded_profiles(spark, base_dir))


def profile_resolvers(spark: SparkSession, base_dir: str) -> DataFrame:
    """DNS resolvers per profile by role and position, split into parts."""
    return P.resolvers(loaded_profiles(spark, base_dir))


def profile_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nodes of every loadable profile, without secrets."""
    return P.nodes(loaded_profiles(spark, base_dir))


def profile_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of every loadable profile with policy, URL, interval and member count."""
    return P.groups(loaded_profiles(spark, base_dir))


def group_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered membership edges with the kind of each member."""
    return P.members(loaded_profiles(spark, base_dir))


def node_labels(nodes: DataFrame) -> DataFrame:
    lab = parse_node_label(F.col("name"))
    return nodes.select(
        "profile_id",
        "node_no",
        "name",
        lab.flag.alias("flag"),
        lab.region.alias("region"),
        lab.tier.alias("tier"),
        lab.ordinal.alias("ordinal"),
        lab.multiplier.alias("multiplier"),
    )


def parse_node_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag, region, tier, ordinal and traffic multiplier read from node names."""
    return node_labels(P.nodes(loaded_profiles(spark, base_dir)))


def parse_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolver entries, group URLs and controller addresses split into parts."""
    prof = loaded_profiles(spark, base_dir)
    texts = (
        P.resolvers(prof).select(F.col("raw").alias("text"))
        .unionByName(P.groups(prof).select(F.col("url").alias("text")))
        .unionByName(prof.where("ok").select(F.col("doc.external_controller").alias("text")))
        .where(F.col("text").isNotNull())
        .distinct()
    )
    ep = parse_endpoint(F.col("text"))
    return texts.select("text", ep.scheme.alias("scheme"), ep.host.alias("host"), ep.port.alias("port"), ep.path.alias("path"))


def resolver_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolver hosts by role and scheme, with the number of profiles and entries."""
    return (
        P.resolvers(loaded_profiles(spark, base_dir))
        .groupBy("role", "scheme", "host")
        .agg(F.count_distinct("profile_id").alias("profiles"), F.count("*").alias("entries"))
    )


def duplicate_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles whose text equals another's after dropping a BOM and CRLF line ends."""
    docs = read_table(spark, base_dir, "profile_docs")
    body = F.regexp_replace(F.regexp_replace(F.col("body"), "^\ufeff", ""), "\r\n", "\n")
    keyed = docs.select("profile_id", F.sha2(body, 256).alias("digest"), F.length(body).alias("n"))
    w = Window.partitionBy("digest", "n")
    return (
        keyed.select(
            "profile_id",
            F.min("profile_id").over(w).alias("canonical_id"),
            F.count("*").over(w).cast("int").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )


def _follow(walks: DataFrame, edges: DataFrame) -> DataFrame:
    """Walks (profile_id, start_group, member_nos, path, group_name) one member edge further."""
    back = (F.col("member_kind") == "group") & F.array_contains("path", F.col("member"))
    return walks.join(edges, ["profile_id", "group_name"]).select(
        "profile_id",
        "start_group",
        F.concat("member_nos", F.array("member_no")).alias("member_nos"),
        F.when(back, F.col("path")).otherwise(F.concat("path", F.array("member"))).alias("path"),
        F.when(F.col("member_kind") != "group", F.col("member_kind")).when(back, "cycle").alias("end_kind"),
        F.col("member").alias("group_name"),
    )


def group_walks(members: DataFrame) -> DataFrame:
    """Every walk from a group along member edges, stopping at a non-group or before a repeat.

    Columns: profile_id, start_group, member_nos, path, end_name, end_kind, depth.
    Each pass follows all unfinished walks by one edge, so there are as many
    passes as the deepest nesting has levels.
    """
    edges = stage(members, "edges")
    walks = edges.select(
        "profile_id",
        F.col("group_name").alias("start_group"),
        F.array().cast("array<int>").alias("member_nos"),
        F.array("group_name").alias("path"),
        "group_name",
    ).distinct()
    done = None
    while True:
        walks = stage(_follow(walks, edges), "walks")
        ended = walks.where("end_kind is not null")
        done = ended if done is None else done.unionByName(ended)
        walks = walks.where("end_kind is null").drop("end_kind")
        if not walks.head(1):
            break
    return done.select(
        "profile_id", "start_group", "member_nos", "path",
        F.element_at("path", -1).alias("end_name"), "end_kind", (F.size("path") - 1).alias("depth"),
    )


def cyclic_groups(members: DataFrame) -> DataFrame:
    """Groups (profile_id, start_group) that reach themselves along member edges.

    Tracks which groups a group reaches, not by which paths, so deep nesting stays cheap.
    """
    steps = stage(
        members.where("member_kind = 'group'").select("profile_id", "group_name", F.col("member").alias("reached")).distinct(),
        "group_edges",
    )
    ahead = steps.select("profile_id", F.col("group_name").alias("reached"), F.col("reached").alias("next"))
    known = new = steps.withColumnRenamed("group_name", "start_group")
    while new.head(1):
        further = new.join(ahead, ["profile_id", "reached"]).select("profile_id", "start_group", F.col("next").alias("reached"))
        new = stage(further.distinct().join(known, ["profile_id", "start_group", "reached"], "left_anti"), "reached")
        known = known.unionByName(new)
    return known.where("start_group = reached").select("profile_id", "start_group")


def expand_group_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every path from a group through nested groups to a node, stopping at cycles."""
    return group_walks(P.members(loaded_profiles(spark, base_dir)))


def validate_profiles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every defect of every profile, one row per finding (profile_id, check, item).

    The findings are written as a table to `out_dir`, in place of earlier ones.
    """
    prof = loaded_profiles(spark, base_dir)
    rules = parse_rules(read_table(spark, base_dir, "rule_lines"))
    members = P.members(prof)
    grp = P.groups(prof)
    nulls = F.lit(None).cast("string")

    load_error = prof.where(~F.col("ok")).select("profile_id", F.lit("load_error").alias("check"), nulls.alias("item"))
    mode = prof.where(F.col("ok") & ~F.coalesce(F.col("mode") == "rule", F.lit(False))).select(
        "profile_id", F.lit("mode").alias("check"), nulls.alias("item")
    )
    bad_rule = rules.where(F.col("error").isNotNull()).select(
        "profile_id", F.lit("bad_rule").alias("check"), F.col("rule_no").cast("string").alias("item")
    )
    names = grp.select("profile_id", F.col("group_name").alias("target")).distinct().withColumn("_known", F.lit(True))
    valid = rules.where(F.col("error").isNull())
    unknown_target = (
        valid.where(~F.col("target").isin("DIRECT", "REJECT"))
        .join(names, ["profile_id", "target"], "left")
        .where(F.col("_known").isNull())
        .select("profile_id", F.lit("unknown_target").alias("check"), F.col("rule_no").cast("string").alias("item"))
    )
    unknown_member = members.where(F.col("member_kind") == "unknown").select(
        "profile_id",
        F.lit("unknown_member").alias("check"),
        F.concat_ws("/", F.col("group_name"), F.col("member_no").cast("string")).alias("item"),
    )
    dup_node = (
        P.nodes(prof).groupBy("profile_id", "name").count().where("count > 1")
        .select("profile_id", F.lit("duplicate_node").alias("check"), F.col("name").alias("item"))
    )
    dup_group = (
        grp.groupBy("profile_id", "group_name").count().where("count > 1")
        .select("profile_id", F.lit("duplicate_group").alias("check"), F.col("group_name").alias("item"))
    )
    cycle = cyclic_groups(members).select("profile_id", F.lit("cycle").alias("check"), F.col("start_group").alias("item"))
    matches = valid.where(F.col("kind") == "MATCH")
    last = rules.groupBy("profile_id").agg(F.max("rule_no").alias("_last"))
    no_match = (
        last.join(matches.select("profile_id").distinct().withColumn("_m", F.lit(True)), "profile_id", "left")
        .where(F.col("_m").isNull())
        .select("profile_id", F.lit("no_match").alias("check"), nulls.alias("item"))
    )
    early = (
        matches.join(last, "profile_id")
        .where(F.col("rule_no") < F.col("_last"))
        .select("profile_id", F.lit("early_match").alias("check"), F.col("rule_no").cast("string").alias("item"))
    )
    out = load_error
    for part in (mode, bad_rule, unknown_target, unknown_member, dup_node, dup_group, cycle, no_match, early):
        out = out.unionByName(part)
    path = os.path.join(out_dir or job_dir(spark, "profile_findings", base_dir), "table")
    out.write.mode("overwrite").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def _select_members(prof: DataFrame) -> DataFrame:
    """(profile_id, group_name, member, member_no) of select groups, lowest position per name."""
    grp = P.groups(prof).where(F.col("type") == SELECT).select("profile_id", "group_name").distinct()
    return (
        P.members(prof)
        .join(grp, ["profile_id", "group_name"])
        .groupBy("profile_id", "group_name", "member")
        .agg(F.min("member_no").alias("member_no"))
    )


def stale_selector_choices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recorded manual choices naming a group or member the profile no longer has."""
    prof = loaded_profiles(spark, base_dir)
    choices = read_table(spark, base_dir, "selector_log").distinct()
    ok = prof.where("ok").select("profile_id")
    sel_groups = (
        P.groups(prof).where(F.col("type") == SELECT).select("profile_id", "group_name").distinct()
        .withColumn("_g", F.lit(True))
    )
    mem = _select_members(prof).select("profile_id", "group_name", "member").withColumn("_m", F.lit(True))
    problem = F.when(F.col("_g").isNull(), "unknown_group").when(F.col("_m").isNull(), "unknown_member")
    return (
        choices.join(ok, "profile_id")
        .join(sel_groups, ["profile_id", "group_name"], "left")
        .join(mem, ["profile_id", "group_name", "member"], "left")
        .select("profile_id", "group_name", "member", "ts", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def selected_members(prof: DataFrame, choices: DataFrame, as_of=None) -> DataFrame:
    """The member each select group uses: latest valid choice at or before `as_of`, else member 1."""
    mem = _select_members(prof)
    if as_of is not None:
        choices = choices.where(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    valid = choices.join(mem.select("profile_id", "group_name", "member"), ["profile_id", "group_name", "member"])
    latest = valid.groupBy("profile_id", "group_name").agg(
        F.max_by("member", F.struct("ts", "member")).alias("chosen_member")
    )
    first = (
        P.members(prof)
        .join(P.groups(prof).where(F.col("type") == SELECT).select("profile_id", "group_name").distinct(), ["profile_id", "group_name"])
        .where(F.col("member_no") == 1)
        .select("profile_id", "group_name", F.col("member").alias("first_member"))
    )
    groups = P.groups(prof).where(F.col("type") == SELECT).select("profile_id", "group_name").distinct()
    picked = (
        groups.join(latest, ["profile_id", "group_name"], "left")
        .join(first, ["profile_id", "group_name"], "left")
        .select(
            "profile_id",
            "group_name",
            F.coalesce("chosen_member", "first_member").alias("member"),
            F.col("chosen_member").isNotNull().alias("chosen"),
        )
    )
    return picked.join(mem, ["profile_id", "group_name", "member"], "left").select(
        "profile_id", "group_name", "member", "member_no", "chosen"
    )


def pick_selected_members(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Member used by each manual-select group: latest valid choice, else its first member."""
    prof = loaded_profiles(spark, base_dir)
    return selected_members(prof, read_table(spark, base_dir, "selector_log"), as_of)


def choice_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intervals during which each recorded choice of a manual-select group was in force.

    Choices of unknown groups or members end nothing; of several at one instant
    the greatest member counts; repeating the member in force starts no interval.
    """
    members = _select_members(loaded_profiles(spark, base_dir)).select("profile_id", "group_name", "member")
    choices = (
        read_table(spark, base_dir, "selector_log")
        .join(members, ["profile_id", "group_name", "member"])
        .groupBy("profile_id", "group_name", "ts")
        .agg(F.max("member").alias("member"))
    )
    in_order = Window.partitionBy("profile_id", "group_name").orderBy("ts")
    changes = choices.withColumn("before", F.lag("member").over(in_order)).where("before is null or before != member")
    return changes.select(
        "profile_id", "group_name", F.col("ts").alias("valid_from"), F.lead("ts").over(in_order).alias("valid_to"), "member"
    )
