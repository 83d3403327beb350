"""A Merkle manifest of a document table, and checks of single documents against it.

Every document is a leaf.  The leaves of a source, in order of doc_id, are hashed in
runs of ARITY, level by level, to the source's root, and the sources' roots in the
same way to the root of the whole table.  Trees are cut into aligned blocks of LEVELS
levels, which tasks hash on their own; the roots of the blocks are the leaves of the
next, much smaller table.

The tree is persistent: a document that was changed makes a new version of it, which
copies only the ancestors of its leaf and shares all other nodes.  A version starts
in the leaf's block and goes on through the blocks above.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import written

ARITY = 3
LEVELS = 7  # a block has up to ARITY**LEVELS = 2,187 leaves
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODES = "array<struct<place: bigint, doc_id: bigint, digest: string, changed: string>>"
_PATHS = "tree string, place bigint, doc_id bigint, digest string, siblings array<string>, version array<string>, subroot string, root string"
_PATHS_ARROW = pa.schema([
    ("tree", pa.string()), ("place", pa.int64()), ("doc_id", pa.int64()), ("digest", pa.string()),
    ("siblings", pa.list_(pa.string())), ("version", pa.list_(pa.string())), ("subroot", pa.string()), ("root", pa.string()),
])


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row's fields, each as its UTF-8 length, a colon and the value, or `-` if null."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def digest(parts: Sequence[str]) -> str:
    """The digest of a node, from those of its children in order."""
    return sha256("".join(parts).encode()).hexdigest()


def block_levels(leaves: list[str], total: int, height: int = LEVELS) -> list[list[str]]:
    """The nodes of a block, level by level up to its root, when the level of its leaves has `total` nodes in all.

    A block that is alone ends as soon as one node remains.  Beside other blocks it
    always has all `height` levels, even if single nodes are hashed on the way.
    """
    levels = [leaves]
    while len(levels[-1]) > 1 or total > ARITY**height and len(levels) <= height:
        below = levels[-1]
        levels.append([digest(below[i : i + ARITY]) for i in range(0, len(below), ARITY)])
    return levels


def siblings_of(levels: list[list[str]], place: int) -> list[str]:
    """What stands left and right of a leaf and of its ancestors: two joined texts of digests per level."""
    out = []
    for level in levels[:-1]:
        first = place - place % ARITY
        out += ["".join(level[first:place]), "".join(level[place + 1 : first + ARITY])]
        place //= ARITY
    return out


def new_version(leaf: str, siblings: list[str]) -> list[str]:
    """The nodes that a version with this leaf does not share with others: the leaf and its ancestors up to the root."""
    nodes = [leaf]
    for left, right in zip(siblings[::2], siblings[1::2]):
        nodes.append(digest((left, nodes[-1], right)))
    return nodes


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Add `place`, the position in the row's tree from 0, and `total`, the tree's number of rows.

    Rows are sorted over the whole cluster; only the counts per tree and partition
    are summed up, so one large tree is spread like many small ones.
    """
    order = ("tree", *order)
    sorted_ = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_ = written(sorted_.withColumn("row", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("row", 33)  # the upper bits of the generated numbers are the partition's
    parts = sorted_.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total")
    )
    return sorted_.withColumn("part", part).join(parts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift"))


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    """One row per block of nodes (tree, place, total, doc_id, digest, changed)."""
    node = F.struct("place", "doc_id", "digest", "changed")
    grouped = nodes.groupBy("tree", F.expr(f"place div {ARITY**height}").alias("block"))
    return written(grouped.agg(F.first("total").alias("total"), F.sort_array(F.collect_list(node)).alias("nodes")), "blocks")


def _grow(nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every level, lowest first, and the root of each tree (tree, digest)."""

    @F.arrow_udf("string")
    def block_root(leaves: pa.Array, totals: pa.Array) -> pa.Array:
        return pa.array([block_levels(l.as_py(), t.as_py(), height)[-1][0] for l, t in zip(leaves, totals)], pa.string())

    most = nodes.agg(F.max("total")).first()[0] or 0
    levels = []
    while True:
        levels.append(_blocks(nodes, height))
        none = F.lit(None)
        nodes = levels[-1].select(
            "tree",
            F.col("block").alias("place"),
            F.ceil(F.col("total") / ARITY**height).alias("total"),
            none.cast("bigint").alias("doc_id"),
            block_root("nodes.digest", "total").alias("digest"),
            none.cast("string").alias("changed"),
        )
        most = -(-most // ARITY**height)
        if most <= 1:
            return levels, nodes.select("tree", "digest")


def _follow(batches: Iterator[pa.RecordBatch], height: int) -> Iterator[pa.RecordBatch]:
    """For every node of the given blocks its siblings up to the root, and the nodes of its version."""
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1).to_pylist()[0]
            levels = block_levels([n["digest"] for n in block["nodes"]], block["total"], height)
            rows = []
            for at, node in enumerate(block["nodes"]):
                siblings = siblings_of(levels, at) + block["above"]
                version = new_version(node["changed"] or node["digest"], siblings)
                shared = {k: block[k] for k in ("tree", "subroot", "root")}
                rows.append({**shared, "place": node["place"], "doc_id": node["doc_id"], "digest": node["digest"], "siblings": siblings, "version": version})
            yield pa.RecordBatch.from_pylist(rows, _PATHS_ARROW)


def _descend(levels: list[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """The nodes of the lowest level with their paths, given those of the trees' roots (tree, above, subroot, root)."""
    above = tops.withColumn("block", F.lit(0).cast("bigint"))
    for blocks in reversed(levels):
        paths = blocks.join(above, ["tree", "block"]).mapInArrow(partial(_follow, height=height), _PATHS)
        above = paths.select("tree", F.col("place").alias("block"), F.col("siblings").alias("above"), "subroot", "root")
    return paths


def document_proofs(docs: DataFrame, delivered: Column, fields: Sequence[str] = FIELDS, height: int = LEVELS) -> DataFrame:
    """Build the manifest of `docs` and follow each document, as `delivered`, to the root.

    `delivered` is the text that a document has now; all else is taken from `docs`.
    Blocks have `height` levels.
    Returns one row per row of `docs`: doc_id, leaf, subroot (of its source), root,
    siblings (digests beside its path, two joined texts per level) and version
    (the nodes that the delivered document makes, its own root last).

    Null is a source of its own and comes first, like a null doc_id within a source.
    Rows that repeat a doc_id are leaves of their own, in order of their digests.
    Columns other than `fields` do not count; an empty table gives no rows.
    """
    original = row_digest([F.col(f) for f in fields])
    changed = row_digest([delivered if f == "text" else F.col(f) for f in fields])
    # null sorts before every source, and so does the empty name
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").cast("bigint").alias("doc_id"), original.alias("digest"), changed.alias("changed"))
    leaves = written(leaves.withColumn("changed", F.nullif("changed", "digest")), "leaves")
    sources, subroots = _grow(_placed(leaves, "doc_id", "digest"), height)
    subroots = written(subroots, "subroots")
    tops = subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", F.lit(None).cast("bigint").alias("doc_id"), F.lit(None).cast("string").alias("changed")
    )
    tops = written(_placed(tops, "name"), "tops")
    table, root = _grow(tops, height)
    start = root.select("tree", F.array().cast("array<string>").alias("above"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    paths = _descend(table, start, height).select("place", "siblings", F.col("digest").alias("subroot"), "root")
    paths = paths.join(tops.select("place", "name"), "place").select(F.col("name").alias("tree"), F.col("siblings").alias("above"), "subroot", "root")
    return _descend(sources, written(paths, "paths"), height).select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "siblings", "version")


def verification_report(docs: DataFrame, delivered: Column, height: int = LEVELS) -> DataFrame:
    """Per document: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified and new_nodes.

    `proof_sha256` is the digest of all siblings from leaf to root, `folded_root` the
    root that the delivered document leads to, and `verified` whether that is the
    manifest's root.  `new_nodes` counts the nodes that its version does not share.
    """
    folded = F.element_at("version", -1)
    return document_proofs(docs, delivered, height=height).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"),
        folded.alias("folded_root"),
        (folded == F.col("root")).alias("verified"),
        F.when(folded == F.col("root"), 0).otherwise(F.size("version")).cast("bigint").alias("new_nodes"),
    )
