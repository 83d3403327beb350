"""Group documents whose texts are the same apart from white space.

Digests are counted first, so that only texts whose digest occurs again have to move.
Groups of these form in two steps, so that a text with very many copies never meets in
one task: copies are combined inside each task and then per salt, and the winners of
the salts are combined once more.  Both steps group by the whole normalised text; the
digest in front of it only makes comparing cheap.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import free_name, written

SALTS = 32

_LAST = Decimal(2**63 - 1)  # the largest doc_id
_STEP = Decimal(10**20)  # more than the distance between any two doc_ids


def normalised(text: Column) -> Column:
    """The text without blanks, tabs and line ends (code points 9 to 13 and 32); null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _digest(text: Column) -> Column:
    # never null: for a nullable join key Spark would compute it once more in a filter
    return F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b""))


def _preference(text: Column, doc_id: Column) -> Column:
    """One number that is larger for the better copy: more code points, then the smaller id.

    A decimal keeps the aggregates hash-based; a struct would make them sort whole texts.
    """
    rest = F.lit(_LAST) - doc_id.cast("decimal(20,0)")
    chars = F.coalesce(F.char_length(text), F.lit(0)).cast("decimal(11,0)")
    return (chars * F.lit(_STEP) + rest).cast("decimal(38,0)")


def _digests(docs: DataFrame) -> DataFrame:
    """doc_id and digest of every row, stored."""
    return written(docs.select("doc_id", _digest(normalised(F.col("text"))).alias("digest")), "digests")


def copy_groups(docs: DataFrame, digests: DataFrame, salts: int = SALTS) -> DataFrame:
    """The texts of `docs` (doc_id bigint, text) that occur more than once: digest, keep_id, group_size."""
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")
    counts = digests.groupBy("digest", salt).agg(F.count("*").alias("n")).groupBy("digest").agg(F.sum("n").alias("n"))
    repeated = written(counts.where("n > 1").select("digest"), "repeated")
    text = normalised(F.col("text"))
    rows = docs.select(
        _digest(text).alias("digest"),
        salt,
        text.alias("content"),
        _preference(F.col("text"), F.col("doc_id")).alias("best"),
    )
    # both sides grow with the documents, so they are dealt by digest at every size
    rows = rows.join(repeated.hint("merge"), "digest", "left_semi")
    salted = rows.groupBy("digest", "salt", "content").agg(F.count("*").alias("n"), F.max("best").alias("best"))
    whole = salted.groupBy("digest", "content").agg(F.sum("n").alias("group_size"), F.max("best").alias("best"))
    keep = F.lit(_LAST) - F.col("best") % F.lit(_STEP)
    return whole.select("digest", keep.cast("bigint").alias("keep_id"), "group_size")


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per row of `docs`: doc_id, keep_id, group_size, kept, text_sha256 (of the normalised text).

    Of equal texts the one with the most code points before normalising stays,
    then the smallest doc_id.  Null texts equal empty ones.  Rows that repeat a
    doc_id count in group_size and are judged alike; rows without a doc_id are
    counted too and never kept.  Other columns are ignored.
    """
    digests = _digests(docs)
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(copy_groups(docs, digests, salts), "digest", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        F.coalesce(F.col("doc_id") == keep, F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """`docs` with one row of each group of equal texts, columns unchanged.

    Where rows repeat the kept doc_id one of them stays, and so does one row of a group without any doc_id.
    """
    digests = _digests(docs)
    judged = written(digests.join(copy_groups(docs, digests, salts), "digest"), "judged")
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    several = judged.where(stays).groupBy("doc_id", "digest").agg(F.count("*").alias("n")).where("n > 1").select("doc_id", "digest")
    several = written(several, "several")
    digest, id_, text = (free_name(docs, n) for n in ("digest", "id", "same"))
    rows = docs.withColumn(digest, _digest(normalised(F.col("text"))))

    def matching(judgements: DataFrame, how: str) -> DataFrame:
        right = judgements.select(F.col("doc_id").alias(id_), F.col("digest").alias(text))
        return rows.join(right.hint("merge"), (rows[digest] == right[text]) & rows["doc_id"].eqNullSafe(right[id_]), how)

    kept = matching(judged.where(~stays).select("doc_id", "digest").unionByName(several), "left_anti")
    if several.head(1):
        kept = kept.unionByName(matching(several, "left_semi").dropDuplicates([digest]))
    return kept.drop(digest)
