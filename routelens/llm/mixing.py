"""Mix sources to target weights by entropy balancing.

Every document starts at a rate of one copy.  Among all rates whose words add up
to each source's target, entropy balancing takes those nearest to that start in
relative entropy: exp(multiplier of the source * document size), at most
`MOST_COPIES`.  The multipliers solve a convex dual problem by Newton steps.
They run over counts of documents per source and size, which hold all that the
rates depend on.  Rates become whole copies by systematic sampling, so a rerun
takes the same copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import free_name, written

SHARE = 1.5
WEIGHTS = (3, 1, 2)
MOST_COPIES = 2
SLOT_ROWS = 1000  # documents that one window of the rounding orders
UNIT = 1_000_000  # rates are rounded to millionths, so that sums do not depend on their order
TOLERANCE = 1e-6
MAX_STEPS = 60


def document_sizes(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """doc_id, source, size and row of every row; size is the number of words between white space, 0 for a null text.

    `row` tells rows apart; unless it is given, the rows are numbered, which holds once the result is stored.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select("doc_id", "source", words.cast("bigint").alias("size"), (F.monotonically_increasing_id() if row is None else row).alias("row"))


def source_targets(
    cells: DataFrame, share: float = SHARE, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES
) -> DataFrame:
    """Per source: source_size and target, its words in the mix.

    Sources in code-point order, null last, take `weights` in turn and share
    `share` times all words.  No source gets more than `most` times its words;
    what is left over goes to the others by weight.  So a source gets its weight
    times one common level, or its limit where that is lower.  With the sources in
    the order in which they reach their limits, the level is the highest that any
    number of full sources leaves to the rest.
    """
    everything = Window.partitionBy()
    sizes = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filled.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("pot") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / (
        F.col("all_weights") - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    )
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("pot", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("all_weights", F.sum("weight").over(everything))
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))).alias("target"))
    )


def _rate(multiplier: Column, size: Column, scale: Column, most: int) -> Column:
    # sizes beyond e**50 copies are at the limit anyway
    return F.least(F.lit(float(most)), F.exp(F.least(F.lit(50.0), multiplier * size / scale)))


def solve_multipliers(cells: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Per source: source_size, target, scale and the multiplier whose rates meet the target.

    Newton steps on the dual, one distributed pass over the counts per step.  A
    step that leaves the interval known to hold the root is replaced by its middle.
    """
    shape = cells.where("size > 0").groupBy("source").agg(
        (F.sum(F.col("size") * F.col("size") * F.col("n")) / F.sum(F.col("size") * F.col("n"))).alias("scale"),
        F.min("size").alias("least"),
    )
    log_ratio = F.log(F.greatest(F.col("target"), F.lit(1e-9)) / F.col("source_size"))
    state = written(
        _by_source(targets, shape)
        .withColumn("low", F.least(F.lit(0.0), log_ratio) * F.col("scale") / F.col("least"))
        .withColumn("high", F.lit(1.0001) * F.log(F.lit(float(most))) * F.col("scale") / F.col("least"))
        .withColumn("multiplier", log_ratio)
        .withColumn("missing", F.lit(float("inf")))
        .drop("least"),
        "multipliers",
    )
    words = F.col("size") * F.col("n")
    for _ in range(MAX_STEPS):
        rate = _rate(F.col("multiplier"), F.col("size"), F.col("scale"), most)
        sums = (
            _by_source(cells, state.select("source", "multiplier", "scale"))
            .groupBy("source")
            .agg(
                F.sum(words * rate).alias("got"),
                F.sum(F.when(rate < most, words * rate * F.col("size") / F.col("scale")).otherwise(0.0)).alias("slope"),
            )
        )
        off = F.col("got") - F.col("target")
        step = F.col("multiplier") - off / F.col("slope")
        state = written(
            _by_source(state, sums)
            .withColumn("low", F.when(off < 0, F.col("multiplier")).otherwise(F.col("low")))
            .withColumn("high", F.when(off > 0, F.col("multiplier")).otherwise(F.col("high")))
            .withColumn("missing", F.abs(off) / F.greatest(F.col("target"), F.lit(1.0)))
            .withColumn(
                "multiplier",
                F.when(F.col("missing") <= TOLERANCE, F.col("multiplier"))
                .when((step > F.col("low")) & (step < F.col("high")), step)
                .otherwise((F.col("low") + F.col("high")) / 2),
            )
            .drop("got", "slope"),
            "multipliers",
        )
        if not state.where(F.col("missing") > TOLERANCE).head(1):
            break
    # rounded, since float sums differ in their last digits from run to run
    return state.select("source", "source_size", "target", "scale", F.round("multiplier", 9).alias("multiplier"))


def _by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on source, where null equals null."""
    right = right.withColumnRenamed("source", "source_")
    return left.join(right, F.col("source").eqNullSafe(F.col("source_")), how).drop("source_")


def _rounded(rated: DataFrame) -> DataFrame:
    """Add `copies`: each rate rounded down or up, so that running sums of copies follow those of the rates.

    Documents of a source run from long to short in slots of about SLOT_ROWS,
    so neighbours are of nearly equal size and a source's words stay near the sum of its rates.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.ceil(F.col("source_docs") / SLOT_ROWS)))
    order = Window.partitionBy("source", "slot").orderBy(F.desc("size"), "doc_id", "row")
    upto = F.sum("units").over(order.rowsBetween(Window.unboundedPreceding, 0)) + UNIT // 2
    return (
        rated.withColumn("slot", slot)
        .withColumn("upto", upto)
        .withColumn("copies", (F.floor(F.col("upto") / UNIT) - F.floor((F.col("upto") - F.col("units")) / UNIT)).cast("bigint"))
        .drop("slot", "upto")
    )


def _corrections(rounded: DataFrame, most: int) -> DataFrame:
    """row and change (1 or -1) for a few documents per source, which bring its words close to the target.

    Long documents leave a small source off by up to half a document.  Each source
    offers a few documents of every size class; from long to short, one is taken
    when it fits into what is still missing or too much.
    """
    gap = rounded.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    open_ = F.when(F.col("gap") > 0, F.col("copies") < most).otherwise(F.col("copies") > 0)
    offered = (
        _by_source(rounded.select("source", "doc_id", "row", "size", "copies"), gap)
        .where((F.col("size") > 0) & (F.col("size") <= F.abs("gap")) & open_)
        .groupBy("source", "gap", F.floor(2 * F.log2("size")).alias("class"), F.pmod(F.xxhash64("doc_id"), F.lit(4)).alias("part"))
        .agg(F.max(F.struct("size", "doc_id", "row")).alias("doc"))
        .groupBy("source", "gap")
        .agg(F.sort_array(F.collect_list("doc"), asc=False).alias("offered"))
    )
    start = F.struct(F.abs("gap").alias("rest"), F.array().cast("array<bigint>").alias("taken"))
    chosen = F.aggregate(
        "offered",
        start,
        lambda s, d: F.when(
            d["size"] <= s["rest"],
            F.struct((s["rest"] - d["size"]).alias("rest"), F.concat(s["taken"], F.array(d["row"])).alias("taken")),
        ).otherwise(s),
    )["taken"]
    return offered.select(F.explode(chosen).alias("row"), F.signum("gap").cast("bigint").alias("change"))


def _mixed(sizes: DataFrame, share: float, weights: Sequence[int], most: int) -> DataFrame:
    """`sizes` with size, source_size, target, copies and rate."""
    cells = written(sizes.groupBy("source", "size").agg(F.count("*").alias("n")), "size-counts")
    targets = source_targets(cells, share, weights, most)
    solved = solve_multipliers(cells, targets, most)
    count = cells.groupBy("source").agg(F.sum("n").alias("source_docs"))
    found = _by_source(_by_source(targets, count), solved.select("source", "scale", "multiplier"), "left")
    rate = F.coalesce(_rate(F.col("multiplier"), F.col("size"), F.col("scale"), most), F.lit(1.0))
    rated = _by_source(sizes, found).withColumn("rate", rate).withColumn("units", F.round(F.col("rate") * UNIT).cast("bigint"))
    rounded = written(_rounded(rated), "copies")
    fixed = rounded.join(_corrections(rounded, most), "row", "left")
    copies = F.col("copies") + F.coalesce("change", F.lit(0))
    return fixed.select("row", "doc_id", "size", "source_size", "target", copies.alias("copies"), "rate")


def mix_sources(
    docs: DataFrame, share: float = SHARE, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES
) -> DataFrame:
    """One row per row of `docs` (doc_id, text, source): doc_id, size, source_size, target, taken, copies, rate.

    `copies` (0 to `most`) is how often the mix takes the document and `taken`
    the words that makes.  Null is a source of its own.  Texts that are null or
    empty have size 0 and change nothing.  Rows that repeat a doc_id count each.
    An empty table gives an empty result.
    """
    mixed = _mixed(written(document_sizes(docs), "sizes"), share, weights, most)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "rate")


def take_mix(docs: DataFrame, share: float = SHARE, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Each row of `docs` as often as the mix takes it, with one more column that numbers its copies from 1.

    That column is called copy, or copy_ where `docs` has a column of that name.
    """
    row, number, copies = (free_name(docs, n) for n in ("row", "copy", "copies"))
    numbered = written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    sizes = written(document_sizes(numbered, F.col(row)), "sizes")
    taken = _mixed(sizes, share, weights, most).where("copies > 0").select(F.col("row").alias(row), F.col("copies").alias(copies))
    each = F.explode(F.sequence(F.lit(1).cast("bigint"), copies)).alias(number)
    return numbered.join(taken, row).select(*docs.columns, each)
