"""Find benchmark passages in a document collection and drop the documents they spoil.

Each task builds a suffix array over the words of the documents it holds and
looks up every suffix of the benchmark texts in it by binary search.  A match
counts from `window` words on (or the whole item, when it has fewer).

The benchmark is a query set that goes to all tasks in blocks of bounded size,
one pass over the rows per block; documents are neither shuffled nor collected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import free_name
from .words import split_words

WINDOW = 13
MIN_SHARE = 0.05
BLOCK_WORDS = 2_000_000  # benchmark words that one pass carries to every task, some tens of MB
SHARD_WORDS = 4_000_000  # document words in one suffix array

FOUND = "struct<n_words: bigint, passages: array<struct<start: bigint, end: bigint>>, items: array<string>>"
FOUND_ARROW = pa.struct(
    {"n_words": pa.int64(), "passages": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})), "items": pa.list_(pa.string())}
)


class Passages:
    """One block of benchmark texts: word numbers, and the distinct windows to look up.

    `windows` holds word numbers, padded with -1 behind short items; `lengths`
    the words of each window; `owners` the items in which each window occurs.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, words in items:
            row = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words]
            for i in range(max(1, len(row) - window + 1)):
                owners.setdefault(tuple(row[i : i + window]), set()).add(item)
        keys = sorted(owners)
        self.owners = [sorted(owners[k]) for k in keys]
        self.lengths = np.array([len(k) for k in keys], np.int64)
        self.windows = np.full((len(keys), window), -1, np.int32)
        for i, k in enumerate(keys):
            self.windows[i, : len(k)] = k


def suffix_array(words: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling; a suffix comes before its extensions."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    rank = np.zeros(n, np.int64)
    ordered = words[order]
    rank[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1]))) + 1
    step = 1
    while n and rank.max() < n:
        ahead = np.zeros(n, np.int64)
        ahead[: n - step] = rank[step:]
        key = rank * (n + 1) + ahead
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1]))) + 1
        step *= 2
    return order


def _bound(words: np.ndarray, order: np.ndarray, found: Passages, after: bool) -> np.ndarray:
    """For every window, how many suffixes sort before it (`after`: or begin with it)."""
    low = np.zeros(len(found.lengths), np.int64)
    high = np.full(len(found.lengths), len(order), np.int64)
    span = np.arange(found.windows.shape[1])
    used = span < found.lengths[:, None]
    while True:
        open_ = np.flatnonzero(low < high)
        if not len(open_):
            return low
        middle = (low[open_] + high[open_]) // 2
        here = words[np.minimum(order[middle][:, None] + span, len(words) - 1)]
        unequal = (here != found.windows[open_]) & used[open_]
        first = unequal.argmax(axis=1)
        row = np.arange(len(open_))
        less = np.where(
            unequal[row, first], here[row, first] < found.windows[open_][row, first], after
        )
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]


def search_shard(texts: list[list[bytes]], found: Passages) -> tuple[list[list[tuple[int, int]]], list[list[str]]]:
    """For each text, the word ranges [start, end) that matches cover, and the items they come from.

    A word that no benchmark text has ends every match, so only runs of known
    words that are long enough to hold a window enter the suffix array.
    """
    ranges: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[list[str]] = [[] for _ in texts]
    if not len(found.lengths):
        return ranges, items
    get = found.numbers.get
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    known = np.fromiter((get(w, 0) for t in texts for w in (*t, b"")), np.int32, int(sizes.sum()))
    gaps = np.flatnonzero(known == 0)
    before = np.concatenate(([-1], gaps[:-1]))
    runs = gaps - before - 1
    keep = runs >= found.lengths.min()
    if not keep.any():
        return ranges, items
    lengths = runs[keep] + 1  # each run with the 0 behind it
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1]) + np.repeat(before[keep] + 1 - (ends - lengths), lengths)
    words = known[at]
    order = suffix_array(words)
    low, high = _bound(words, order, found, False), _bound(words, order, found, True)
    hits = np.flatnonzero(high > low)
    if not len(hits):
        return ranges, items
    count = (high - low)[hits]
    which = np.repeat(hits, count)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low[hits], count)
    begin = at[order[place]]
    text = np.searchsorted(starts, begin, side="right") - 1
    begin = begin - starts[text]
    end = begin + found.lengths[which]
    for t, b, e in zip(text.tolist(), begin.tolist(), end.tolist()):
        ranges[t].append((b, e))
    pairs = np.unique(np.stack((text, which)), axis=1)
    for t, w in pairs.T:
        items[t].extend(found.owners[w])
    return [join_ranges(r) for r in ranges], [sorted(set(x)) for x in items]


def join_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges in order, those that overlap or touch as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, window: int, block_words: int) -> Iterator[Passages]:
    """The benchmark texts in blocks of about `block_words` words; items without words or without id are left out."""
    items, n = [], 0
    for item, text in benchmark.select(F.col(item_col).cast("string"), F.col(text_col)).toLocalIterator():
        words = split_words(text)
        if item is None or not words:
            continue
        items.append((item, words))
        n += len(words)
        if n >= block_words:
            yield Passages(items, window)
            items, n = [], 0
    yield Passages(items, window)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    into: str = "found",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Add to every row of `docs` the benchmark passages that its text holds.

    The new column `into` (it replaces one of that name) is a struct of
    `n_words`; `passages`, the longest matched word ranges, end exclusive, where
    ranges that touch are joined; and `items`, the matched item ids as sorted
    strings.  Rows are kept one by one, repeated ones too.  A null or empty text
    has no words and no passages; no text has any when the benchmark is empty.
    """
    rows = docs.withColumn(into, F.lit(None).cast(FOUND))
    for block in _blocks(benchmark, item_col, item_text_col, window, block_words):
        sent = docs.sparkSession.sparkContext.broadcast(block)
        rows = rows.withColumn(into, _searcher(sent)(F.col(text_col), F.col(into)))
    return rows


def _searcher(sent):
    """The search of one benchmark block as a column function of (text, what earlier blocks found)."""

    @F.arrow_udf(FOUND)
    def search(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, earlier in texts:
            out: list[dict] = []
            words: list[list[bytes]] = []
            held = 0
            for i, text in enumerate(batch):
                words.append(split_words(text.as_py()))
                held += len(words[-1])
                if held >= SHARD_WORDS or i == len(batch) - 1:
                    ranges, items = search_shard(words, sent.value)
                    out.extend({"n_words": len(w), "passages": r, "items": x} for w, r, x in zip(words, ranges, items))
                    words, held = [], 0
            if earlier.null_count < len(earlier):
                for row, old in zip(out, earlier.to_pylist()):
                    row["passages"] = join_ranges([*((p["start"], p["end"]) for p in old["passages"]), *row["passages"]])
                    row["items"] = sorted({*old["items"], *row["items"]})
            for row in out:
                row["passages"] = [{"start": s, "end": e} for s, e in row["passages"]]
            yield pa.array(out, FOUND_ARROW)

    return search.asNondeterministic()  # so that a filter on the result does not run it twice


def judge(found: Column, min_share: float = MIN_SHARE) -> tuple[Column, Column]:
    """The words of a document inside passages, and whether they spoil it: at least `min_share` of its words."""
    hit = F.aggregate(found["passages"], F.lit(0).cast("bigint"), lambda n, p: n + p["end"] - p["start"])
    return hit, (hit > 0) & (hit >= F.lit(min_share).cast("decimal(9,8)") * found["n_words"])


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256 (of the comma-joined item ids) and contaminated."""
    found = F.col("found")
    hit, spoiled = judge(found)
    return find_passages(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        hit.alias("n_hit"),
        F.size(found["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        spoiled.alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the documents that benchmark passages spoil, columns unchanged."""
    name = free_name(docs, "found")
    return find_passages(docs, benchmark, into=name).where(~judge(F.col(name))[1]).select(*docs.columns)
