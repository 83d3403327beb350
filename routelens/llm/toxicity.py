"""Score how toxic a text is, by abusive terms, misspelled ones too, and the words around them.

The lexicon is learned: words that labelled toxic documents hold far more often than
clean ones.  It forms a trie, and all Levenshtein automata of its terms, run over that
trie at once, become one table of states, through which every word of a text passes
character by character.  Of each match, a window of the surrounding text tells whether
it stands in quotation marks or beside other matches.  A logistic regression weighs
these counts, so that texts which only quote abuse can be told from abusive ones.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import written
from .language import held_out

SAMPLE_DOCS = 4000  # labelled documents of each kind that a model is trained on
MAX_TERMS = 1000
MIN_EVIDENCE = 15.0  # log-likelihood ratio; chance alone exceeds it for one word in 10,000
MIN_ODDS = 4.0  # how many times more frequent a term is in toxic texts
MIN_CHARS = 3
EDIT_CHARS = 5  # terms of this many characters and more may hold one error
WINDOW = 100  # characters looked at on either side of a match
CHUNK_CHARS = 4_000_000

_WORD = re.compile(r"[^\W_]+")
_QUOTED = re.compile(r"""["“„«][^"“”„«»]{0,300}["”“»]""")
_OPENED = re.compile(r"""(?:^|[\s(\[])["'“„«‘‚‹](?:\s?\w[^"”»]*)?$""")
_CLOSED = re.compile(r"""^(?:[^"“„«]*[\w.,!?]\s?)?["'”“»’‘›](?:\W|$)""")
_JUDGED = "struct<score: double, found: array<struct<start: int, end: int, term: string, quoted: boolean>>>"
_FOUND = pa.struct({"start": pa.int32(), "end": pa.int32(), "term": pa.string(), "quoted": pa.bool_()})
_JUDGED_ARROW = pa.struct({"score": pa.float64(), "found": pa.list_(_FOUND)})
_SEPARATOR, _OTHER = 0, 1  # character classes; those of the lexicon follow


@dataclass
class Lexicon:
    """Terms and their automaton: the next state by state and character class, and what each state accepts."""

    terms: list[str]
    harmless: set[str] = field(default_factory=set)  # words near a term that clean documents use

    def __post_init__(self) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        for number, term in enumerate(self.terms):
            node = 0
            for char in term:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                node = self.children[node][char]
            self.ends[node] = number
        chars = sorted({c for term in self.terms for c in term})
        self.classes = np.array([_OTHER if chr(c).isalnum() else _SEPARATOR for c in range(0x10000)], np.int16)
        for i, char in enumerate(chars):
            if ord(char) < 0x10000:
                self.classes[ord(char)] = _OTHER + 1 + i
        self._determinise(chars)

    def _skipping(self, places: dict[int, int]) -> dict[int, int]:
        """Also the places reached when the word lacks the next character of a term."""
        out = dict(places)
        for node, errors in places.items():
            if errors == 0:
                for child in self.children[node].values():
                    out.setdefault(child, 1)
        return out

    def _next(self, places: dict[int, int], char: str | None) -> dict[int, int]:
        """Nodes of the trie and the fewest errors with which the word read so far leads there."""
        out: dict[int, int] = {}
        for node, errors in places.items():
            children = self.children[node]
            if char in children:
                out[children[char]] = min(errors, out.get(children[char], 1))
            if errors == 0:  # a wrong character, or one too many
                for reached in (*children.values(), node):
                    out.setdefault(reached, 1)
        return self._skipping(out)

    def _determinise(self, chars: list[str]) -> None:
        """Number the sets of places that words can lead to; state 0 is the dead end."""
        first = self._skipping({0: 0})
        states, numbers, rows = [{}, first], {frozenset(): 0, frozenset(first.items()): 1}, [np.zeros(len(chars) + 2, np.int32)]
        columns = {char: i + 2 for i, char in enumerate(chars)}
        while len(rows) < len(states):
            places = states[len(rows)]
            row = np.zeros(len(chars) + 2, np.int32)
            for char in (None, *{c for node in places for c in self.children[node]}):
                reached = self._next(places, char)
                key = frozenset(reached.items())
                if key not in numbers:
                    numbers[key] = len(states)
                    states.append(reached)
                if char is None:
                    row[1:] = numbers[key]
                else:
                    row[columns[char]] = numbers[key]
            rows.append(row)
        self.table = np.stack(rows)
        best = [min(((e, self.ends[n]) for n, e in s.items() if n in self.ends and e <= self._allowed(n)), default=(9, -1)) for s in states]
        self.errors, self.accepted = (np.array(x, np.int32) for x in zip(*best))

    def _allowed(self, node: int) -> int:
        return int(len(self.terms[self.ends[node]]) >= EDIT_CHARS)

    def matches(self, text: str) -> list[tuple[int, int, int, int]]:
        """(start, end, number of the term, errors) of each word of `text` that is a term or one error away from it."""
        lower = text.lower()
        if len(lower) != len(text):  # some capitals have small forms of two characters
            lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        codes = np.frombuffer((lower + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
        classes = np.where(codes < 0x10000, self.classes[codes & np.uint32(0xFFFF)], np.int16(_SEPARATOR))
        inside = classes != _SEPARATOR
        at = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        start, state, out = at, np.ones(len(at), np.int32), []
        while len(at):
            char = classes[at]
            ended = np.flatnonzero((char == _SEPARATOR) & (self.accepted[state] >= 0))
            out += zip(start[ended].tolist(), at[ended].tolist(), self.accepted[state[ended]].tolist(), self.errors[state[ended]].tolist())
            state = np.where(char == _SEPARATOR, 0, self.table[state, char])
            alive = np.flatnonzero(state)
            at, start, state = at[alive] + 1, start[alive], state[alive]
        return sorted(m for m in out if m[3] == 0 or lower[m[0] : m[1]] not in self.harmless)


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether quotation marks open before and close behind a match, inside the window."""
    return bool(_OPENED.search(text[max(0, start - WINDOW) : start]) and _CLOSED.search(text[end : end + WINDOW]))


def context_counts(text: str, matches: list[tuple[int, int, int, int]]) -> list[int]:
    """How many matches are not quoted, misspelled among these, with another one in their window, and how many are quoted."""
    plain = misspelled = beside = quoted = 0
    for i, (start, end, _, errors) in enumerate(matches):
        if is_quoted(text, start, end):
            quoted += 1
            continue
        plain += 1
        misspelled += errors > 0
        beside += i > 0 and start - matches[i - 1][1] <= WINDOW or i + 1 < len(matches) and matches[i + 1][0] - end <= WINDOW
    return [plain, misspelled, beside, quoted]


def find_matches(lexicon: Lexicon, text: str | None) -> list[tuple[int, int, int, int]]:
    """The matches of a whole text, which is cut between words into pieces of about CHUNK_CHARS characters."""
    out: list[tuple[int, int, int, int]] = []
    text, at = text or "", 0
    while at < len(text):
        end = at + CHUNK_CHARS
        while end < len(text) and text[end].isalnum():
            end += 1
        out += [(s + at, e + at, t, errors) for s, e, t, errors in lexicon.matches(text[at:end])]
        at = end
    return out


@dataclass
class ToxicityModel:
    """A lexicon and the weights of the counts found by it, a constant first."""

    lexicon: Lexicon
    weights: np.ndarray

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """The probability of being toxic for rows of context counts."""
        return 1 / (1 + np.exp(-np.clip(_design(counts) @ self.weights, -30, 30)))


def _design(counts: np.ndarray) -> np.ndarray:
    counts = np.reshape(counts, (-1, 4)).astype(float)
    return np.hstack((np.ones((len(counts), 1)), np.log1p(counts)))


def fit(counts: np.ndarray, toxic: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression by Newton steps; `shares` tells how many documents each row stands for."""
    x, weights = _design(counts), np.zeros(5)
    penalty = np.diag([1e-3, 0.1, 0.1, 0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (shares * (toxic - p)) - penalty @ weights
        step = np.linalg.solve(x.T @ (x * (shares * p * (1 - p))[:, None]) + penalty, slope)
        weights = weights + step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _contexts(text: str) -> list[tuple[str, int]]:
    """Each word of a text with a checksum of the words beside it."""
    words = ["", *_WORD.findall(text.lower()), ""]
    return [(words[i], zlib.crc32(f"{words[i - 1]} {words[i + 1]}".encode("utf-8", "surrogatepass"))) for i in range(1, len(words) - 1)]


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """text, toxic (0 or 1) and share (documents that the row stands for) of at most about `sample_docs` per label.

    `docs` are those that may be learned from.  Documents are chosen by a hash of
    doc_id; one with several labels counts as toxic if any says so.  Of texts whose
    smallest checksum of a word and its neighbours agrees, mostly copies, one stays.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}  # two rows
    share = F.greatest(F.lit(1.0), F.when(F.col("toxic") == 1, sizes.get(1, 0) / sample_docs).otherwise(sizes.get(0, 0) / sample_docs))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = known.withColumn("share", share).where(place * F.col("share") < 1).withColumnRenamed("doc_id", "labelled_id")

    @F.arrow_udf("bigint")
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.array([min((c ^ zlib.crc32(w.encode("utf-8", "surrogatepass")) for w, c in _contexts(t)), default=-1) for t in texts.to_pylist()], pa.int64())

    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    rows = written(rows.select("doc_id", "text", "toxic", "share", sketch.asNondeterministic()("text").alias("sketch")), "labelled")
    first = rows.groupBy("sketch", "toxic").agg(F.min("doc_id").alias("doc_id"))
    return rows.join(F.broadcast(first.select("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])


def learn_terms(sample: DataFrame, max_terms: int = MAX_TERMS) -> list[str]:
    """The words that tell toxic texts from clean ones, those with most evidence first.

    A word counts once per pair of neighbours, so that copied passages prove little,
    and not inside quotation marks, where clean texts may use any word.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(*(c.to_pylist() for c in batch.columns)):
                words, contexts = zip(*(set(_contexts(_QUOTED.sub(" ", text))) or [("", 0)]))
                yield pa.RecordBatch.from_arrays([pa.array([toxic] * len(words), pa.int64()), pa.array(words), pa.array(contexts, pa.int64())], ["toxic", "word", "context"])

    places = sample.select("toxic", "text").mapInArrow(split, "toxic bigint, word string, context bigint")
    places = places.groupBy("word", "context").agg(F.max("toxic").alias("toxic"))
    counts = written(places.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")), "words")
    n_toxic, n_clean = counts.agg(F.sum("t"), F.sum("c")).first()
    if not n_toxic or not n_clean:
        return []
    share = n_toxic / (n_toxic + n_clean)
    both = F.col("t") + F.col("c")
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    evidence = 2 * (part(F.col("t"), both * share) + part(F.col("c"), both * (1 - share)))
    odds = F.col("t") * n_clean / ((F.col("c") + 0.5) * n_toxic)
    telling = counts.where((F.length("word") >= MIN_CHARS) & (odds >= MIN_ODDS) & (evidence >= MIN_EVIDENCE))
    return [r["word"] for r in telling.orderBy(evidence.desc(), "word").limit(max_terms).collect()]


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Learn lexicon and weights from documents (doc_id, text) and labels (doc_id, toxic).

    If all labels agree, so do all scores; without labels nothing is toxic.
    """
    sample = labelled_sample(docs, labels, sample_docs)
    lexicon = Lexicon(learn_terms(sample))

    @F.arrow_udf("array<string>")
    def misspelled(texts: pa.Array) -> pa.Array:
        found = ({t[m[0] : m[1]].lower() for m in find_matches(lexicon, t) if m[3]} for t in texts.to_pylist())
        return pa.array([sorted(words) for words in found], pa.list_(pa.string()))

    # the weights are fitted to clean texts that did not name harmless words, as new texts do not either
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))
    clean = sample.where("toxic = 0").select(half.alias("half"), F.explode(misspelled("text")).alias("word")).distinct().collect()
    lexicon.harmless = {r["word"] for r in clean if r["half"] == 0}

    @F.arrow_udf("array<int>")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([context_counts(t, find_matches(lexicon, t)) for t in texts.to_pylist()], pa.list_(pa.int32()))

    used = sample.where((F.col("toxic") == 1) | (half == 1))
    learned = used.select("toxic", "share", count.asNondeterministic()("text").alias("counts")).collect()
    toxic = np.array([r["toxic"] for r in learned], float)
    if 0 < toxic.sum() < len(toxic):
        shares = np.array([r["share"] for r in learned]) * np.where(toxic == 1, 1, 2)
        weights = fit(np.array([r["counts"] for r in learned]), toxic, shares)
    else:
        weights = np.array([30.0 if toxic.any() else -30.0, 0, 0, 0, 0])
    lexicon.harmless = {r["word"] for r in clean}
    return ToxicityModel(lexicon, weights)


def judge_texts(docs: DataFrame, model: ToxicityModel, into: str = "judged") -> DataFrame:
    """Add to `docs` (text) the struct `into` of `score` and `found`, the matches with place, term and whether quoted."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(_JUDGED)
    def judge(texts: pa.Array) -> pa.Array:
        known, found, counts = sent.value, [], []
        for text in texts:
            text = text.as_py() or ""
            matches = find_matches(known.lexicon, text)
            counts.append(context_counts(text, matches))
            found.append([{"start": s, "end": e, "term": known.lexicon.terms[t], "quoted": is_quoted(text, s, e)} for s, e, t, _ in matches])
        return pa.array([{"score": p, "found": f} for p, f in zip(known.scores(np.array(counts)).tolist(), found)], _JUDGED_ARROW)

    return docs.withColumn(into, judge.asNondeterministic()("text"))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, held_out, score, predicted (1 from 0.5 on), n_terms and n_quoted.

    The model learns from the labels of documents that are not held out; scores use
    the text alone.  A text that is null, empty or without any match gets the score of such texts.
    """
    model = learn_toxicity(docs.where(~held_out(F.col("doc_id"))), labels)
    judged = F.col("judged")
    return judge_texts(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        judged["score"].alias("score"),
        (judged["score"] >= 0.5).cast("int").alias("predicted"),
        F.size(judged["found"]).cast("bigint").alias("n_terms"),
        F.size(F.filter(judged["found"], lambda m: m["quoted"])).cast("bigint").alias("n_quoted"),
    )
