"""Tell the language of a text from averaged embeddings of its hashed subwords.

Character sequences of 2 to 4 characters are hashed to buckets; a text is the
mean of its buckets' embeddings, and a linear softmax on top gives the language.
Embeddings and softmax are trained by stochastic gradient descent in numpy on a
bounded sample.  Part of the sample sets the temperature that turns scores into
probabilities, so texts for which no language is likely can be rejected.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import free_name

BUCKETS = 8192  # a power of two
LENGTHS = (2, 3, 4)
SAMPLE_DOCS = 2000  # labelled documents that a model is trained on, shared evenly by the languages
DIMENSIONS = 16
MIN_SCORE = 0.4
UNKNOWN = "und"
CHUNK_CHARS = 2_000_000  # characters whose subwords are held at once

_MULTIPLIER = np.uint32(2654435761)


@dataclass
class LanguageModel:
    """Languages, and what every bucket adds to each one's score: its embedding times the softmax weights."""

    languages: list[str]
    table: np.ndarray


def _profile(text: str) -> np.ndarray:
    """How large a share of the text's subwords each bucket has.

    Digits, signs and white space count as blanks.  A long text is counted some
    million characters at a time.
    """
    text = f" {text.lower()} "
    counts = np.zeros(BUCKETS)
    for at in range(0, len(text), CHUNK_CHARS):
        part = text[at : at + CHUNK_CHARS + LENGTHS[-1] - 1]
        chars = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        chars = np.where((chars < 97) | (chars > 122) & (chars < 192), np.uint32(32), chars)
        code = np.zeros(len(chars), np.uint32)
        found = []
        for length in range(1, LENGTHS[-1] + 1):
            ahead = chars[length - 1 :]
            code = (code[: len(ahead)] ^ ahead) * _MULTIPLIER
            code ^= code >> np.uint32(15)
            if length in LENGTHS:
                found.append(code[:CHUNK_CHARS] & np.uint32(BUCKETS - 1))
        counts += np.bincount(np.concatenate(found), minlength=BUCKETS)
    return counts / max(1.0, counts.sum())


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def training_sample(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """lang and the bucket profile of labelled documents (doc_id, text, lang), chosen by a hash of doc_id.

    Every language gets an even share of `sample_docs`; one with fewer documents gives all it has.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().toLocalIterator()}
    # one constant per language, as the model has them too; a join would move all texts
    shares = F.from_json(F.lit(json.dumps({lang: sample_docs / len(counts) / n for lang, n in counts.items()})), "map<string, double>")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000

    @F.arrow_udf("binary")
    def profile(texts: pa.Array) -> pa.Array:
        return pa.array([_profile(t.as_py()).astype(np.float16).tobytes() for t in texts], pa.binary())

    return labelled.where(place < F.element_at(shares, F.col("lang"))).select("lang", profile("text").alias("profile"))


def train(sample: list[tuple[str, bytes]], epochs: int = 30, rate: float = 1.0, seed: int = 1) -> LanguageModel:
    """Fit embeddings and softmax to a training sample; without any rows the model knows no language.

    Every fifth row stays out of the fit and sets the temperature of the scores.
    """
    languages = sorted({lang for lang, _ in sample})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    rows = sorted(sample)
    x = np.stack([np.frombuffer(p, np.float16) for _, p in rows]).astype(np.float32)
    # frequent subwords would drown the telling ones
    spread = 1 / np.sqrt(x.mean(axis=0) + 1e-5)
    spread /= np.sqrt(((x * spread) ** 2).sum(axis=1).mean())
    y = np.array([languages.index(lang) for lang, _ in rows])
    aside = np.arange(len(rows)) % 5 == 4
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = np.zeros((DIMENSIONS, len(languages)), np.float32)
    fit = np.flatnonzero(~aside)
    for epoch in range(epochs):
        speed = rate * (1 - epoch / epochs)
        for at in np.array_split(rng.permutation(fit), max(1, len(fit) // 32)):
            scaled = x[at] * spread
            hidden = scaled @ embeddings
            error = _softmax(hidden @ output)
            error[np.arange(len(at)), y[at]] -= 1
            error /= len(at)
            embeddings, output = embeddings - speed * (scaled.T @ (error @ output.T)), output - speed * (hidden.T @ error)
    table = (spread[:, None] * embeddings) @ output
    held = aside if aside.any() else ~aside
    raw = x[held] @ table
    heats = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(raw * h)[np.arange(len(raw)), y[held]] + 1e-12).mean() for h in heats]
    return LanguageModel(languages, table * heats[int(np.argmin(loss))])


def learn_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Train on a bounded sample of `docs` (doc_id, text, lang); rows without text, letters or lang teach nothing."""
    return train([tuple(r) for r in training_sample(docs, sample_docs).toLocalIterator()])


def identify(model: LanguageModel, text: Column, spark: SparkSession) -> Column:
    """A struct of `lang` and `score`, the probability of `lang`, for a text column.

    A text that is null or has no letter gets the language "und" and score 0, as
    does every text when the model knows no language.
    """
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def classify(texts: pa.Array) -> pa.Array:
        known = sent.value
        out = []
        for text in texts:
            text = text.as_py() or ""
            if known.languages and any(map(str.isalpha, text)):
                chances = _softmax(_profile(text)[None] @ known.table)[0]
                best = int(chances.argmax())
                out.append({"lang": known.languages[best], "score": min(1.0, float(chances[best]))})
            else:
                out.append({"lang": UNKNOWN, "score": 0.0})
        return pa.array(out, pa.struct({"lang": pa.string(), "score": pa.float64()}))

    return classify.asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of them, by a checksum of the id; also those without id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def language_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred, score and rejected (score under MIN_SCORE).

    The model learns from text and lang of the documents that are not held out;
    predictions use the text alone.
    """
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = F.col("found")
    return docs.select("doc_id", identify(model, F.col("text"), docs.sparkSession).alias("found")).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        found["lang"].alias("lang_pred"),
        found["score"].alias("score"),
        (found["score"] < MIN_SCORE).alias("rejected"),
    )


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """`docs` without the documents whose language cannot be told, columns unchanged."""
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    name = free_name(docs, "found")
    found = docs.withColumn(name, identify(model, F.col("text"), docs.sparkSession))
    return found.where(F.col(name)["score"] >= MIN_SCORE).select(*docs.columns)
