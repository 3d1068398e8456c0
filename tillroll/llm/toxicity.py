"""Score toxicity without punishing the mere mention of a group.

A word-based logistic model learns from labelled documents.  Training texts
that mention a group are copied with the identity terms swapped for those of
other groups, and the squared difference between the two scores is part of
the loss.  A word that only names a group can then not carry blame.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import slices
from tillroll.settings import ship_code
from tillroll.sources.store import stored_step
from tillroll.sources.tables import read_table

#: Words that name groups; those of one line can stand for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "trans"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "bisexual", "straight", "queer"),
    ("black", "white", "asian", "latino", "african", "european", "american"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "blind", "deaf", "autistic"),
)
#: The model is fitted on at most this many labelled documents, drawn by the hash of their id.
TRAINING_ROWS = 20_000
#: Words of the model: the most telling ones, if MIN_DOCS training documents hold them and
#: their share differs between the labels by MIN_EFFECT standard errors.
VOCABULARY = 20_000
MIN_DOCS = 3
MIN_EFFECT = 3.0
WORD = re.compile(r"[^\W_]+")


def word_set(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


class ToxicityModel:
    """Weights by word, and a bias; the score is the logistic of their sum.

    A word counts once however often it occurs, so long texts are not toxic
    for their length.
    """

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def score(self, text: str | None) -> float:
        get = self.weights.get
        total = self.bias + sum(get(w, 0.0) for w in word_set(text))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_weights(terms: list[str], documents: list[np.ndarray], labels: np.ndarray, balance: float = 1.0,
                decay: float = 1e-4, steps: int = 300) -> ToxicityModel:
    """Fit on documents given as the places of their words in ``terms``.

    ``balance`` weighs the score changes under swapped identity terms, all of
    which must be in ``terms``.
    """
    y = labels.astype(float)
    column = {w: i for i, w in enumerate(terms)}
    following = np.arange(len(terms))
    for group in IDENTITY_TERMS:
        for i, term in enumerate(group):
            following[column[term]] = column[group[(i + 1) % len(group)]]

    def matrix(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Row and column of every word."""
        sizes = [len(d) for d in documents]
        return np.repeat(np.arange(len(sizes)), sizes), np.concatenate([*documents, np.empty(0, np.int64)]).astype(np.int64)

    rows, cols = matrix(documents)
    named = [d for d in documents if (following[d] != d).any()]
    plain, other = matrix(named), matrix([following[d] for d in named])
    share = (y.sum() + 0.5) / (len(y) + 1)
    weights, bias = np.zeros(len(terms)), float(np.log(share / (1 - share)))
    logistic = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    output = lambda where, size: logistic(bias + np.bincount(where[0], weights[where[1]], size))
    back = lambda where, errors: np.bincount(where[1], errors[where[0]], len(terms))
    importance = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())  # both labels weigh the same
    memory, bias_memory = np.full(len(terms), 1e-8), 1e-8
    for _ in range(steps):
        error = (output((rows, cols), len(y)) - y) * importance
        slope, bias_slope = back((rows, cols), error) + decay * weights, error.sum()
        if named:
            a, b = output(plain, len(named)), output(other, len(named))
            change = 2 * balance * (a - b) / len(named)
            slope += back(plain, change * a * (1 - a)) - back(other, change * b * (1 - b))
            bias_slope += (change * (a * (1 - a) - b * (1 - b))).sum()
        memory += slope**2
        bias_memory += bias_slope**2
        weights -= 0.3 * slope / np.sqrt(memory)
        bias -= 0.3 * bias_slope / np.sqrt(bias_memory)
    return ToxicityModel({w: float(x) for w, x in zip(terms, weights) if abs(x) > 1e-6}, float(bias))


def telling_words(rows: DataFrame, clean: int, toxic: int) -> list[str]:
    """At most VOCABULARY words of ``rows`` whose share differs most between its ``clean`` and ``toxic`` documents."""
    p = (F.col("a") + F.col("b")) / (clean + toxic)
    error = F.sqrt(F.greatest(p * (1 - p), F.lit(1e-9)) * (1 / clean + 1 / toxic))
    counts = rows.select("y", F.explode("words").alias("word")).groupBy("word").agg(F.sum(1 - F.col("y")).alias("a"), F.sum("y").alias("b"))
    effect = counts.where(F.col("a") + F.col("b") >= MIN_DOCS).select("word", (F.abs(F.col("a") / clean - F.col("b") / toxic) / error).alias("effect"))
    return [r.word for r in effect.where(F.col("effect") >= MIN_EFFECT).orderBy(F.desc("effect"), "word").limit(VOCABULARY).collect()]


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", balance: float = 1.0) -> ToxicityModel:
    """Model from at most TRAINING_ROWS labelled documents; rows without a label or text are not used.

    Spark counts and picks the words.  The driver gets only the numbers of
    the picked words that each sampled document holds.  Without a text of
    either label, every score is the share of toxic labels.
    """
    ship_code(docs.sparkSession)
    marked = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y"))
    sample = marked.orderBy(F.xxhash64("id"), "id", "y").limit(TRAINING_ROWS)
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    rows = stored_step(texts.join(F.broadcast(sample), "id").select("id", "y", words.alias("words")), "labelled-words")
    sizes = {r.y: r["count"] for r in rows.groupBy("y").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel({}, float(np.log((toxic + 0.5) / (clean + 0.5))))
    terms = telling_words(rows, clean, toxic)
    terms += sorted({t for group in IDENTITY_TERMS for t in group} - set(terms))
    places = rows.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(terms)})

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [sorted(places.value[w] for w in words if w in places.value) for words in batch["words"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["y"], pa.array(known, pa.list_(pa.int32()))], ["id", "y", "known"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(numbered, f"id {kind}, y int, known array<int>").orderBy("id", "y", "known").select("y", "known").toPandas()
    return fit_weights(terms, found["known"].tolist(), found["y"].to_numpy(), balance)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) of every row; NULL and empty texts get the model's bias."""
    ship_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most VOCABULARY words
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = [shared.value.score(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores, pa.float64())], ["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones.

    Documents whose CRC-32 of the id is divisible by 5 are held out of the
    learning and flagged, so that accuracy can be measured on them.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
