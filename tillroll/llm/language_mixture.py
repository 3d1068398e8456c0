"""Infer which languages a document mixes, and in what proportions.

Each language is a distribution over hashed character trigrams, counted over
all labelled documents.  A document is a mixture of languages; expectation
maximisation estimates its proportions.  Another language joins the mixture
only if it raises the likelihood by more than its penalty, so that one foreign
name does not make a text bilingual.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import slices
from tillroll.settings import ship_code
from tillroll.sources.tables import read_table

#: Trigrams are hashed into this many buckets, which bounds the model at BUCKETS numbers a language.
BUCKETS = 1 << 15
UNKNOWN = "und"
#: Overlapping trigrams repeat each character this often; their likelihood is scaled down to match.
OVERLAP = 3
#: Characters whose trigrams are counted together; bounds the memory for long texts.
CHARACTERS_AT_ONCE = 1 << 20
NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")


def trigrams(text: str) -> np.ndarray:
    """How often each bucket occurs among the text's trigrams, in lower case with words parted by one space."""
    letters = f" {NOT_LETTERS.sub(' ', text.lower())} "
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(letters) - 2, CHARACTERS_AT_ONCE):
        part = letters[start : start + CHARACTERS_AT_ONCE + 2]
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        mixed = (codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1]) * np.uint64(0x85EBCA77) + codes[2:]
        counts += np.bincount(((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)).astype(np.int64), minlength=BUCKETS)
    return counts


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for batch in slices(batches, "text"):
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            totals[lang] += trigrams(text)
    for lang, total in totals.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()), "bucket": seen, "n": total[seen]})


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """Languages and their log probability of every trigram bucket.

    Uses every row with a language and a text.  At most BUCKETS sums a
    language reach the driver.
    """
    ship_code(docs.sparkSession)
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sums = (labelled.mapInArrow(_counts, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(sums["lang"].unique())
    counts = np.full((len(langs), BUCKETS), 0.1)
    counts[[langs.index(x) for x in sums["lang"]], sums["bucket"]] += sums["n"].astype(float)
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _fit(likelihoods: np.ndarray, counts: np.ndarray, steps: int = 30) -> tuple[np.ndarray, float]:
    """Proportions by expectation maximisation, and the log likelihood there."""
    shares = np.full(len(likelihoods), 1 / len(likelihoods))
    for _ in range(steps):
        new = shares * (likelihoods @ (counts / (shares @ likelihoods)) / counts.sum())
        done = np.abs(new - shares).max() < 1e-3
        shares = new
        if done:
            break
    return shares, float(np.log(shares @ likelihoods) @ counts)


def mixture(grams: np.ndarray, model: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Share of every language in a text whose trigram buckets occur as often as ``grams`` says.

    Languages join in the order of their share in a mixture of all, as long
    as each raises the log likelihood by more than ``penalty`` times the log
    of the text's length.
    """
    seen = np.flatnonzero(grams)
    counts, logs = grams[seen].astype(float), model[:, seen]
    likelihoods = np.exp(logs - logs.max(axis=0)).astype(float)
    best, kept = int((logs @ counts).argmax()), np.zeros(len(model))
    kept[best] = 1
    if len(model) == 1:
        return kept
    reached = float(np.log(np.maximum(likelihoods[best], 1e-30)) @ counts)
    everything, most = _fit(likelihoods, counts)
    enough = penalty * np.log(counts.sum())
    if (most - reached) / OVERLAP <= enough:  # no smaller mixture can be likelier than that of all
        return kept
    chosen = [best]
    for other in np.argsort(-everything):
        if other == best:
            continue
        chosen.append(int(other))
        shares, likelihood = _fit(likelihoods[chosen], counts)
        if (likelihood - reached) / OVERLAP <= enough:
            break
        reached = likelihood
        kept[:] = 0
        kept[chosen] = shares
    return kept


def infer_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Language proportions of every row.

    Returns one row per input row: ``id_col``, ``lang_pred`` (the language
    with the largest share), ``score`` (that share) and ``shares`` by
    language.  Texts that are NULL or have no letter, and all texts if no
    language was learned, get ``und``, 0 and no shares.
    """
    ship_code(docs.sparkSession)
    langs, logs = model
    shared = docs.sparkSession.sparkContext.broadcast(logs)  # BUCKETS numbers a language
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            best, scores, mixtures = [], [], []
            for text in batch["text"].to_pylist():
                known = bool(langs) and text is not None and regex.search(r"\p{L}", text)
                shares = mixture(trigrams(text), shared.value) if known else np.zeros(1)
                best.append(langs[int(shares.argmax())] if known else UNKNOWN)
                scores.append(min(1.0, float(shares.max())))
                mixtures.append([(langs[i], float(shares[i])) for i in np.flatnonzero(shares)])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(best, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(mixtures, pa.map_(pa.string(), pa.float64()))], ["id", "lang_pred", "score", "shares"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(infer, f"id {kind}, lang_pred string, score double, shares map<string,double>").withColumnRenamed("id", id_col)


def run_language_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them.

    Documents whose CRC-32 of the id leaves 1 when divided by 3 are held out
    of the learning and flagged, so that accuracy can be measured on them.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_languages(docs.where(~held_out))
    return infer_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "shares")
