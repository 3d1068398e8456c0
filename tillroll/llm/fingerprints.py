"""Fingerprint documents by their telling words, in the manner of I-Match.

Words that nearly every document has say nothing, and rare ones are often
typing errors.  The lexicon keeps the words whose share of documents (their
inverse document frequency) lies in a band.  A document's sorted distinct
lexicon words are hashed as a whole and again under many random subsets of
the lexicon, from an eighth of it down to a tiny part.  An edit changes the
hashes of those subsets only that contain a word it touched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import mixed, slices, words
from tillroll.settings import ship_code

#: Share of the lexicon in each subset; every share is drawn SUBSETS times.
SHARES = (1 / 8, 1 / 32, 1 / 128, 1 / 512)
SUBSETS = 24
#: Counted words that a task holds before it passes them on.
HELD_WORDS = 2_000_000
#: Hexadecimal digits for the whole lexicon, and for each subset.
WHOLE_DIGITS, SUBSET_DIGITS = 16, 4
EMPTY = "-" * SUBSET_DIGITS


def _distinct(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct words, sorted, and the text that each belongs to."""
    hashes, borders = words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(borders))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], text[new]


def _summed(terms: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    all_terms, place = np.unique(np.concatenate(terms), return_inverse=True)
    return all_terms, np.bincount(place, np.concatenate(counts), len(all_terms)).astype(np.int64)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = lambda terms, n: pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], ["term", "n"])
    held, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in slices(batches, "text"):
        terms, n = np.unique(_distinct(batch["text"])[0], return_counts=True)
        held, counts = _summed([held, terms], [counts, n])
        if len(held) > HELD_WORDS:
            yield rows(held, counts)
            held, counts = held[:0], counts[:0]
    if len(held):
        yield rows(held, counts)


def learn_lexicon(docs: DataFrame, text_col: str = "text", least: float = 0.001, most: float = 0.1) -> np.ndarray:
    """Sorted hashes of the words that ``least`` to ``most`` of all documents contain.

    Counts cover every document.  However large the corpus, at most a
    document's average number of distinct words divided by ``least`` can
    qualify, and only those reach the driver.
    """
    ship_code(docs.sparkSession)
    texts = docs.select(F.col(text_col).alias("text"))
    total = texts.count()
    frequent = texts.mapInArrow(_document_counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    kept = frequent.where(F.col("n").between(least * total, most * total)).select("term").toPandas()
    return np.sort(kept["term"].to_numpy(np.int64).view(np.uint64))


def fingerprints(texts: pa.Array, lexicon: np.ndarray) -> list[str]:
    """Fingerprint of every text; texts without lexicon words are hashed by all their words."""
    terms, text = _distinct(texts)
    place = np.minimum(np.searchsorted(lexicon, terms), max(len(lexicon) - 1, 0))
    known = lexicon[place] == terms if len(lexicon) else np.zeros(len(terms), dtype=bool)
    count = len(texts)

    def hashed(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each text's chosen terms, and whether it has any."""
        owner, out = text[chosen], np.zeros(count, np.uint64)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        some = np.zeros(count, dtype=bool)
        if len(owner):
            out[owner[starts]] = mixed(np.add.reduceat(mixed(terms[chosen]), starts))
            some[owner[starts]] = True
        return out, some

    whole, some = hashed(known)
    whole = np.where(some, whole, hashed(np.ones(len(terms), dtype=bool))[0])
    parts = [[format(x, f"0{WHOLE_DIGITS}x") for x in whole.tolist()]]
    candidates = np.flatnonzero(known)
    for i, share in enumerate(SHARES):
        for subset in range(SUBSETS):
            drawn = mixed(terms[candidates] + np.uint64(i * SUBSETS + subset + 1)) < np.uint64(share * 2**64)
            values, some = hashed(candidates[drawn])
            short = (values >> np.uint64(64 - 4 * SUBSET_DIGITS)).tolist()
            parts.append([format(x, f"0{SUBSET_DIGITS}x") if y else EMPTY for x, y in zip(short, some.tolist())])
    return ["".join(p) for p in zip(*parts)]


def likeness(a: str, b: str) -> float:
    """Share of equal hashes among the subsets that either document has words of; 1 for equal fingerprints."""
    if a == b:
        return 1.0
    starts = range(WHOLE_DIGITS, len(a), SUBSET_DIGITS)
    pairs = [(a[i : i + SUBSET_DIGITS], b[i : i + SUBSET_DIGITS]) for i in starts]
    pairs = [(x, y) for x, y in pairs if x != EMPTY or y != EMPTY]
    return sum(x == y for x, y in pairs) / len(pairs) if pairs else 0.0


def add_fingerprints(docs: DataFrame, lexicon: np.ndarray, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint of each text column, under the name that ``columns`` gives it.

    The text columns themselves are left out.  NULL and empty texts have the
    fingerprint of no words.
    """
    ship_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)  # bounded as learn_lexicon says
    rest = [f for f in docs.schema if f.name not in columns]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, next(iter(columns))):
            found = [pa.array(fingerprints(batch[c], shared.value), pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in rest), *found], [*(f.name for f in rest), *columns.values()])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest] + [f"`{c}` string" for c in columns.values()]
    return docs.select(*(f"`{f.name}`" for f in rest), *(f"`{c}`" for c in columns)).mapInArrow(add, ", ".join(kinds))


def compare_fingerprints(a: str, b: str):
    """Column with the ``likeness`` of two fingerprint columns, computed by Spark's own functions."""
    size = SUBSET_DIGITS
    steps = F.sequence(F.lit(WHOLE_DIGITS + 1), F.length(a), F.lit(size))
    pairs = F.transform(steps, lambda i: F.struct(
        F.substring(a, i, F.lit(size)).alias("x"), F.substring(b, i, F.lit(size)).alias("y")))
    pairs = F.filter(pairs, lambda p: (p["x"] != EMPTY) | (p["y"] != EMPTY))
    equal = F.size(F.filter(pairs, lambda p: p["x"] == p["y"]))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(F.coalesce(F.try_divide(equal, F.size(pairs)), F.lit(0.0)))
