"""Rank documents for many queries at once, best intervals first.

An index keeps every document's terms.  A search reads it in segments of
neighbouring documents.  In a segment each term has a list of the documents
that hold it, with the term's impact on their scores, and a sparse table that
tells the largest impact between any two places of the list.  The sum of these
over a query's terms bounds the score of all documents in an interval.

The interval with the highest bound comes first.  It is split at the document
with the largest impact in it, which is scored, and both sides get bounds of
their own.  Once no bound reaches the lowest score that still counts, the rest
of the segment is done.  That score carries over from segment to segment, so
that most of a table is passed by.
"""

from __future__ import annotations

import math
from bisect import insort
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.words import ascii_words, slices
from tillroll.settings import ship_code
from tillroll.sources.store import stored_step
from tillroll.sources.tables import read_table

#: Queries that one pass over the index answers, on average.
QUERIES_AT_ONCE = 1000
#: Documents of a segment, and postings after which it is closed early.
SEGMENT_DOCS, SEGMENT_POSTINGS = 1 << 13, 1 << 21
#: An interval of so few documents is scored as a whole.
LEAF_DOCS = 64
ROWS_AT_ONCE = 1024


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        hashes, borders = ascii_words(batch["text"])
        sizes = np.diff(borders)
        doc = np.repeat(np.arange(batch.num_rows), sizes)
        order = np.lexsort((hashes, doc))
        hashes, doc = hashes[order], doc[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
        firsts = np.flatnonzero(new)
        cuts = pa.array(np.searchsorted(doc[firsts], np.arange(batch.num_rows + 1)), pa.int32())
        counts = np.diff(firsts, append=len(hashes)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(sizes), pa.ListArray.from_arrays(cuts, pa.array(hashes[firsts].view(np.int64))),
             pa.ListArray.from_arrays(cuts, pa.array(counts))], ["id", "length", "terms", "counts"])


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stored index of all rows: ``id``, ``length`` in terms, and the distinct ``terms`` with their ``counts``.

    A term is a run of ASCII letters, digits and any characters outside
    ASCII; A to Z equal their lower case.  NULL texts have no terms.
    """
    ship_code(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return stored_step(rows.mapInArrow(_index_rows, f"id {kind}, length long, terms array<long>, counts array<int>"), "search-index")


class Query(NamedTuple):
    """Numbers of a query's distinct terms in the vocabulary, and how much each weighs, repeats included."""

    terms: np.ndarray
    weights: np.ndarray


class Best:
    """The ``most`` highest scores offered so far; equal scores by ascending id, NULL last."""

    def __init__(self, most: int):
        self.most, self.rows, self.least = most, [], 1

    def offer(self, ids: list, scores: np.ndarray) -> None:
        for i in np.flatnonzero(scores >= self.least).tolist():
            insort(self.rows, (-int(scores[i]), ids[i] is None, ids[i]))
        del self.rows[self.most :]
        if len(self.rows) == self.most:
            self.least = -self.rows[-1][0]


class Segment:
    """Posting lists of neighbouring documents, one after the other, with range maxima over their impacts."""

    def __init__(self, ids: list, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, vocabulary: int):
        # Documents with the same most frequent term, hence those of a language, stand side by side: that lowers the bounds of intervals.
        by_impact = np.lexsort((impacts, docs))
        last = np.flatnonzero(np.diff(docs[by_impact], append=-1))
        frequent = np.full(len(ids), vocabulary)
        frequent[docs[by_impact[last]]] = terms[by_impact[last]]
        places = np.argsort(frequent, kind="stable")
        docs = np.argsort(places)[docs]
        order = np.argsort(terms * len(ids) + docs)
        self.ids, self.docs, self.impacts = [ids[i] for i in places.tolist()], docs[order], impacts[order]
        self.places = terms[order] * len(ids) + self.docs
        self.starts = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        longest = int(np.diff(self.starts).max(initial=1))
        best = np.arange(len(order), dtype=np.int32)
        table = [best]  # entry i of row j: where the largest impact of the 2 ** j postings from i on stands
        for level in range(longest.bit_length() - 1):
            reach = 1 << level
            best = np.concatenate([self._larger(best[:-reach], best[reach:]), best[-reach:]])
            table.append(best)
        self.table, self.levels = np.stack(table), np.frexp(np.arange(longest + 1))[1] - 1

    def _larger(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(self.impacts[a] >= self.impacts[b], a, b)

    def search(self, query: Query, best: Best) -> None:
        """Offer ``best`` every document that may belong there."""
        heap: list[tuple] = []

        def add(start: np.ndarray, end: np.ndarray, borders: list[tuple[int, int]]) -> None:
            """One interval of documents for each of ``borders``; its postings of each term go from ``start`` up to ``end``."""
            some = end > start
            level = self.levels[np.where(some, end - start, 1)]
            top = self._larger(self.table[level, np.where(some, start, 0)], self.table[level, np.where(some, end - (1 << level), 0)])
            parts = self.impacts[top] * query.weights * some
            for bound, best_term, places, low, high, (first, last) in zip(parts.sum(axis=1).tolist(), parts.argmax(axis=1), top, start, end, borders):
                if bound >= best.least:
                    heappush(heap, (-bound, first, last, int(self.docs[places[best_term]]), low, high))

        if len(query.terms) and len(self.docs):
            add(self.starts[None, query.terms], self.starts[None, query.terms + 1], [(0, len(self.ids))])
        while heap and -heap[0][0] >= best.least:
            _, first, last, middle, start, end = heappop(heap)
            if last - first <= LEAF_DOCS:
                sizes = end - start
                place = np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)
                scores = np.zeros(last - first, np.int64)
                np.add.at(scores, self.docs[place] - first, self.impacts[place] * np.repeat(query.weights, sizes))
                best.offer(self.ids[first:last], scores)
                continue
            key = query.terms * len(self.ids) + middle
            split = np.searchsorted(self.places, key)
            held = self.places[np.minimum(split, len(self.places) - 1)] == key
            best.offer([self.ids[middle]], (self.impacts[split[held]] * query.weights[held]).sum(keepdims=True))
            add(np.stack([start, split + held]), np.stack([split, end]), [(first, middle), (middle + 1, last)])


def _segments(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray, total: int, words: int) -> Iterator[Segment]:
    """Segments over rows of an index; terms outside ``vocabulary`` are left out."""
    parts, ids, postings = [], [], 0
    for rows in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
        terms, counts, lengths = (x.to_numpy(zero_copy_only=False) for x in (rows["terms"].flatten(), rows["counts"].flatten(), rows["length"]))
        place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
        known = np.flatnonzero(vocabulary[place] == terms)
        doc = np.repeat(np.arange(rows.num_rows), rows["terms"].value_lengths().to_numpy(zero_copy_only=False))[known]
        counts, lengths = counts[known].astype(np.int64), 75 + 25 * lengths * total // words
        parts.append((place[known], doc + len(ids), 1_000_000_000 * counts // (1000 * counts + 12 * lengths[doc])))
        ids += rows["id"].to_pylist()
        postings += len(known)
        if len(ids) >= SEGMENT_DOCS or postings >= SEGMENT_POSTINGS:
            yield Segment(ids, *(np.concatenate(x) for x in zip(*parts)), len(vocabulary))
            parts, ids, postings = [], [], 0
    if postings:
        yield Segment(ids, *(np.concatenate(x) for x in zip(*parts)), len(vocabulary))


def _search(index: DataFrame, texts: list[str | None], total: int, words: int, most: int) -> DataFrame:
    """Each task's ``most`` best documents for each of the ``texts``: ``query`` (its place), ``id`` and ``score``."""
    spark = index.sparkSession
    kind = index.schema["id"].dataType.simpleString()
    hashes, borders = ascii_words(pa.array(texts, pa.string()))
    hashes = hashes.view(np.int64)
    vocabulary = np.unique(hashes)
    if not len(vocabulary) or not words:
        return spark.createDataFrame([], f"query long, id {kind}, score long")
    terms = spark.sparkContext.broadcast(vocabulary)  # bounded by the block of queries, like all that is collected here

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms.value), np.int64)
        for batch in batches:
            own = batch["terms"].flatten().to_numpy(zero_copy_only=False)
            place = np.minimum(np.searchsorted(terms.value, own), len(counts) - 1)
            counts += np.bincount(place[terms.value[place] == own], minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["term", "n"])

    holding = dict.fromkeys(range(len(vocabulary)), 0)
    holding |= dict(index.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) for t in range(len(vocabulary))], np.int64)
    queries = []
    for a, b in zip(borders, borders[1:]):
        own, times = np.unique(np.searchsorted(vocabulary, hashes[a:b]), return_counts=True)
        queries.append(Query(own, weights[own] * times))
    plans = spark.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        best = [Best(most) for _ in plans.value]
        for segment in _segments(chain([first], batches), terms.value, total, words):
            for query, own in zip(plans.value, best):
                segment.search(query, own)
        rows = [(i, doc, -score) for i, own in enumerate(best) for score, _, doc in own.rows]
        kinds = {"query": pa.int64(), "id": first["id"].type, "score": pa.int64()}
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], [*kinds])

    return index.mapInArrow(search, f"query long, id {kind}, score long")


def rank_documents(index: DataFrame, queries: DataFrame, most: int = 20, id_col: str = "doc_id", query_col: str = "item_id",
                   query_text_col: str = "text") -> DataFrame:
    """The ``most`` highest-scoring documents of an index for every query.

    ``index`` comes from ``index_documents``.  Returns ``query_col``,
    ``rank`` from 1, ``id_col`` and ``score``, for scores above 0; equal
    scores are ranked by ascending id, NULL last.

    With N documents that have terms and L terms in all, a term that n
    documents hold weighs floor(1000 * ln((2 * N + 2) / (2 * n + 1))).  For
    each occurrence in the query, a term that stands t times in a document of
    l terms adds its weight times 10^9 * t / (1000 * t + 12 * m), rounded
    down, where m is 75 + 25 * l * N / L, rounded down.

    Every row of ``queries`` is a query of its own, also if it repeats
    another's id or text.  Queries without terms, NULL or empty ones among
    them, find nothing.  Queries are answered in blocks, each by one pass
    over the index; a task returns ``most`` documents for each.
    """
    ship_code(index.sparkSession)
    total, words = index.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    asked = stored_step(
        queries.select(F.col(query_col).alias("item"), F.col(query_text_col).alias("text"))
        .withColumn("block", F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(queries.count() // QUERIES_AT_ONCE + 1))), "queries")
    found = None
    for block in range(queries.count() // QUERIES_AT_ONCE + 1):
        rows = asked.where(F.col("block") == block).select("item", "text").collect()
        items = index.sparkSession.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], f"query long, item {asked.schema['item'].dataType.simpleString()}")
        own = stored_step(_search(index, [r[1] for r in rows], total, words, most), "found-documents")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        own = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).join(F.broadcast(items), "query")
        found = own if found is None else found.unionByName(own)
    return found.select(F.col("item").alias(query_col), "rank", F.col("id").alias(id_col), "score")


def run_ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(index_documents(read_table(spark, folder, "documents")), read_table(spark, folder, "benchmark"))
