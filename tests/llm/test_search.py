"""Ranked search against scoring every document."""

import math
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from tests.support import data_dir
from tillroll.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(docs, queries, most):
    terms = {n: Counter(t.translate(LOWER) for t in TERM.findall(text or "")) for n, (_, text) in enumerate(docs)}
    total, words = sum(map(bool, terms.values())), sum(sum(t.values()) for t in terms.values())
    holding = Counter(t for own in terms.values() for t in own)
    out = []
    for item, text in queries:
        scores = []
        asked = Counter(t.translate(LOWER) for t in TERM.findall(text or ""))
        for n, own in terms.items():
            length = 75 + 25 * sum(own.values()) * total // max(words, 1)
            score = sum(times * math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * length))
                        for t, times in asked.items() if t in own)
            if score > 0:
                scores.append((-score, docs[n][0] is None, docs[n][0]))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out, key=str)


def check(spark, docs, queries, most=20):
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int")
    asked = spark.createDataFrame([(*q, "x") for q in queries], "item_id long, text string, rank string")
    got = search.rank_documents(search.index_documents(df), asked, most)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == plain(docs, queries, most)


def read(name):
    return [(r[0], r[1]) for r in duckdb.sql(f"SELECT * FROM '{data_dir('odd')}/{name}.parquet'").fetchall()]


def test_documents_rank_as_if_all_were_scored(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 15)
    check(spark, read("documents")[:400], read("benchmark"))


@pytest.mark.parametrize("leaf,size", [(1, 50), (3, 200), (32, 1000)])
def test_intervals_lose_no_document(monkeypatch, leaf, size):
    monkeypatch.setattr(search, "LEAF_DOCS", leaf)
    draw = np.random.default_rng(leaf)
    held = draw.random((40, size)) < draw.random((40, 1)) ** 3
    terms, docs = np.nonzero(held)
    order = np.lexsort((terms, docs))
    terms, docs, impacts = terms[order], docs[order], draw.integers(1, 50, len(docs))
    segment = search.Segment(list(range(size)), terms, docs, impacts, 40)
    for _ in range(20):
        query = search.Query(np.unique(draw.integers(0, 40, 12)), None)
        query = query._replace(weights=draw.integers(0, 9, len(query.terms)))
        scores = np.zeros(size, np.int64)
        for term, weight in zip(query.terms, query.weights):
            np.add.at(scores, docs[terms == term], weight * impacts[terms == term])
        best = search.Best(7)
        segment.search(query, best)
        assert best.rows == sorted((-s, False, i) for i, s in enumerate(scores.tolist()) if s > 0)[:7]


def test_odd_rows_and_ties(spark):
    docs = [(1, None), (2, ""), (3, "?!"), (4, "Red APPLE"), (5, "red apple"), (5, "red apple"), (None, "red apple"), (6, "É é Ä"), (7, "red " * 3000), (8, "a1_b2-c3")]
    queries = [(1, "red apple"), (1, "red red Apple"), (2, None), (3, " "), (None, "é"), (4, "ä Ä b2"), (5, "unknown")]
    check(spark, docs, queries, most=3)
    check(spark, [], queries)
    check(spark, docs, [])
    check(spark, [(1, None)], queries)
