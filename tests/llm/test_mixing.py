"""Mixes of sources against their targets and a plain resharing of the budget."""

import random
import re
from collections import defaultdict

from tillroll.llm import mixing


def plain_targets(sizes, weights, budget, most):
    """Share the budget by weight; what is above ``most`` times a source goes to the others."""
    targets, full = {}, set()
    while True:
        left = budget - sum(most * sizes[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        targets = {s: most * sizes[s] if s in full else left * weights[s] / weight for s in sizes}
        above = {s for s in sizes if s not in full and targets[s] > most * sizes[s]}
        if not above:
            return targets
        full |= above


def rows_of(seed):
    r = random.Random(seed)
    names = ["b", "a", "Z", "é", "", None, "tiny", "none"]
    rows = [(i, " ".join(["w"] * r.choice([0, 1, 5, 40, 300])), names[min(r.randrange(12), 5)]) for i in range(600)]
    return rows + [(700, "one two", "tiny"), (701, None, "none"), (702, " \t\n", "none"), (703, "a b\x0bc", None), (None, "x y", "a"), (5, "x y", "a")]


def test_every_source_comes_near_its_target(spark):
    rows = rows_of(2)
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, size int, hash string")
    weights = mixing.rotating_weights(df, (1, 2, 3))
    order = sorted({r[2] for r in rows if r[2] is not None}) + [None]
    expected = {s: i % 3 + 1 for i, s in enumerate(order)}
    assert {r.source: r.weight for r in weights.collect()} == expected

    got = mixing.mix_sources(df, weights).collect()
    assert len(got) == len(rows)
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        assert 0 <= r.copies <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        longest[r.source] = max(longest[r.source], r.size)
    assert sum(sizes.values()) == sum(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t, _ in rows)
    targets = plain_targets(sizes, expected, sum(sizes.values()), 3)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6
    assert all(abs(taken[s] - targets[s]) <= longest[s] / 2 + 1e-6 for s in sizes)
    assert targets["tiny"] == 6 and taken["tiny"] == 6
    key = lambda r: (str(r.doc_id), r.size, r.copies)
    assert sorted(map(key, mixing.mix_sources(df.repartition(7), weights).collect())) == sorted(map(key, got))


def test_a_smaller_budget_takes_a_part_of_a_larger_one(spark):
    df = spark.createDataFrame(rows_of(3)[:600], "doc_id long, text string, source string")
    weights = mixing.rotating_weights(df, (1,))
    few, many = ({r.doc_id: r.copies for r in mixing.mix_sources(df, weights, budget=b).collect()} for b in (4000, 9000))
    assert all(few[i] <= many[i] for i in few) and sum(few.values()) < sum(many.values())
    assert all(r.copies == 3 for r in mixing.mix_sources(df, weights, budget=10**9).collect() if r.size)


def test_nothing_to_mix(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(df, mixing.rotating_weights(df, (1, 2))).count() == 0
    blank = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert [(r.size, r.target) for r in mixing.mix_sources(blank, mixing.rotating_weights(blank, (1, 2))).collect()] == [(0, 0.0)] * 2
