"""Find test items of a benchmark inside documents of any length.

A short item and the long document around it share few shingles, so plain
MinHash would miss them.  Items are therefore partitioned by size, and for
each size class documents are looked at through overlapping windows only a
little larger than the items.  Documents with a window whose MinHash values
meet those of an item are candidates; the share of the item's shingles that
the whole document holds, counted exactly, decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import mixed, runs, slices, words
from tillroll.settings import ship_code
from tillroll.sources.store import stored_step
from tillroll.sources.tables import read_table

SHINGLE_WORDS = 5
#: Independent MinHash functions; a candidate agrees in at least AGREEING of them.
FUNCTIONS = 48
AGREEING = 2
_FACTORS = np.random.default_rng(4).integers(1, 1 << 62, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Windows are kept only if their values occur in a bit table of all items' values, of this many 64-bit words.
FILTER_WORDS = 1 << 20
_NONE = np.uint64((1 << 64) - 1)


def _keys(minima: np.ndarray, function: int, level: int) -> np.ndarray:
    return mixed(minima + np.uint64(function * 64 + level))


def _blocks(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First entry of every block of ``size`` entries, given the entries of each text, and the blocks of each text."""
    blocks = -(-counts // size)
    firsts = np.cumsum(counts) - counts
    within = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return np.repeat(firsts, blocks) + within * size, blocks


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size class, distinct shingles and MinHash keys of every item.

    Class ``level`` holds items of up to 2 ** ``level`` shingles.  An item of
    n words, too few for a shingle, has class -n and one shingle, all its words.
    """
    for batch in slices(batches, "text"):
        hashes, borders = words(batch["text"])
        sizes = np.diff(borders)
        pieces = {n: runs(hashes, borders, n) for n in {min(n, SHINGLE_WORDS) for n in sizes.tolist()} if n}
        out = []
        for i, n in enumerate(sizes.tolist()):
            if not n:
                out.append((0, [], []))
                continue
            found, cuts = pieces[min(n, SHINGLE_WORDS)]
            own = np.unique(found[cuts[i] : cuts[i + 1]])
            level = max(int(len(own) - 1).bit_length(), 1) if n >= SHINGLE_WORDS else -n
            keys = [_keys((own * f).min(keepdims=True), k, level)[0] for k, f in enumerate(_FACTORS)] if level > 0 else []
            out.append((level, own.view(np.int64), np.array(keys, np.uint64).view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array([o[0] for o in out], pa.int32()), *(pa.array([o[i] for o in out], pa.list_(pa.int64())) for i in (1, 2))],
            ["id", "level", "shingles", "keys"])


def _bit_table(values: DataFrame) -> np.ndarray:
    """Bits that are set for all of the one column's values, in FILTER_WORDS 64-bit words."""
    value = F.col(values.columns[0])
    bits = values.groupBy(F.shiftrightunsigned(value, 6).bitwiseAND(F.lit(FILTER_WORDS - 1)).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(F.lit(63)).cast("int"))).alias("bits")).toPandas()
    table = np.zeros(FILTER_WORDS, np.int64)
    table[bits["word"]] = bits["bits"]
    return table.view(np.uint64)


def _in_table(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Places of the values whose bit is set."""
    bit = values % np.uint64(FILTER_WORDS * 64)
    return np.flatnonzero((table[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1))


def _windows(hashes: np.ndarray, borders: np.ndarray, levels: list[int], table: np.ndarray) -> dict[int, list[np.ndarray]]:
    """For every text with windows that may hold an item, the keys of each of these."""
    steps, counts, least = {}, np.diff(borders), min(levels, default=1)
    for level in range(least, max(levels, default=0) + 1):  # blocks of half a class's largest item, each made of two smaller ones
        firsts, counts = _blocks(counts, 1 << (level - 1) if level == least else 2)
        steps[level] = firsts, counts, np.cumsum(counts)[counts > 0] - 1
    hits: dict[int, list] = {level: [] for level in levels}
    for k, factor in enumerate(_FACTORS if len(hashes) else ()):
        minima = hashes * factor
        for level, (firsts, _, last) in steps.items():
            minima = np.minimum.reduceat(minima, firsts) if level > 1 else minima
            if level not in hits:
                continue
            second = np.append(minima[1:], _NONE)
            second[last] = _NONE
            third = np.append(second[1:], _NONE)
            third[last] = _NONE
            keys = _keys(np.minimum(np.minimum(minima, second), third), k, level)
            found = _in_table(keys, table)
            hits[level].append((found, keys[found]))
    out: dict[int, list[np.ndarray]] = {}
    for level, found in hits.items():
        if not found:
            continue
        window, key = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        order = np.argsort(window, kind="stable")
        window, key = window[order], key[order]
        starts = np.flatnonzero(np.diff(window, prepend=-1))
        row_of = np.repeat(np.arange(len(borders) - 1), steps[level][1])
        for a, b in zip(starts, [*starts[1:], len(window)]):
            if b - a >= AGREEING:
                out.setdefault(int(row_of[window[a]]), []).append(key[a:b].view(np.int64))
    return out


def _suspects(levels: list[int], key_table: np.ndarray, shingle_table: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that may hold an item: their shingles that items have too, short runs among them, and the keys of their windows."""
    for batch in slices(batches, "text"):
        spelled = words(batch["text"])
        hashes, borders = runs(*spelled, SHINGLE_WORDS)
        windows = _windows(hashes, borders, [x for x in levels if x > 0], key_table)
        shared: dict[int, list[np.ndarray]] = {}
        short = {}
        for size in [SHINGLE_WORDS, *(-x for x in levels if x < 0)]:
            values, cuts = (hashes, borders) if size == SHINGLE_WORDS else runs(*spelled, size)
            places = _in_table(values, shingle_table)
            values, cuts = values[places], np.searchsorted(places, cuts)
            target = shared if size == SHINGLE_WORDS else short
            for row in np.flatnonzero(np.diff(cuts)).tolist():
                target.setdefault(row, []).append(values[cuts[row] : cuts[row + 1]])
        rows = sorted(windows.keys() | short.keys())
        distinct = lambda parts: np.unique(np.concatenate(parts)).view(np.int64) if parts else []
        yield pa.RecordBatch.from_arrays(
            [batch["id"].take(pa.array(rows, pa.int64())),
             *(pa.array([distinct(x.get(row)) for row in rows], pa.list_(pa.int64())) for x in (shared, short)),
             pa.array([windows.get(row, []) for row in rows], pa.list_(pa.list_(pa.int64())))],
            ["id", "shingles", "short", "windows"])


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", containment: float = 0.8, least_words: int = 1) -> DataFrame:
    """Pairs of a document and a test item that it contains.

    Returns ``id_col``, ``item_col`` and ``containment``, the share of the
    item's distinct five-word shingles that the document holds anywhere, for
    shares of at least ``containment``.  An item of fewer than five words is
    contained if all its words stand in the document in a row; items of fewer
    than ``least_words`` are not looked for.  Equal items are compared once
    and reported each.  Rows that repeat a document's id count as one.  Texts
    without words, NULL or empty ones among them, neither contain nor are
    anything.
    """
    spark = docs.sparkSession
    ship_code(spark)
    source = items.select(F.col(item_col).alias("id"), F.col(item_text_col).cast("string").alias("text"))
    kinds = source.schema["id"].dataType.simpleString()
    every = stored_step(
        source.mapInArrow(_item_rows, f"id {kinds}, level int, shingles array<long>, keys array<long>")
        .where((F.col("level") > 0) | (F.col("level") <= -least_words)), "test-items")
    tests = stored_step(every.groupBy("level", "shingles", "keys").agg(F.min("id").alias("item")), "distinct-items")
    same = every.join(tests.drop("keys"), ["level", "shingles"]).select("item", F.col("id").alias("member")).distinct()
    levels = [r[0] for r in tests.select("level").distinct().collect()]  # at most one for each power of two, and four
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    tables = [_bit_table(tests.select(F.explode(c))) for c in ("keys", "shingles")]  # of fixed size
    shared = spark.sparkContext.broadcast(tables)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _suspects(levels, *shared.value, batches)

    suspects = stored_step(
        rows.mapInArrow(find, f"id {kind}, shingles array<long>, short array<long>, windows array<array<long>>")
        .withColumn("row", F.monotonically_increasing_id()), "suspects")
    agreeing = (
        suspects.select("row", F.posexplode("windows").alias("window", "keys")).select("row", "window", F.explode("keys").alias("key"))
        .join(tests.select("item", F.explode("keys").alias("key")), "key")
        .groupBy("row", "window", "item").count().where(F.col("count") >= AGREEING).select("row", "item").distinct()
    )
    held = F.size(F.array_intersect("shingles", "item_shingles")) / F.size("item_shingles")
    long_items = (
        agreeing.join(suspects.select("row", "id", "shingles"), "row")
        .join(tests.select("item", F.col("shingles").alias("item_shingles")), "item")
        .select("id", "item", held.alias("containment")).where(F.col("containment") >= containment)
    )
    short_items = suspects.select("id", F.explode("short").alias("run")).join(
        tests.where("level < 0").select("item", F.col("shingles")[0].alias("run")), "run").select("id", "item", F.lit(1.0).alias("containment"))
    return (
        long_items.unionByName(short_items).join(same, "item").groupBy("id", "member").agg(F.max("containment").alias("containment"))
        .select(F.col("id").alias(id_col), F.col("member").alias(item_col), "containment")
    )


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of it that the document holds."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
