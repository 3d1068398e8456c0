"""Group near-identical documents by ordered MinHash and banded alignment.

A sketch samples a few of a text's five-word runs, each labelled with its
occurrence number, and remembers the order in which they stand.  Texts that
differ by few edits share some of their sketches; texts with the same
passages in another order do not.  Texts that share a sketch are aligned word
by word, and those similar enough are linked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.words import mixed, runs, slices, words
from tillroll.operators.graph import connected_components
from tillroll.settings import ship_code
from tillroll.sources.store import discard_step, stored_step
from tillroll.sources.tables import read_table

RUN_WORDS = 5
#: Sketches of a text, each of two runs in their order.
SKETCHES = 48
_FACTORS = np.random.default_rng(7).integers(1, 1 << 62, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Texts that share a sketch and are all aligned with each other.
SMALL_GROUP = 16
#: Columns of an alignment whose matching words are looked up together; bounds the memory for long texts.
COLUMNS_AT_ONCE = 2048
#: Counters of how frequent neighbouring words are; bounds the memory of a task.
COUNTERS = 1 << 20
#: Low bits of a run's hash value that give way to its position.
_PLACE = np.uint64((1 << 26) - 1)


def occurrences(hashes: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """``hashes`` changed by how often each occurred before in its text."""
    text = np.repeat(np.arange(len(borders) - 1, dtype=np.uint64), np.diff(borders))
    own = mixed(hashes + text * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    new = np.diff(own[order], prepend=own[order[:1]] + np.uint64(1)) != 0
    firsts = np.flatnonzero(new)
    number = np.empty(len(hashes), np.uint64)
    number[order] = np.arange(len(hashes)) - np.repeat(firsts, np.diff([*firsts, len(hashes)]))
    return mixed(hashes + number)


def sketches(hashes: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """SKETCHES values for each text that has two labelled runs or more; a text with one run repeats it."""
    sizes = np.diff(borders)
    starts = borders[:-1][sizes > 0]
    place = (np.arange(len(hashes)) - np.repeat(starts, sizes[sizes > 0])).astype(np.uint64) & _PLACE
    out = np.empty((len(starts), SKETCHES), np.uint64)
    for k, factor in enumerate(_FACTORS if len(starts) else ()):
        values = (hashes * factor) & ~_PLACE | place
        first = np.minimum.reduceat(values, starts)
        one = starts + (first & _PLACE).astype(np.int64)
        values[one] = np.uint64((1 << 64) - 1)
        second = np.minimum.reduceat(values, starts)
        two = np.where(sizes[sizes > 0] > 1, starts + (second & _PLACE).astype(np.int64), one)
        two = np.minimum(two, len(hashes) - 1)
        early, late = hashes[np.minimum(one, two)], hashes[np.maximum(one, two)]
        out[:, k] = mixed(early * np.uint64(3) + mixed(late) + np.uint64(k))
    return out


def edits_within(a: Sequence[int], b: Sequence[int], most: int) -> int | None:
    """Word edits between ``a`` and ``b``, or None if more than ``most``.

    Fills the table of edit distances column by column, but only the band of
    ``most`` rows on either side of the diagonal.  Neighbouring cells differ
    by one at most, so a column is two integers whose bits say where the
    distance rises and where it falls from one row to the next.
    """
    if len(a) < len(b):
        a, b = b, a
    n, m = len(a), len(b)
    if n - m > most or n - sum((Counter(a) & Counter(b)).values()) > most:
        return None
    most = min(most, n)
    band = (1 << (2 * most + 1)) - 1
    rises, falls, edits = band >> most << most, 0, 0
    for start in range(0, m, COLUMNS_AT_ONCE):
        columns = b[start : start + COLUMNS_AT_ONCE]
        places = dict.fromkeys(columns, 0)
        low = max(start - most, 0)
        for row, word in enumerate(a[low : start + len(columns) + most], low - start + most):
            if word in places:
                places[word] |= 1 << row
        for column, word in enumerate(columns):
            same = places[word] >> column & band
            free = ((same & rises) + rises ^ rises | same | falls) & band  # no dearer than the cell before on the diagonal
            right_up, right_down = falls | band ^ (free | rises), free & rises
            edits += not free >> most & 1
            free >>= 1
            rises, falls = right_down | band ^ (free | right_up), free & right_up
    below = (1 << (n - m)) - 1 << most
    edits += (rises & below).bit_count() - (falls & below).bit_count()
    return edits if edits <= most else None


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        hashes, borders = words(batch["text"])
        pieces, cuts = runs(hashes, borders, RUN_WORDS)
        values = iter(sketches(occurrences(pieces, cuts), cuts).view(np.int64))
        sizes = np.diff(borders)
        places = np.arange(len(hashes)) - np.repeat(borders[:-1], sizes)
        sums = np.add.reduceat(mixed(hashes + places.astype(np.uint64)), borders[:-1][sizes > 0]) if len(hashes) else hashes
        wholes = iter(mixed(sums + sizes[sizes > 0].astype(np.uint64)).view(np.int64).tolist())
        contents, codes, keys = [], [], []
        for i in range(batch.num_rows):
            contents.append(next(wholes) if sizes[i] else None)
            codes.append(hashes[borders[i] : borders[i + 1]].astype(np.uint16).tobytes())
            keys.append(next(values) if cuts[i + 1] > cuts[i] else [])
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(contents, pa.int64()), pa.array(codes, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["id", "content", "codes", "keys"])


def _aligned(similarity: float):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["codes_a"].to_pylist(), batch["codes_b"].to_pylist()):
                a, b = (np.frombuffer(x, np.uint16).tolist() for x in (a, b))
                keep.append(edits_within(a, b, most_edits(max(len(a), len(b)), similarity)) is not None)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return align


def _shared_keys(keys: DataFrame, redraw: bool) -> DataFrame:
    """``keys`` that several texts share, with the number of these and two of them, ``low`` and ``high``.

    The two are the same under every key, unless ``redraw`` draws them anew for each.
    """
    mask = F.col("key") if redraw else F.lit(0).cast("long")
    draw, key = F.col("content").bitwiseXOR(mask), Window.partitionBy("key")
    shared = keys.select("key", "content", F.count("*").over(key).alias("n"), F.min(draw).over(key).alias("low"), F.max(draw).over(key).alias("high"))
    return shared.where("low < high").select("key", "content", "n", *(F.col(c).bitwiseXOR(mask).alias(c) for c in ("low", "high")))


def _split_keys(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``members`` of keys that are shared by several ``classes``, with their ``class``."""
    known = classes.select(F.col("node").alias("content"), F.col("component").alias("class"))
    members = members.drop("class").join(known, "content", "left").withColumn("class", F.coalesce("class", "content"))
    key = Window.partitionBy("key")
    members = members.withColumn("first", F.min("class").over(key)).withColumn("last", F.max("class").over(key))
    return members.where("first < last").drop("first", "last")


def _candidates(members: DataFrame, classes: DataFrame | None = None) -> DataFrame:
    """Pairs ``a`` < ``b`` of texts to align, of those that share a key.

    Every text meets two of those that share its key.  Once there are
    ``classes``, all pairs are made as well in groups of up to SMALL_GROUP,
    and texts that ``classes`` has together already are not paired again.
    """
    pairs = members.select(F.col("content").alias("one"), F.explode(F.array("low", "high")).alias("other"))
    if classes is not None:
        small = members.where(F.col("n").between(4, SMALL_GROUP)).select("key", "class", F.col("content").alias("one"))
        others = small.select("key", F.col("one").alias("other"), F.col("class").alias("other_class"))
        pairs = pairs.unionByName(small.join(others, "key").where("one < other and class <> other_class").select("one", "other"))
    pairs = pairs.where("one <> other").select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).distinct()
    if classes is None:
        return pairs
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("node").alias(side), F.col("component").alias(f"class_{side}")), side, "left")
    return pairs.where(F.coalesce("class_a", "a") != F.coalesce("class_b", "b")).select("a", "b")


def words_joined(similarity: float) -> int:
    """Neighbouring words that are looked up as one: two, unless so many edits are allowed that a short text may keep no two together."""
    return 2 if RUN_WORDS - 1 - most_edits(2 * RUN_WORDS, similarity) > 0 else 1


def _joined(codes: np.ndarray, similarity: float) -> np.ndarray:
    codes = codes.astype(np.int64)
    return codes if words_joined(similarity) == 1 else codes[:-1] << 16 | codes[1:]


def _counter(joined: np.ndarray, counters: int) -> np.ndarray:
    return (mixed(joined.astype(np.uint64)) % np.uint64(counters)).astype(np.int64)


def _count_words(similarity: float):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            joined = [_joined(np.frombuffer(x, np.uint16), similarity) for x in batch["codes"].to_pylist()]
            counts += np.bincount(_counter(np.concatenate(joined), COUNTERS), minlength=COUNTERS) if joined else 0
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["counter", "n"])

    return count


def most_edits(words: int, similarity: float) -> int:
    """Edits that a text of so many words may have to a text that is no longer."""
    return int((1 - similarity) * words + 1e-9)


def rare_words(codes: np.ndarray, counts: np.ndarray, similarity: float) -> np.ndarray:
    """The rarest neighbouring words of a text, by which all texts similar to it are found.

    They are as many as edits may change and :func:`common_words` more.  Two
    texts that are similar enough have at least so many of them in common:
    the rarest that both texts hold come after no more than may be changed.
    An edit changes a word's pairs with both of its neighbours.  Each pair is
    labelled with its occurrence number.  ``counts`` says how frequent words
    are; several may share a counter, since any order does if all texts have
    the same.
    """
    joined = _joined(codes, similarity)
    order = np.argsort(joined, kind="stable")
    firsts = np.flatnonzero(np.diff(joined[order], prepend=-1))
    labelled = joined.copy()
    labelled[order] += np.arange(len(joined)) - np.repeat(firsts, np.diff([*firsts, len(joined)])) << 32
    changed = most_edits(words_joined(similarity) * len(codes), similarity)
    return labelled[np.lexsort((labelled, counts[_counter(joined, len(counts))]))[: changed + common_words(similarity)]]


def common_words(similarity: float) -> int:
    """Neighbouring words that similar texts have in common at least; the shortest texts have RUN_WORDS."""
    joined = words_joined(similarity)
    return max(RUN_WORDS - joined + 1 - most_edits(joined * RUN_WORDS, similarity), 1)


def _rare_word_rows(counts: np.ndarray, similarity: float):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.frombuffer(x, np.uint16) for x in batch["codes"].to_pylist()]
            rare = [rare_words(x, counts, similarity) for x in codes]
            yield pa.RecordBatch.from_arrays(
                [batch["content"], batch["class"], pa.array(map(len, codes), pa.int32()), pa.array(rare, pa.list_(pa.int64()))],
                ["content", "class", "size", "words"])

    return read


def _rare_word_pairs(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """All pairs ``a``, ``b`` of ``members`` in different classes that can be similar enough.

    They share enough of their rare words, which leaves out the passage that
    a text has in common with strangers.  Texts of one class never meet.
    """
    needed = stored_step(texts.join(members.select("content", "class").distinct(), "content").select("content", "class", "codes"), "open-texts")
    found = needed.select("codes").mapInArrow(_count_words(similarity), "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    rows = needed.mapInArrow(_rare_word_rows(counts, similarity), "content long, class long, size int, words array<long>")
    rows = rows.select("content", "class", "size", F.explode("words").alias("word"))
    # Nearly all rare words stand in one class only; the others are few enough to move with their texts.
    shared = rows.groupBy("word").agg(F.min("class").alias("first"), F.max("class").alias("last")).where("first < last").select("word")
    rows = stored_step(rows.join(stored_step(shared, "shared-words"), "word"), "rare-words")
    discard_step(needed)
    a, b = (rows.select("word", *(F.col(c).alias(f"{c}_{side}") for c in ("content", "class", "size"))) for side in "ab")
    near = F.abs(F.col("size_a") - F.col("size_b")) <= F.greatest("size_a", "size_b") * (1 - similarity) + 1e-9
    pairs = a.join(b, "word").where(near & (F.col("class_a") < F.col("class_b")))
    pairs = pairs.groupBy(F.col("content_a").alias("a"), F.col("content_b").alias("b")).count()
    return pairs.where(F.col("count") >= common_words(similarity)).select("a", "b")


def _linked(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` whose texts are similar enough."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("content")).distinct()
    codes = stored_step(texts.join(needed, "content", "left_semi").select("content", "codes"), "candidate-texts")
    for side in ("a", "b"):
        pairs = pairs.join(codes.select(F.col("content").alias(side), F.col("codes").alias(f"codes_{side}")), side)
    linked = stored_step(pairs.mapInArrow(_aligned(similarity), "a long, b long"), "linked-pairs")
    discard_step(codes)
    return linked


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """Every row's group of near-identical texts.

    Returns one row per input row: ``id_col`` and ``class_id`` (the smallest
    id of the group).  Texts are linked if they have the same words, or if at
    most 1 - ``similarity`` of the longer one's words must be edited; linked
    texts are in one group.  Texts of fewer than five words are linked only to
    the same words.  Texts without words, NULL among them, stand alone: their
    class is their own id.

    Texts that share two neighbouring sketches are aligned first: they are
    nearly always alike, so large groups of copies come together with few
    alignments.  Then follow texts that share a single sketch, unless they
    are in one group by then.  A sketch that more than SMALL_GROUP texts share
    comes from a large group of copies, which two of its members hold
    together, or from a passage that strangers share.  Texts that are in
    several groups by then are compared by their rare words: all pairs that
    have enough of these in common are aligned, so no link between them is
    missed.
    """
    ship_code(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    sketched = stored_step(rows.mapInArrow(_sketch_rows, f"id {kind}, content long, codes binary, keys array<long>"), "sketches")
    rows = stored_step(sketched.select("id", "content"), "contents")

    # Copies are one text from here on; all of them have the same sketches.
    firsts = rows.where(F.col("content").isNotNull()).groupBy("content").agg(F.min("id").alias("first"))
    texts = stored_step(
        sketched.where(F.size("keys") > 0).join(firsts, "content").where(F.col("id").eqNullSafe(F.col("first")))
        .dropDuplicates(["content"]).select("content", "codes", "keys"), "texts")
    discard_step(sketched)
    following = F.concat(F.slice("keys", 2, SKETCHES), F.slice("keys", 1, 1))
    neighbours = F.zip_with("keys", following, lambda a, b: F.xxhash64(a, b))
    keys_of = lambda keys: texts.select("content", F.explode(F.array_distinct(keys)).alias("key"))
    links = _linked(stored_step(_candidates(_shared_keys(keys_of(neighbours), redraw=False)), "candidate-pairs"), texts, similarity)
    classes = connected_components(links, "a", "b")

    members = stored_step(_split_keys(_shared_keys(keys_of(F.col("keys")), redraw=True), classes), "shared-keys")
    links = links.unionByName(_linked(stored_step(_candidates(members, classes), "candidate-pairs"), texts, similarity))
    classes = connected_components(links, "a", "b")

    large = _split_keys(members.where(F.col("n") > SMALL_GROUP), classes)
    links = links.unionByName(_linked(stored_step(_rare_word_pairs(large, texts, similarity), "candidate-pairs"), texts, similarity))
    classes = connected_components(links, "a", "b")

    grouped = firsts.join(classes.withColumnRenamed("node", "content"), "content", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "content"))
    class_ids = grouped.groupBy("component").agg(F.min("first").alias("class_id"))
    grouped = grouped.join(class_ids, "component").select("content", "class_id")
    return rows.select("id", "content").join(grouped, "content", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-identical documents that each document belongs to."""
    return group_near_duplicates(read_table(spark, folder, "documents"))
