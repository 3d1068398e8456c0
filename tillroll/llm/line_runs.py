"""Delete runs of lines that occurred before, anywhere in the corpus.

Every line is a letter, every document a string.  A suffix array over these
strings is built by prefix doubling: suffixes are ranked by their first line,
then by their first two, four, eight lines, each time by sorting the distinct
pairs of ranks.  Suffixes that agree in their first lines stand together
there, as an interval with that common prefix.  In each interval the earliest
run stays and the lines of all later ones are deleted.

Only runs that occur twice stay in play.  Long ones need not be followed to
their end: each of their lines is also in a shorter repeated run, one that
would lack words without its first or without its last line.  These are all
compared, so whole passages go, and the number of rounds is the logarithm of
``min_words`` at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import slices
from tillroll.settings import ship_code
from tillroll.sources.store import stored_step
from tillroll.sources.tables import read_table


def _line_rows(min_words: int):
    """Function over batches that yields every non-blank line.

    The runs to compare from here on have ``shortest`` to ``longest`` lines:
    the shortest that holds ``min_words`` words (0 if the text ends before),
    and all longer ones that would lack words without this line.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            columns: list[list] = [[], [], [], [], []]
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"].to_pylist()):
                lines = [words for words in map(str.split, (text or "").split("\n")) if words]
                total = np.cumsum([0, *map(len, lines)])
                ends = np.searchsorted(total, total[:-1] + min_words)
                last_ends = np.maximum(ends, np.append(ends[1:], len(lines) + 1) - 1)
                for place, (words, end, last_end) in enumerate(zip(lines, ends, last_ends)):
                    enough = end <= len(lines)
                    hashed = xxhash.xxh3_64_intdigest(" ".join(words)) - (1 << 63)
                    for column, value in zip(columns, (doc, place, hashed, end - place if enough else 0, last_end - place if enough else 0)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc", "place", "rank", "shortest", "longest"])

    return read


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the lines of ``spans``, and the maximal runs that went."""
    for batch in batches:
        texts, removed = [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            runs: list[list[int]] = []
            lines = text.split("\n") if spans else []
            filled = [i for i, line in enumerate(lines) if line.strip()]
            for first, last in sorted((filled[s["place"]], filled[s["place"] + s["length"] - 1]) for s in spans or ()):
                if runs and first <= runs[-1][1] + 1:
                    runs[-1][1] = max(runs[-1][1], last)
                else:
                    runs.append([first, last])
            if runs:
                for first, last in reversed(runs):
                    del lines[first : last + 1]
                text = "\n".join(lines)
            texts.append(text)
            removed.append([{"first": a, "last": b} for a, b in runs])
        kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch["rest"], pa.array(texts, pa.string()), pa.array(removed, kind)], ["rest", "text", "removed"])


def delete_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Every text without the runs of lines that stood in the corpus before.

    Returns one row per input row, with all its columns, a new ``text_col``
    and ``removed``, the runs that were deleted, as first and last line from 0
    (an input column of that name is replaced).  A run counts
    if it has at least ``min_words`` words.  Texts are read in the order of
    their ids, each from its start; the first occurrence stays.  Lines are
    compared without regard to white space, blank ones are passed over.  Rows
    that repeat an id and its text are one document and get the same
    result.  NULL and empty texts stay as they are.
    """
    ship_code(docs.sparkSession)
    doc = F.xxhash64(id_col, text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), doc.alias("doc"))
    lines = stored_step(
        rows.select("doc", "text").mapInArrow(
            _line_rows(min_words), "doc long, place long, rank long, shortest long, longest long"), "lines")
    order = stored_step(rows.select("doc", "id").distinct(), "line-owners")

    repeated = lines.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
    suffixes = stored_step(lines.join(repeated, "rank", "left_semi").dropDuplicates(["doc", "place"]), "suffixes")
    longest = suffixes.agg(F.max("longest")).first()[0] or 0

    later, ranks, size = [], suffixes.select("doc", "place", "rank"), 1
    while size <= longest:
        # Runs of size to 2 * size - 1 lines are named by the ranks of their first and last ``size`` lines.
        ends = ranks.select("doc", (F.col("place")).alias("end"), F.col("rank").alias("end_rank"))
        runs = (
            suffixes.where((F.col("shortest") > 0) & (F.col("shortest") < 2 * size) & (F.col("longest") >= size))
            .select("doc", "place", F.explode(F.sequence(F.greatest("shortest", F.lit(size)), F.least("longest", F.lit(2 * size - 1)))).alias("length"))
            .join(ranks, ["doc", "place"])
            .withColumn("end", F.col("place") + F.col("length") - size).join(ends, ["doc", "end"]).join(order, "doc")
            .withColumn("at", F.struct("id", "doc", "place"))
        )
        interval = ["length", "rank", "end_rank"]
        earliest = runs.groupBy(*interval).agg(F.min("at").alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
        later.append(stored_step(runs.join(earliest, interval).where("at > earliest").select("doc", "place", "length"), "later-runs"))

        if 2 * size <= longest:
            following = ranks.select("doc", (F.col("place") - size).alias("place"), F.col("rank").alias("next"))
            pairs = ranks.join(following, ["doc", "place"])
            sorted_pairs = stored_step(
                pairs.groupBy("rank", "next").agg(F.count("*").alias("n")).where("n > 1").orderBy("rank", "next")
                .select("rank", "next", F.monotonically_increasing_id().alias("new")), "ranks")
            ranks = stored_step(pairs.join(sorted_pairs, ["rank", "next"]).select("doc", "place", F.col("new").alias("rank")), "ranked")
        size *= 2

    spans = None
    for part in later:
        spans = part if spans is None else spans.unionByName(part)
    if spans is None:
        spans = suffixes.select("doc", "place", F.col("longest").alias("length")).where("false")
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("place", "length")).alias("spans"))
    rest = [c for c in docs.columns if c not in (text_col, "removed")]
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in rest)).alias("rest"), F.col(text_col).alias("text"), doc.alias("doc"))
    kind = whole.schema["rest"].dataType.simpleString()
    cut = whole.join(spans, "doc", "left").select("rest", "text", "spans").mapInArrow(
        _cut, f"rest {kind}, text string, removed array<struct<first:long,last:long>>")
    order = [F.col("text").alias(c) if c == text_col else F.col("rest").getField(c).alias(c) for c in docs.columns if c != "removed"]
    return cut.select(*order, "removed")


def run_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without repeated passages of fifty words or more, and the lines deleted."""
    return delete_repeated_runs(read_table(spark, folder, "documents")).select("doc_id", "text", "removed")
