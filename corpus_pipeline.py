"""Prepare a document table for training, stage by stage.

Each stage takes the documents that the one before it kept and is stored
before the next begins.  All but the last return the columns of the
documents table; the last returns the training pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import find_items
from tillroll.llm.language_mixture import UNKNOWN, infer_languages, learn_languages
from tillroll.llm.line_runs import delete_repeated_runs
from tillroll.llm.near_duplicates import group_near_duplicates
from tillroll.llm.pieces import decode_pieces, encode_sampled, piece_model
from tillroll.sources.store import stored_step
from tillroll.sources.tables import read_table

#: A document whose main language has a smaller share is a jumble rather than a text.
MIN_LANGUAGE_SHARE = 0.3


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a recognisable language; those without letters go."""
    found = infer_languages(docs, learn_languages(docs))
    return _without(docs, found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < MIN_LANGUAGE_SHARE)))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that stood in an earlier one; those with nothing left go."""
    own = "_own_removed"
    cut = delete_repeated_runs(docs.withColumnRenamed("removed", own))
    emptied = (F.size("removed") > 0) & ~F.col("text").rlike(r"(?U)\S")
    kept = cut.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*(F.col(own).alias(c) if c == "removed" else c for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-identical ones."""
    return _without(docs, group_near_duplicates(docs).where("class_id <> doc_id"))


def without_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark.

    Items of under five words are left out: ordinary prose has them by chance.
    """
    return _without(docs, find_items(docs, read_table(spark, folder, "benchmark"), least_words=5))


def training_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Subword pieces of every document, with the text they decode to."""
    return decode_pieces(encode_sampled(docs, piece_model()), piece_model())


STAGES = [
    ("language identification", known_language),
    ("line deduplication", unrepeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_test_items),
    ("piece encoding", training_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, folder)
        if i < len(STAGES) - 1:
            docs = stored_step(docs, name.replace(" ", "-"))
    return docs
