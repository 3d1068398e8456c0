"""Groupings with nearly as many groups as rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

#: Rows that one task groups, which bounds its table of groups.
ROWS_A_TASK = 250_000


def dealt_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` dealt out by ``keys`` into as many parts as its number of rows asks for.

    A grouping that follows gathers each part as it is.  Otherwise tasks group
    what they read first: if hardly any rows are alike, that saves nothing, and
    their tables of groups grow with the files.
    """
    return df.repartition(df.count() // ROWS_A_TASK + 1, *keys)
