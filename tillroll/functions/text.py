"""Text helpers that Spark has no built-in for.

Unicode normalisation is not a Spark SQL function, so it runs as an
Arrow-batched pandas UDF.  Callers apply it to distinct values only (a few
thousand country spellings), never per order line.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def folded_spelling(values: pd.Series) -> pd.Series:
    """Outer white space removed, Unicode NFC, lower case; NULL stays NULL."""
    return values.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()).lower()
    )
