"""Rule-based validation: split rows into valid and rejected, with a reason.

A rule is a name and a boolean column that is true for rows that pass.  A
row is rejected with the name of the first rule it fails; a rule that
evaluates to NULL counts as failed, so valid plus rejected always equals
the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_REASON = "reject_reason"


@dataclass(frozen=True)
class Rule:
    name: str
    passes: Column


def product_rules() -> list[Rule]:
    """Catalog rows need a code that starts with a digit and a description.

    Judged on the raw text: an all-space description passes and a code with
    a leading space or letter fails.
    """
    return [
        Rule("missing_stock_code", F.col("StockCode").isNotNull()),
        Rule("stock_code_not_digit", F.col("StockCode").rlike("^[0-9]")),
        Rule("missing_description", F.col("Description").isNotNull()),
    ]


def customer_rules() -> list[Rule]:
    """Customer rows need both an id and a country."""
    return [
        Rule("missing_customer_id", F.col("CustomerID").isNotNull()),
        Rule("missing_country", F.col("Country").isNotNull()),
    ]


def first_failed_rule(rules: list[Rule]) -> Column:
    """Name of the first rule a row fails, NULL when it passes them all."""
    return F.coalesce(
        *[F.when(~F.coalesce(r.passes, F.lit(False)), F.lit(r.name)) for r in rules],
        F.lit(None).cast("string"),
    )


def passes_all(rules: list[Rule]) -> Column:
    """True when every rule holds; NULL results count as failures."""
    ok = F.lit(True)
    for r in rules:
        ok = ok & F.coalesce(r.passes, F.lit(False))
    return ok


def valid_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows that pass every rule, unchanged."""
    return df.where(passes_all(rules))


def rejected_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows that fail a rule, unchanged, plus ``reject_reason``."""
    return df.withColumn(REJECT_REASON, first_failed_rule(rules)).where(
        F.col(REJECT_REASON).isNotNull()
    )


def split_valid(df: DataFrame, rules: list[Rule]) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)`` over one input; both are lazy."""
    return valid_rows(df, rules), rejected_rows(df, rules)


def reject_counts(rejects: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows per (source, reason) over several reject tables."""
    parts = [
        r.groupBy(REJECT_REASON).count().select(
            F.lit(source).alias("source"),
            F.col(REJECT_REASON),
            F.col("count").alias("rejected_rows"),
        )
        for source, r in rejects.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
