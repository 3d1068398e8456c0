"""Find credentials in documents and tell shared examples from live ones.

Known forms (assignments, access keys, hex keys) are always reported.  Other
long random-looking tokens are only worth reporting when they belong to one
owner: a token that many owners carry is an example copied from a manual.
So every candidate's hash is counted over the whole corpus, by distinct
repository and owner, before the unknown tokens are judged.  Owners alone
decide: one owner's credential often stands in many of their repositories,
and is no less live for it.  The number of repositories tells how far it
has spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.store import stored_step
from tillroll.sources.tables import read_table

#: Kind of secret and its pattern, in reporting order.
PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"(?<![0-9a-f])([0-9a-f]{24,})",
    "random": r"(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_=-]{20,}+)",
}
KINDS = list(PATTERNS)
BASE_KINDS = KINDS[:3]
MIN_ASSIGNED = 6
#: Words that mark a value as an example, in lower case.
PLACEHOLDERS = "example|sample|dummy|changeme|placeholder|your|xxxx|1234567890"


def _matches(text: Column, kind: str) -> Column:
    """Array of (kind, number, gap before it in characters, matched text)."""
    pattern = F.lit(PATTERNS[kind])
    gaps = F.transform(F.split(text, PATTERNS[kind], -1), F.length)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    return F.transform(found, lambda m, i: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), i.alias("number"), F.get(gaps, i).alias("gap"), m.alias("match")))


def _looks_random(value: Column) -> Column:
    """Letters of both cases, digits and at least ten different characters."""
    return (
        value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")
        & (F.size(F.array_distinct(F.split(value, ""))) >= 10)
    )


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repository_col: str = "doc_id", max_owners: int = 1) -> DataFrame:
    """Every row's secrets, with how widely each value is spread.

    Returns one row per input row: ``id_col`` and ``secrets``, an array of
    (start, kind, end, value_sha256, owners, repositories, live) in text
    order; positions count code points and ``end`` is exclusive.  ``live``
    marks values that at most ``max_owners`` owners carry and that don't
    read like a placeholder.  Random-looking tokens outside the known forms
    are included only when live.  Rows without text have an empty array, a
    NULL owner or repository counts as one of its own, and repeated rows
    each get their own result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored_step(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
        F.concat(*(_matches(text, k) for k in KINDS)).alias("found"),
    ), "secret-candidates")

    # Positions: a match ends after all gaps and matches up to it.
    within = Window.partitionBy("row", "kind").orderBy("number")
    spans = (
        rows.where(F.size("found") > 0).repartition("row")
        .select("row", "owner", "repository", F.explode("found").alias("f")).select("row", "owner", "repository", "f.*")
        .withColumn("end", F.sum(F.col("gap") + F.length("match")).over(within))
        .withColumn("start", F.col("end") - F.length("match"))
        .withColumn("value", F.when(F.col("kind") == 0, F.regexp_extract("match", PATTERNS["assign"], 1)).otherwise(F.col("match")))
    )
    known = F.col("kind") < len(BASE_KINDS)
    spans = spans.where(F.when(F.col("kind") == 0, F.length("value") >= MIN_ASSIGNED).when(known, True)
                        .otherwise(_looks_random(F.col("value"))))
    # A random-looking token that overlaps a known form is that form.
    forward, backward = (Window.partitionBy("row").orderBy(o, "kind") for o in (F.col("start"), F.col("start").desc()))
    spans = stored_step(
        spans.withColumn("known_end", F.max(F.when(known, F.col("end"))).over(forward))
        .withColumn("known_start", F.min(F.when(known, F.col("start"))).over(backward))
        .where(known | ((F.coalesce("known_end", F.lit(0)) <= F.col("start"))
                        & (F.coalesce("known_start", F.col("end")) >= F.col("end"))))
        .select("row", "owner", "repository", "kind", "start", "end", F.sha2("value", 256).alias("value_sha256"),
                F.lower("value").rlike(PLACEHOLDERS).alias("placeholder")), "secret-spans")

    # Distinct repositories first, so that a value copied everywhere is summed up before it meets in one task.
    spread = (
        spans.groupBy("value_sha256", "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("value_sha256", "owner").agg(F.sum("one").alias("repositories"))
        .groupBy("value_sha256").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    live = (F.col("owners") <= max_owners) & ~F.col("placeholder")
    secrets = (
        spans.join(spread, "value_sha256").withColumn("live", live).where(known | F.col("live"))
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
            "start", "kind", "end", "value_sha256", "owners", "repositories", "live"))).alias("secrets"))
    )
    names = F.array(*map(F.lit, KINDS))
    named = F.transform("secrets", lambda s: s.withField("kind", F.get(names, s["kind"])))
    return rows.select("row", "id").join(secrets, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce(named, F.filter(named, lambda _: F.lit(False)), F.array().cast(
            "array<struct<start:bigint,kind:string,end:bigint,value_sha256:string,owners:bigint,repositories:bigint,live:boolean>>"
        )).alias("secrets"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document; a document counts as a repository, its source as the owner.

    Per document: the number of each known form, a digest of their
    positions, all positions as ``kind:start:end``, and how many values look
    live and owner-specific.
    """
    found = scan_secrets(read_table(spark, folder, "documents"))
    known = F.filter("secrets", lambda s: s["kind"].isin(BASE_KINDS))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id", *(number(k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("bigint").alias("n_live"),
    )
