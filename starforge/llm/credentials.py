"""Credentials in texts: single secrets, and parts that only together are one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.common import text_or_empty
from starforge.session import checkpoint_dir

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS_ID = r"AKIA[A-Z0-9]{16,}"
HEX_KEY = r"[0-9a-f]{24,}"
BARE_SECRET = r"(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])"
ENDPOINT = r"https?://[A-Za-z0-9._~:/?#@!$&*+,;=%-]+"

#: Kinds in the order in which spans with the same start are listed.  The first
#: three stand alone; the last two are weak and need complementary parts nearby.
KINDS = ("assign", "access", "hex", "secret", "endpoint")
BASE_KINDS = 3
MIN_ASSIGNED = 6


def _located(text: Column, pattern: str,
             valid: Callable[[Column], Column] = lambda match: F.lit(True)) -> Column:
    """Matches of ``pattern`` as (gap before, length, valid), in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    spans = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.length(match).alias("length"), valid(match).alias("valid")))
    return F.when(text.rlike(pattern), spans)


def _long_enough(assignment: Column) -> Column:
    return F.length(F.regexp_extract(assignment, ASSIGNMENT, 2)) >= MIN_ASSIGNED


def _near(parts: DataFrame, others: DataFrame, scope: int) -> DataFrame:
    """The ``parts`` that start within ``scope`` characters of one of ``others``
    in the same text: an interval semi-join on text and scope-wide cells."""
    cell = F.floor(F.col("start") / scope)
    left = parts.withColumn("cell", F.explode(F.array(cell - 1, cell, cell + 1)))
    right = others.select(F.col("doc_id").alias("o_id"), F.col("text_hash").alias("o_hash"),
                          F.col("start").alias("o_start"), cell.alias("o_cell"))
    return left.join(right, F.col("doc_id").eqNullSafe(F.col("o_id"))
                     & (F.col("text_hash") == F.col("o_hash")) & (F.col("cell") == F.col("o_cell"))
                     & (F.abs(F.col("start") - F.col("o_start")) <= scope),
                     "left_semi").drop("cell").distinct()


def credential_spans(docs: DataFrame, scope: int = 400) -> DataFrame:
    """Spans of credentials: ``doc_id``, ``text_hash``, ``kind`` (position in
    ``KINDS``), ``start`` and ``end`` in code points, the end exclusive.

    Assigned passwords and keys, access identifiers and long hexadecimal keys
    are reported wherever they stand.  A bare 40-character secret is reported
    only within ``scope`` characters of an access identifier, and an endpoint
    only when both an access identifier and a secret are that close.

    Null and empty texts hold no spans.  Rows that repeat id and text count once.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.col("text")
    has_access = text.contains("AKIA")
    by_kind = (
        _located(text, ASSIGNMENT, _long_enough),
        F.when(has_access, _located(text, ACCESS_ID)),
        _located(text, HEX_KEY),
        F.when(has_access, _located(text, BARE_SECRET)),
        F.when(has_access, _located(text, ENDPOINT)),
    )
    found = (docs.select("doc_id", text_or_empty("text").alias("text"))
             .select("doc_id", F.xxhash64("text").alias("text_hash"),
                     *[spans.alias(kind) for kind, spans in zip(KINDS, by_kind)])
             .where(F.coalesce(*KINDS).isNotNull())
             .dropDuplicates(["doc_id", "text_hash"]))
    matches = (found.select("doc_id", "text_hash", F.posexplode(F.array(*KINDS)).alias("kind", "spans"))
               .select("doc_id", "text_hash", "kind", F.posexplode("spans").alias("nth", "span"))
               .select("doc_id", "text_hash", "kind", "nth", "span.*"))
    so_far = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("nth")
    parts = (matches.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
             .where("valid")
             .select("doc_id", "text_hash", "kind", (F.col("end") - F.col("length")).alias("start"), "end")
             .checkpoint())

    kind = {name: parts.where(F.col("kind") == i) for i, name in enumerate(KINDS)}
    secrets = _near(kind["secret"], kind["access"], scope)
    endpoints = _near(_near(kind["endpoint"], kind["access"], scope),
                      secrets.unionByName(kind["assign"]), scope)
    return parts.where(F.col("kind") < BASE_KINDS).unionByName(secrets).unionByName(endpoints)


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def credentials_by_document(docs: DataFrame, scope: int = 400) -> DataFrame:
    """One row per input row: ``doc_id``, the number of spans of each kind that
    stands alone, a digest of those spans, and all spans as text."""
    spans = credential_spans(docs, scope)
    grouped = (spans.groupBy(F.col("doc_id").alias("s_id"), F.col("text_hash").alias("s_hash"))
               .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("all")))
    every = docs.select("doc_id", F.xxhash64(text_or_empty("text")).alias("text_hash"))
    joined = every.join(grouped, F.col("doc_id").eqNullSafe(F.col("s_id"))
                        & (F.col("text_hash") == F.col("s_hash")), "left")
    spans_of = F.coalesce(F.col("all"), F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>"))
    count = lambda i: F.size(F.filter("spans_of", lambda s: s["kind"] == i)).cast("long")
    return joined.withColumn("spans_of", spans_of).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed(F.filter("spans_of", lambda s: s["kind"] < BASE_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("spans_of")).alias("spans"))
