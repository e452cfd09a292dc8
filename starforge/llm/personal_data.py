"""Personal data in texts: what a format proves alone, and what format and
surroundings together make likely."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.common import text_or_empty
from starforge.session import checkpoint_dir

# A match begins at the first character of its run, or right behind the match before (\G).
# That finds what the plain patterns find, in time that grows only with the text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Generous forms: addresses written around the @, or without a dot, and any number in groups.
ADDRESS = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|[(\[](?:at|AT)[)\]])\x20?"
           r"[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[](?:dot|DOT)[)\]])\x20?[A-Za-z0-9-]++)*+")
NUMBER = r"(?<![A-Za-z0-9@._=/+-])[+(]{0,2}[0-9](?:[\x20().-]{0,2}[0-9])++(?![A-Za-z@_=/])"

#: Kinds in the order in which spans with the same start are listed.  The first four
#: stand alone; the last two are proposals that the model has to confirm.
KINDS = ("email", "ip", "card", "phone", "address", "number")
BASE_KINDS = 4
CONTEXT = 32

CUES = {
    "called": r"(?i)(phone|tel|call|mobile|cell|fax|whatsapp|sms)",
    "paid": r"(?i)(card|visa|credit|debit|pay|iban|account)",
    "written": r"(?i)(mail|contact|write|reach|address)",
    "counted": r"(?i)(page|isbn|order|version|number of|total|id|no\.|nr\.|[$€£])",
}
FEATURES = ("kind", "digits", "groups", "last_group", "brackets", "dots", "dashes", "blanks", *CUES)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, r"[^0-9]", "")


def _is_ip(match: Column) -> Column:
    byte = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return match.rlike(rf"^{byte}(?:\.{byte}){{3}}$")


def _is_card(match: Column) -> Column:
    """12 to 19 digits whose check digit is right."""
    return F.when(F.length(_digits(match)).between(12, 19), F.call_function("luhn_check", _digits(match))).otherwise(False)


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def _matches(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` with the length and the end of the text since the one before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    spans = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT)).alias("before"), match.alias("match")))
    return F.when(text.rlike(pattern), spans)


def _proven(kind: Column, match: Column) -> Column:
    """Whether a proposal has the format that stands alone."""
    whole = lambda pattern: match.rlike(f"^(?:{pattern})$")
    return F.when(kind == KINDS.index("address"), whole(EMAIL)).otherwise(whole(PHONE) & _is_phone(match))


def _features(match: Column, before: Column) -> list[Column]:
    """Small whole numbers that describe format and surroundings.  What proves a format
    (a plain @, the plus sign and country code) is left out, so that they say how likely
    something is that lacks the proof."""
    plain = F.regexp_replace(match, r"^\+[0-9]{1,3}[\x20(.-]++", "")
    plain = F.regexp_replace(F.regexp_replace(plain, r"\x20?[(\[](?:at|AT)[)\]]\x20?", "@"), r"[(\[](?:dot|DOT)[)\]]", ".")
    most = lambda n, limit: F.least(n, F.lit(limit)).cast("int")
    has = lambda pattern: plain.rlike(pattern).cast("int")
    return [most(F.length(_digits(plain)), 15).alias("digits"),
            most(F.regexp_count(plain, F.lit("[0-9]+")), 5).alias("groups"),
            most(F.length(F.regexp_extract(plain, "([0-9]++)[^0-9]*+$", 1)), 5).alias("last_group"),
            has(r"\)").alias("brackets"), has(r"\.").alias("dots"), has("-").alias("dashes"), has(r"\x20").alias("blanks"),
            *[before.rlike(pattern).cast("int").alias(name) for name, pattern in CUES.items()]]


def _candidates(docs: DataFrame) -> DataFrame:
    """Every match of every kind: ``doc_id``, ``text_hash``, ``kind``, ``start``, ``end``,
    ``proven`` and, for proposals, the features."""
    text = F.col("text")
    with_digits = lambda spans: F.when(text.rlike("[0-9]"), spans)
    by_kind = (F.when(text.contains("@"), _matches(text, EMAIL)), F.when(text.contains("."), _matches(text, IP)),
               with_digits(_matches(text, CARD)), F.when(text.contains("+"), _matches(text, PHONE)),
               F.when(text.contains("@") | text.rlike(r"[(\[](?:at|AT)"), _matches(text, ADDRESS)),
               with_digits(_matches(text, NUMBER)))
    found = (docs.select("doc_id", text_or_empty("text").alias("text"))
             .select("doc_id", F.xxhash64("text").alias("text_hash"), *[c.alias(k) for k, c in zip(KINDS, by_kind)])
             .where(F.coalesce(*KINDS).isNotNull()).dropDuplicates(["doc_id", "text_hash"]))
    matches = (found.select("doc_id", "text_hash", F.posexplode(F.array(*KINDS)).alias("kind", "spans"))
               .select("doc_id", "text_hash", "kind", F.posexplode("spans").alias("nth", "span"))
               .select("doc_id", "text_hash", "kind", "nth", "span.*"))
    so_far = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("nth")
    kind, match = F.col("kind"), F.col("match")
    proven = (F.when(kind == 0, True).when(kind == 1, _is_ip(match)).when(kind == 2, _is_card(match))
              .when(kind == 3, _is_phone(match)).otherwise(_proven(kind, match)))
    proposed = F.col("proven") | (kind == KINDS.index("address")) | F.col("digits").between(7, 11)
    return (matches.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(so_far))
            .select("doc_id", "text_hash", "kind", (F.col("end") - F.length("match")).alias("start"), "end",
                    proven.alias("proven"), *_features(match, F.col("before")))
            .where(F.when(kind < BASE_KINDS, F.col("proven")).otherwise(proposed)))


def likely_cells(proposals: DataFrame, certainty: float, trees: int = 20) -> DataFrame | None:
    """Combinations of ``FEATURES`` that mean personal data with at least ``certainty``.

    Boosted trees learn from one half of the documents how likely a proposal is proven.
    Personal data without proof looks like proven data, only that somebody left the proof
    out.  So the score is calibrated by what proven proposals of the same kind score in
    the other half: as much as they do is certain, half as much is an even chance.  Where
    even proven ones mostly score below one half, that half counts as certain, so that
    rare proofs do not make everything else personal.  The trees see counts by combination
    of features, so that all proposals take part and the fit has some ten thousand rows at
    the most.  None if all are proven, or none is.
    """
    half = F.pmod("text_hash", F.lit(2)).alias("half")
    cells = (proposals.groupBy(*FEATURES, half).agg(F.count_if("proven").alias("yes"), F.count_if(~F.col("proven")).alias("no"))
             .checkpoint())
    learned = (cells.where("half = 0").select(*FEATURES, F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("yes").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), F.col("no").cast("double").alias("weight")))).alias("labelled"))
        .select(*FEATURES, "labelled.*").where("weight > 0").coalesce(1))
    if learned.select("label").distinct().count() < 2:
        return None
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = GBTClassifier(weightCol="weight", maxIter=trees, maxDepth=4, seed=1).fit(vector.transform(learned))
    scored = (model.transform(vector.transform(cells)).withColumn("score", vector_to_array("probability")[1])
              .select(*FEATURES, "half", "yes", "score"))
    usual = (scored.where("half = 1").groupBy("kind")
             .agg((F.sum(F.col("yes") * F.col("score")) / F.nullif(F.sum("yes"), F.lit(0))).alias("usual")))
    certain = F.greatest("usual", F.lit(0.5))
    return scored.join(usual, "kind").where(F.col("score") >= certainty * certain).select(*FEATURES).distinct()


def personal_spans(docs: DataFrame, certainty: float = 0.9) -> DataFrame:
    """Spans of personal data: ``doc_id``, ``text_hash``, ``kind`` (position in ``KINDS``),
    ``start`` and ``end`` in code points, the end exclusive.

    E-mail and IP addresses, payment cards with a right check digit and international
    phone numbers are reported wherever they stand.  Addresses that are written around
    the @ and phone numbers without a country are reported where their format and the
    words before them make them personal data with at least ``certainty`` (see
    :func:`likely_cells`), unless they overlap a proven span.

    Null and empty texts hold no spans.  Rows that repeat id and text count once.
    """
    checkpoint_dir(docs.sparkSession)
    found = _candidates(docs).checkpoint()
    place = ["doc_id", "text_hash", "kind", "start", "end"]
    proven, proposals = found.where(F.col("kind") < BASE_KINDS).select(*place), found.where(F.col("kind") >= BASE_KINDS)
    likely = likely_cells(proposals, certainty)
    if likely is None:
        return proven
    # at most one row for each combination of small features
    added = proposals.where(~F.col("proven")).join(F.broadcast(likely), list(FEATURES), "left_semi").select(*place)
    is_proven = F.col("kind") < BASE_KINDS
    nearby = Window.partitionBy("doc_id", "text_hash").orderBy("start")
    before = F.max(F.when(is_proven, F.col("end"))).over(nearby.rangeBetween(Window.unboundedPreceding, 0))
    behind = F.min(F.when(is_proven, F.col("start"))).over(nearby.rangeBetween(0, Window.unboundedFollowing))
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(behind, F.col("end")) >= F.col("end"))
    return proven.unionByName(added).withColumn("free", free).where(is_proven | F.col("free")).select(*place)


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_by_document(docs: DataFrame, certainty: float = 0.9) -> DataFrame:
    """One row per input row: ``doc_id``, the number of spans of each kind that stands
    alone, a digest of those spans, and all spans as text."""
    grouped = (personal_spans(docs, certainty).groupBy(F.col("doc_id").alias("s_id"), F.col("text_hash").alias("s_hash"))
               .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("found")))
    every = docs.select("doc_id", F.xxhash64(text_or_empty("text")).alias("text_hash"))
    joined = every.join(grouped, F.col("doc_id").eqNullSafe(F.col("s_id")) & (F.col("text_hash") == F.col("s_hash")), "left")
    spans = F.coalesce("found", F.array().cast(grouped.schema["found"].dataType))
    count = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long").alias(f"n_{KINDS[i]}")
    return joined.withColumn("spans", spans).select(
        "doc_id", *[count(i) for i in range(BASE_KINDS)],
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] < BASE_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))
