"""Incremental loads: delivered sales files, customer upserts and history.

Every line of every delivered file is stored once, known by its file and line
number, whichever job or stream brings it and however often.  A line whose
nine raw fields equal a line of an earlier file is a re-delivery and is left
out when cleaned sales are read; repeats inside the original extract or inside
one file are kept.  As the rule looks at all stored lines, the result does not
depend on the order in which files arrive.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators import cleanse as C
from starforge.operators import windows as W
from starforge.plans.silver import clean_customer_rows, silver_customers
from starforge.schemas import BRONZE, SALES_FIELDS, SILVER_COLUMNS
from starforge.sources import extracts
from starforge.sources.sinks import TableStore

RAW_PREFIX = "raw_"
DELIVERED = ("bronze", "sales_delivered_lines")

SILVER_SALES_OUT = [c for c in SILVER_COLUMNS["crm_sales_details"] if c != "dwh_create_date"]


def line_value(prefix: str = "") -> F.Column:
    """The nine raw field values of a line as one comparable value (NULL
    fields compare equal inside it)."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in SALES_FIELDS])


def delivered_schema() -> T.StructType:
    sales = BRONZE["crm_sales_details"]
    silver_types = {"sls_order_dt": T.DateType(), "sls_ship_dt": T.DateType(), "sls_due_dt": T.DateType()}
    fields = [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
    fields += [T.StructField(RAW_PREFIX + f.name, f.dataType) for f in sales.fields]
    fields += [T.StructField(f.name, silver_types.get(f.name, f.dataType)) for f in sales.fields]
    fields += [T.StructField("dwh_create_date", T.TimestampNTZType()),
               T.StructField("line", T.StringType()), T.StructField("kind", T.StringType())]
    return T.StructType(fields)


def receive_sales_lines(lines: DataFrame, store: TableStore, as_of: str) -> int:
    """Store the delivered lines ``(file_name, line_no, line)`` that are not
    stored yet, cleaned by the silver sales rules, and return their number."""
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return store.append(*DELIVERED, cleaned_lines(unknown_lines(lines, store), as_of), partition_by=["kind"])
    finally:
        lines.unpersist()


def unknown_lines(lines: DataFrame, store: TableStore) -> DataFrame:
    """Delivered lines that are not stored yet.

    Only stored lines of the range of file names in ``lines`` are looked at;
    as each append holds few files, most of the table is skipped by its file
    statistics.
    """
    first, last = lines.agg(F.min("file_name"), F.max("file_name")).first()
    known = (delivered_lines(store).where(F.col("source_file").between(F.lit(first), F.lit(last)))
             .select(F.col("source_file").alias("file_name"), "line_no"))
    return lines.join(known, ["file_name", "line_no"], "left_anti")


def cleaned_lines(lines: DataFrame, as_of: str) -> DataFrame:
    """Delivered lines with their kind, raw fields (prefixed) and cleaned fields."""
    typed = extracts.typed_sales_lines(lines)
    kept = typed.select(F.col("file_name").alias("source_file"), "line_no", "kind", "line",
                        *[F.col(c).alias(RAW_PREFIX + c) for c in SALES_FIELDS], *SALES_FIELDS)
    out = C.parse_int_dates(kept, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"])
    return C.stamp_load_time(C.repair_sales(out), as_of).select(*delivered_schema().fieldNames())


def delivered_lines(store: TableStore) -> DataFrame:
    """All stored lines, of any kind."""
    return store.read_appended(*DELIVERED, delivered_schema())


def valid_deliveries(store: TableStore) -> DataFrame:
    """Stored valid and repaired lines; ``redelivered`` tells that an earlier file holds
    the same nine raw values."""
    return with_redelivered(delivered_lines(store).where(F.col("kind").isin("valid", "repaired")))


def with_redelivered(valid: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Add ``redelivered`` to valid lines, seen among themselves and the ``stored`` ones."""
    valid = valid.withColumn("_v", line_value(RAW_PREFIX))
    known = valid.select("_v", "source_file")
    if stored is not None:
        stored = stored.select(line_value(RAW_PREFIX).alias("_v"), "source_file")
        known = known.unionByName(stored.join(known.select("_v"), "_v", "left_semi"))
    firsts = known.groupBy("_v").agg(F.min("source_file").alias("_first"))
    return (valid.join(firsts, "_v").withColumn("redelivered", F.col("source_file") != F.col("_first"))
            .drop("_v", "_first"))


def first_deliveries(store: TableStore) -> DataFrame:
    """Stored valid lines without re-deliveries."""
    return valid_deliveries(store).where(~F.col("redelivered")).drop("redelivered")


def _raw_fields() -> list[F.Column]:
    return [F.col(RAW_PREFIX + c).alias(c) for c in SALES_FIELDS]


def ingest_sales_extracts(lines: DataFrame, store: TableStore, as_of: str) -> DataFrame:
    """Store delivered lines and return every valid one stored so far as a typed row."""
    receive_sales_lines(lines, store, as_of)
    return (delivered_lines(store).where(F.col("kind") == "valid")
            .select(F.col("source_file").alias("file_name"), "line_no", *_raw_fields()))


def _lines_of(store: TableStore, kind: str) -> DataFrame:
    return (delivered_lines(store).where(F.col("kind") == kind)
            .select(F.col("source_file").alias("file_name"), "line_no", "line"))


def quarantined_lines(store: TableStore) -> DataFrame:
    """Malformed lines of all deliveries that nothing has repaired: file, line number and text."""
    return _lines_of(store, "malformed").join(_lines_of(store, "repaired"), ["file_name", "line_no"], "left_anti")


def repaired_text(line: F.Column) -> F.Column:
    """A sales line with what is certain put right: empty fields behind the last column are
    dropped, real days written yyyy-MM-dd become yyyyMMdd in date fields, and N/A in a field
    for numbers becomes empty."""
    fields = F.split(F.regexp_replace(line, r"\r\z", ""), ",", -1)
    columns = len(SALES_FIELDS)
    fields = F.concat(F.slice(fields, 1, columns), F.filter(F.slice(fields, columns + 1, 1 << 30), lambda f: f != ""))
    numbers = [i for i, field in enumerate(BRONZE["crm_sales_details"].fields) if field.dataType != T.StringType()]
    dates = [i for i in numbers if SALES_FIELDS[i].endswith("_dt")]
    is_day = lambda f: f.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & f.try_cast("date").isNotNull()
    return F.array_join(F.transform(fields, lambda f, i: (
        F.when(i.isin(dates) & is_day(f), F.replace(f, F.lit("-"), F.lit("")))
        .when(i.isin(numbers) & (F.upper(f) == "N/A"), "").otherwise(f))), ",")


def reprocess_quarantined_lines(store: TableStore, as_of: str) -> DataFrame:
    """Bring malformed lines that :func:`repaired_text` makes valid into cleaned sales.

    A repaired line is stored beside the malformed one, under the same file and line
    number.  That takes it out of quarantine and into cleaned sales in one step, and only
    once.  Returns every line that was ever malformed, with its columns if it is repaired.
    """
    mended = cleaned_lines(_lines_of(store, "malformed").withColumn("line", repaired_text(F.col("line"))), as_of)
    mended = mended.where("kind = 'valid'").withColumn("kind", F.lit("repaired"))
    known = delivered_lines(store).where("kind = 'repaired'").select("source_file", "line_no")
    new = mended.join(known, ["source_file", "line_no"], "left_anti").select(*mended.columns)
    store.append(*DELIVERED, new, partition_by=["kind"])
    repaired = delivered_lines(store).where("kind = 'repaired'").select(
        F.col("source_file").alias("file_name"), "line_no", F.lit(True).alias("repaired"), *_raw_fields())
    return (_lines_of(store, "malformed").drop("line").join(repaired, ["file_name", "line_no"], "left")
            .select("file_name", "line_no", F.coalesce("repaired", F.lit(False)).alias("repaired"), *SALES_FIELDS))


def line_counts(store: TableStore) -> DataFrame:
    """Accepted and rejected lines of every delivered file, also of one without any."""
    return delivered_lines(store).groupBy(F.col("source_file").alias("file_name")).agg(
        F.count_if(F.col("kind") == "valid").cast("bigint").alias("accepted"),
        F.count_if(F.col("kind") == "malformed").cast("bigint").alias("rejected"))


def with_deliveries(raw_sales: DataFrame, store: TableStore) -> DataFrame:
    """Raw sales of the extract and of all deliveries, re-deliveries left out."""
    if not store.chunks(*DELIVERED):
        return raw_sales
    return raw_sales.unionByName(first_deliveries(store).select(*_raw_fields()))


def sales_with_increments(base: DataFrame, store: TableStore) -> DataFrame:
    """Silver sales of the original extract plus every delivered line, with
    ``source_file`` (NULL for the original extract)."""
    return (base.select(F.lit(None).cast("string").alias("source_file"), *SILVER_SALES_OUT)
            .unionByName(first_deliveries(store).select("source_file", *SILVER_SALES_OUT)))


def merge_customers_scd1(current: DataFrame, batch_raw: DataFrame, as_of: str) -> DataFrame:
    """Upsert a batch of raw customer versions into the current customer table.

    The newest batch version per id (silver rule) replaces the current row
    when it is newer, and is inserted when the id is absent; other rows
    stay.  Re-merging the same batch changes nothing.
    """
    batch = silver_customers(batch_raw, as_of)
    both = (current.select(*SILVER_COLUMNS["crm_cust_info"]).withColumn("_stored", F.lit(1))
            .unionByName(batch.withColumn("_stored", F.lit(0))))
    order = ["cst_create_date", "_stored"]
    winner = both.groupBy("cst_id").agg(F.max(F.struct(
        F.col("cst_create_date").isNotNull().alias("_has"), *[F.col(c) for c in order],
        *[F.col(c) for c in SILVER_COLUMNS["crm_cust_info"] if c not in ("cst_id", *order)]))
        .alias("_w"))
    cols = SILVER_COLUMNS["crm_cust_info"]
    return winner.select(*[F.col("cst_id") if c == "cst_id" else F.col(f"_w.{c}").alias(c) for c in cols])


def customer_history_scd2(raw: DataFrame) -> DataFrame:
    """Customer versions as validity intervals (one row per id and date).

    Among versions of one id with the same date, the one the current-row
    rule would choose is kept (other raw columns ascending, NULLs first).
    Each version ends the day before the next version of its id starts.
    """
    dated = raw.where(F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull())
    per_day = W.latest_per_key(dated, ["cst_id", "cst_create_date"], "cst_create_date")
    cleaned = clean_customer_rows(per_day)
    closed = W.close_validity(cleaned, [F.col("cst_id")], "cst_create_date", "valid_to")
    return closed.select(
        "cst_id", F.col("cst_create_date").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"), "cst_key", "cst_firstname",
        "cst_lastname", "cst_marital_status", "cst_gndr")


def sales_customer_version(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Order lines with the customer version valid on the order date.

    An as-of join on the customer id and the version's validity interval
    (see :func:`customer_history_scd2`); versions per customer are few, so
    the join's fan-out is bounded, and adaptive execution splits the
    partitions of hot customers.  Lines without a valid version (no dated
    version yet, unknown or NULL customer, NULL order date) keep NULL
    version columns.
    """
    h = history.select(F.col("cst_id").alias("_hid"), "valid_from", "valid_to",
                       F.col("cst_marital_status").alias("marital_status_at_order"),
                       F.col("cst_gndr").alias("gender_at_order"))
    valid = ((sales["sls_cust_id"] == h["_hid"]) & (sales["sls_order_dt"] >= h["valid_from"])
             & (sales["sls_order_dt"] <= F.coalesce(h["valid_to"], F.lit("9999-12-31").cast("date"))))
    joined = sales.join(h, valid, "left")
    return joined.select(F.col("sls_ord_num").alias("order_number"), F.col("sls_cust_id").alias("customer_id"),
                         F.col("sls_order_dt").alias("order_date"), "valid_from", "valid_to",
                         "marital_status_at_order", "gender_at_order",
                         F.col("sls_sales").alias("sales_amount"))
