"""Daily deliveries of sales lines, carried through to the stored star schema.

New lines go to the delivered lines (cleaned or quarantined), their fact rows to the
stored fact, and the months they touch are computed again in the stored monthly
aggregate.  All of it is one append (see :class:`starforge.sources.sinks.Append`): a run
that is killed leaves every table as it was, and the next run takes the same lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.plans import gold, loads, reports
from starforge.plans import increments as I
from starforge.plans.warehouse import Warehouse
from starforge.schemas import FACT_SALES_COLUMNS
from starforge.sources.sinks import Append, TableStore

FACT = ("gold", "fact_sales")
MONTHLY = ("gold", "agg_sales_monthly")
FILES = ("audit", "sales_files")


class DeliveredWarehouse(Warehouse):
    """The layers over the extracts and all lines delivered since."""

    def __init__(self, wh: Warehouse, store: TableStore):
        super().__init__(wh.spark, wh.source_dir, wh.as_of)
        self._raw["crm_sales_details"] = I.with_deliveries(wh.raw("crm_sales_details"), store)


def _fact_rows(lines: DataFrame, store: TableStore) -> DataFrame:
    """Fact rows of cleaned lines, with the file that each came in."""
    dims = store.read("gold", "dim_products"), store.read("gold", "dim_customers")
    return gold.fact_columns(gold.fact_lines(lines, *dims), ("source_file",))


def _by_file(lines: DataFrame, valid: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per delivered file: what became of its lines."""
    kinds = lines.groupBy("source_file").agg(F.count_if(F.col("kind").isin("valid", "malformed")).alias("data_lines"),
                                             F.count_if(F.col("kind") == "malformed").alias("rejected"))
    known = valid.groupBy("source_file").agg(F.count_if("redelivered").alias("redelivered"),
                                             F.count_if(~F.col("redelivered")).alias("appended"))
    stored = fact.groupBy("source_file").agg(F.count(F.lit(1)).alias("fact_rows"),
                                             reports.sum64_or_zero("sales_amount").alias("revenue"))
    counts = ["data_lines", "rejected", "redelivered", "appended", "fact_rows", "revenue"]
    return (kinds.join(known, "source_file", "left").join(stored, "source_file", "left")
            .select(F.col("source_file").alias("file_name"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]))


def build_gold(wh: Warehouse, store: TableStore) -> None:
    """Store the star schema, the monthly aggregate and the report of files afresh, from
    the extracts and every line delivered so far."""
    loads.store_monthly_aggregate(DeliveredWarehouse(wh, store), store)
    valid = I.valid_deliveries(store).where("kind = 'valid'")
    store.write(*FILES, _by_file(I.delivered_lines(store), valid, _fact_rows(valid.where("not redelivered"), store)))


def _keeps_up(store: TableStore) -> bool:
    """Whether the stored gold tables exist and cover every stored line.  They do not if
    another job stored lines without them."""
    return all(store.exists(*t) and all(store.chunks_since(I.DELIVERED, *t).values()) for t in (FACT, MONTHLY, FILES))


def deliver_sales(wh: Warehouse, lines: DataFrame, store: TableStore) -> str | None:
    """Take delivered ``lines`` that are not stored yet into every sales table.

    Returns the name of the append, or None if there was no new line.  Files are expected
    in the order of their names.  A file from before the newest stored one can turn stored
    lines into re-deliveries; then, as well as when other jobs stored lines without the
    gold tables, these are built afresh.
    """
    if not _keeps_up(store):
        build_gold(wh, store)
    stored = I.delivered_lines(store)
    newest = stored.agg(F.max("source_file")).first()[0]
    together = Append(store, *I.DELIVERED)
    new = together.add(*I.DELIVERED, I.cleaned_lines(I.unknown_lines(lines, store), wh.as_of), ["kind"])
    first = new.agg(F.min("source_file")).first()[0]
    if first is None:
        return None
    if newest is not None and first < newest:
        together.commit()
        build_gold(wh, store)
        return together.chunk

    valid = I.with_redelivered(new.where("kind = 'valid'"), stored.where("kind in ('valid', 'repaired')"))
    fact = together.add(*FACT, _fact_rows(valid.where("not redelivered"), store))
    month = reports.month_of("order_date")
    # one row per calendar month
    touched = fact.select(month.alias("touched")).distinct().collect()
    years = {row["touched"] and row["touched"].year for row in touched}
    months = F.broadcast(wh.spark.createDataFrame(touched, "touched date"))
    whole = (loads.read_fact(store, list(years)).unionByName(fact.select(*FACT_SALES_COLUMNS))
             .join(months, month.eqNullSafe(F.col("touched")), "left_semi"))
    together.add(*MONTHLY, reports.agg_sales_monthly(whole, store.read("gold", "dim_customers")))
    together.add(*FILES, _by_file(new, valid, fact))
    together.commit()
    return together.chunk


def monthly_aggregate(store: TableStore, computed_in: str | None = None) -> DataFrame:
    """The stored monthly aggregate; ``refreshed`` marks the months that the append
    ``computed_in`` computed again.  Of a month computed several times, the newest counts."""
    base = store.read(*MONTHLY)
    chunks = store.chunks_since(I.DELIVERED, *MONTHLY)
    again = store.read_appended(*MONTHLY, T.StructType([*base.schema.fields, T.StructField("chunk", T.StringType())]),
                                [chunk for chunk, has in chunks.items() if has])
    # one row per calendar month
    newest = F.broadcast(again.groupBy(F.col("month").alias("again")).agg(F.max("chunk").alias("newest")))
    same = F.col("month").eqNullSafe(F.col("again"))
    all_new = F.lit(computed_in is not None and computed_in not in chunks)
    return (base.join(newest, same, "left_anti").withColumn("refreshed", all_new)
            .unionByName(again.join(newest, same & (F.col("chunk") == F.col("newest")), "left_semi")
                         .withColumn("refreshed", F.col("chunk").eqNullSafe(F.lit(computed_in))).drop("chunk")))


def delivered_files(store: TableStore) -> DataFrame:
    """One row per delivered file (see :func:`deliver_sales`)."""
    base = store.read(*FILES)
    added = [chunk for chunk, has in store.chunks_since(I.DELIVERED, *FILES).items() if has]
    return base.unionByName(store.read_appended(*FILES, base.schema, added))
