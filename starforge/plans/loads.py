"""Layer loads: raw (bronze) from extracts, silver from raw, gold from silver,
then the quality checks, each step audited.

Every step is a full refresh of one stored table (see
:class:`starforge.sources.sinks.TableStore`), so a rerun replaces rows, a
failed step never leaves a table half-written, and a refresh that stopped
part-way can be resumed from its audit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.joins import KEY_MAP_BROADCAST_MAX_ROWS
from starforge.plans import checks, gold, reports
from starforge.plans.gold_views import GOLD_VIEWS, publish_gold_views, show_silver
from starforge.plans.increments import DELIVERED, receive_sales_lines, sales_with_increments, with_deliveries
from starforge.plans.silver import SILVER_STEPS
from starforge.plans.warehouse import Warehouse
from starforge.schemas import BRONZE, FACT_SALES_COLUMNS, RAW_TABLES, declared_width
from starforge.session import scratch_path
from starforge.sources.extracts import DELIVERY_FILES, parse_lines, read_extract, text_lines
from starforge.sources.sinks import RunLog, Step, TableStore, run_steps

def read_raw(store: TableStore, name: str) -> DataFrame:
    """A stored raw table; sales include the lines delivered since the extract."""
    raw = store.read("bronze", name)
    return with_deliveries(raw, store) if name == "crm_sales_details" else raw


class StoredWarehouse(Warehouse):
    """A warehouse whose layers are read from a table store."""

    def __init__(self, store: TableStore, as_of: str):
        super().__init__(store.spark, store.root, as_of)
        self.store = store

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.store, name)

    def silver(self, name: str) -> DataFrame:
        return self.store.read("silver", name)

    @property
    def dim_customers(self) -> DataFrame:
        return self.store.read("gold", "dim_customers")

    @property
    def dim_products(self) -> DataFrame:
        return self.store.read("gold", "dim_products")

    @property
    def fact_sales(self) -> DataFrame:
        return read_fact(self.store)


def bronze_steps(spark: SparkSession, source_dir: str, store: TableStore, fmt: str = "parquet",
                 max_errors: int = 0, files: dict[str, str] | None = None) -> list[Step]:
    """Replace each raw table by exactly the rows of its extract."""
    def load(name):
        return lambda: store.write("bronze", name, read_extract(spark, source_dir, name, fmt, max_errors, files))
    return [Step("bronze", name, load(name)) for name in RAW_TABLES]


def silver_steps(store: TableStore, as_of: str) -> list[Step]:
    """Rebuild each silver table from its raw table, stamped with ``as_of``."""
    def load(name):
        return lambda: store_silver(store, name, SILVER_STEPS[name](read_raw(store, name), as_of))
    return [Step("silver", name, load(name)) for name in RAW_TABLES]


def store_silver(store: TableStore, name: str, df: DataFrame) -> int:
    """Replace a cleaned table; its lasting name, and with it the gold views, follow."""
    rows = store.write("silver", name, df)
    show_silver(store, name)
    if (name == "crm_prd_info" and rows > KEY_MAP_BROADCAST_MAX_ROWS
            and store.spark.catalog.tableExists(f"{store.views}gold_fact_sales")):
        publish_gold_views(store, ("fact_sales",))  # too many products now for a copy in each task
    return rows


def gold_steps(store: TableStore, as_of: str) -> list[Step]:
    """Store the two dimensions, then the fact over the stored dimensions, so
    that the fact's keys are the keys of the stored dimensions; each is also
    published as the view ``gold_<name>``, which follows the silver tables."""
    wh = StoredWarehouse(store, as_of)

    def publish(name, build, partition_by=()):
        def step() -> int:
            rows = store_gold(store, name, build(), partition_by)
            publish_gold_views(store, (name,))
            return rows
        return step
    return [
        Step("gold", "dim_customers", publish(
            "dim_customers", lambda: gold.dim_customers(wh.customers, wh.demographics, wh.locations))),
        Step("gold", "dim_products", publish(
            "dim_products", lambda: gold.dim_products(wh.products, wh.categories))),
        Step("gold", "fact_sales", publish(
            "fact_sales", lambda: gold.fact_sales(wh.sales, wh.dim_products, wh.dim_customers),
            partition_by=["order_year"])),
    ]


def store_gold(store: TableStore, name: str, df: DataFrame, partition_by=()) -> int:
    """Store a gold table; the fact is partitioned by order year, so reads
    filtered on a year or date range prune whole folders."""
    if "order_year" in partition_by:
        df = df.withColumn("order_year", F.year("order_date")).hint("rebalance", "order_year")
    return store.write("gold", name, df, partition_by=partition_by)


def read_fact(store: TableStore, years: Sequence[int | None] | None = None) -> DataFrame:
    """The stored fact with what deliveries added since it was written (see
    :mod:`starforge.plans.deliveries`).  Of the rest, only ``years`` are read if given."""
    fact = store.read("gold", "fact_sales")
    if years is not None:
        fact = fact.where(F.col("order_year").isin([y for y in years if y is not None])
                          | (F.col("order_year").isNull() if None in years else F.lit(False)))
    added = [chunk for chunk, has in store.chunks_since(DELIVERED, "gold", "fact_sales").items() if has]
    fact = fact.select(*FACT_SALES_COLUMNS)
    return fact.unionByName(store.read_appended("gold", "fact_sales", fact.schema, added)) if added else fact


def check_steps(store: TableStore, as_of: str) -> list[Step]:
    """Run the nineteen checks over the stored tables; each check's rows are
    kept as a table for review and its row count is the step's rows."""
    wh = StoredWarehouse(store, as_of)
    built: dict[str, DataFrame] = {}

    def run(name):
        def step() -> int:
            if not built:
                built.update(checks.default_checks(wh))
            return store.write("checks", name, built[name])
        return step
    return [Step("checks", name, run(name)) for name in CHECK_NAMES]


CHECK_NAMES = ["dq_customer_id", "dq_customer_key_spaces", "dq_marital_domain", "dq_product_id",
               "dq_product_name_spaces", "dq_product_cost", "dq_product_line_domain",
               "dq_product_date_order", "dq_raw_due_date", "dq_sales_date_order",
               "dq_sales_consistency", "dq_birthdate_range", "dq_gender_domain",
               "dq_country_domain", "dq_category_spaces", "dq_maintenance_domain",
               "dq_customer_surrogate", "dq_product_surrogate", "dq_fact_orphans"]


def refresh_steps(spark: SparkSession, source_dir: str, store: TableStore, as_of: str,
                  fmt: str = "parquet") -> list[Step]:
    return (bronze_steps(spark, source_dir, store, fmt) + silver_steps(store, as_of)
            + gold_steps(store, as_of) + check_steps(store, as_of))


def load_bronze(spark: SparkSession, source_dir: str, store: TableStore,
                fmt: str = "parquet", on_error: str = "report", max_errors: int = 0,
                files: dict[str, str] | None = None) -> DataFrame:
    """Refresh the six raw tables; one audit row per table."""
    return run_steps(spark, bronze_steps(spark, source_dir, store, fmt, max_errors, files), on_error,
                     log=RunLog(store, "load_bronze"))


def load_bronze_csv(spark: SparkSession, folder: str, store: TableStore, max_errors: int = 10) -> DataFrame:
    """Refresh the six raw tables from the CSV files delivered below ``folder``.

    Each table takes all files that end with its delivered name, in any case.  Lines that
    do not fit the declared types are kept in ``bronze_rejects`` under the table's name.
    More than ``max_errors`` of them in one file, or no file, fail the table, which then
    stays as it was; later tables are skipped.  One row per table and one for the batch.
    """
    rejected: dict[str, int] = {}

    def load(name: str):
        def step() -> int:
            lines = parse_lines(text_lines(spark, folder, DELIVERY_FILES[name].rsplit("/", 1)[1]), BRONZE[name])
            rejected[name] = store.write("bronze_rejects", name,
                                         lines.where("kind = 'malformed'").select("file_name", "line_no", "line"))
            worst = (store.read("bronze_rejects", name).groupBy("file_name").count()
                     .orderBy(F.col("count").desc(), "file_name").first())
            if worst and worst["count"] > max_errors:
                raise ValueError(f"{worst['file_name']}: {worst['count']} malformed lines, "
                                 f"more than the allowed {max_errors}")
            return store.write("bronze", name, lines.where("kind = 'valid'").select(*BRONZE[name].fieldNames()))
        return step

    log = RunLog(store, "load_bronze_csv")
    run_steps(spark, [Step("bronze", name, load(name)) for name in RAW_TABLES], log=log)
    ended = {row["table_name"]: row for row in RunLog.newest(store, log.job).collect()}
    errors = [ended[name]["error"] for name in RAW_TABLES if ended[name]["error"]]
    rows = [("bronze", name, ended[name]["status"], ended[name]["rows"],
             rejected[name] if ended[name]["status"] == "ok" else None, ended[name]["seconds"], ended[name]["error"])
            for name in RAW_TABLES]
    totals = (None, None) if errors else (sum(row[3] for row in rows), sum(row[4] for row in rows))
    rows.append(("bronze", "batch", ended[log.job]["status"], *totals, ended[log.job]["seconds"], *(errors or [None])))
    return spark.createDataFrame(rows, "layer string, table_name string, status string, rows bigint, rejected bigint, "
                                       "seconds double, error string")


def load_silver(spark: SparkSession, store: TableStore, as_of: str,
                on_error: str = "report") -> DataFrame:
    """Refresh the six silver tables from the stored raw tables."""
    return run_steps(spark, silver_steps(store, as_of), on_error, log=RunLog(store, "load_silver"))


def refresh_warehouse(spark: SparkSession, source_dir: str, store: TableStore, as_of: str,
                      fmt: str = "parquet", on_error: str = "report",
                      until: tuple[str, str] | None = None) -> DataFrame:
    """Raw, silver and gold layers in dependency order, then the checks.

    ``until`` names the last step to run (``(layer, table)``); later steps
    are recorded as skipped and can be completed with
    :func:`resume_warehouse_refresh`.
    """
    steps = refresh_steps(spark, source_dir, store, as_of, fmt)
    skip = None
    if until is not None:
        keys = [(s.layer, s.table_name) for s in steps]
        skip = set(keys[keys.index(until) + 1:])
    return run_steps(spark, steps, on_error, skip=skip, log=RunLog(store, "refresh_warehouse"))


def resume_warehouse_refresh(spark: SparkSession, source_dir: str, store: TableStore, as_of: str,
                             previous: DataFrame, fmt: str = "parquet",
                             on_error: str = "report") -> DataFrame:
    """Redo the first unfinished step of an earlier refresh and every later one.

    Steps recorded ``ok`` (or ``kept``) before the first unfinished step are
    kept with their recorded row counts, provided their table is still
    stored; the earlier audit has one row per step, so it is small.
    """
    steps = refresh_steps(spark, source_dir, store, as_of, fmt)
    recorded = {(r.layer, r.table_name): (r.status, r.rows) for r in previous.collect()}
    kept = {}
    for s in steps:
        status, rows = recorded.get((s.layer, s.table_name), (None, None))
        if status not in ("ok", "kept") or not store.exists(s.layer, s.table_name):
            break
        kept[(s.layer, s.table_name)] = rows
    if ("gold", "fact_sales") in kept:
        publish_gold_views(store)
    return run_steps(spark, steps, on_error, kept=kept, log=RunLog(store, "refresh_warehouse"))


def materialize_gold(wh: Warehouse, store: TableStore, customer_cols: tuple[str, ...] = ()) -> DataFrame:
    """Store both dimensions and the fact from one silver build; the fact is
    built over the stored dimensions so its keys refer to them.  ``customer_cols``
    are customer attributes stored beside the fact's own columns."""
    store.write("gold", "dim_customers", wh.dim_customers)
    store.write("gold", "dim_products", wh.dim_products)
    dims_c, dims_p = store.read("gold", "dim_customers"), store.read("gold", "dim_products")
    lines = gold.fact_lines(wh.sales, dims_p, dims_c, customer_cols=customer_cols)
    store_gold(store, "fact_sales", gold.fact_columns(lines, customer_cols), ["order_year"])
    fact = read_fact(store)
    both = F.col("customer_key").isNotNull() & F.col("product_key").isNotNull()
    return (dims_c.agg(F.lit("dim_customers").alias("table_name"), F.count(F.lit(1)).alias("rows"),
                       F.countDistinct("customer_key").alias("distinct_keys"))
            .unionByName(dims_p.agg(F.lit("dim_products").alias("table_name"),
                                    F.count(F.lit(1)).alias("rows"),
                                    F.countDistinct("product_key").alias("distinct_keys")))
            .unionByName(fact.agg(F.lit("fact_sales").alias("table_name"),
                                  F.count(F.lit(1)).alias("rows"),
                                  F.count_if(both).cast("bigint").alias("distinct_keys"))))


def store_monthly_aggregate(wh: Warehouse, store: TableStore) -> DataFrame:
    """Refresh the gold tables and the monthly aggregate table together.

    The fact is stored with each line's customer country, found in the join that gives
    the customer key, so the aggregate does not join the customers to all lines again."""
    materialize_gold(wh, store, ("country",))
    store.write("gold", "agg_sales_monthly", reports.monthly_totals(store.read("gold", "fact_sales")))
    return store.read("gold", "agg_sales_monthly")


def export_typed(wh: Warehouse, store: TableStore) -> DataFrame:
    """Write the cleaned tables to ``typed`` tables with declared types and text
    widths, which later writes have to fit.  Rows with a text that is too long go
    whole to ``typed_rejects``, with the names of the columns at fault."""
    counts = []
    for name in RAW_TABLES:
        df = wh.silver(name)
        fields = [T.StructField(f.name, f.dataType, True, {"width": declared_width(name, f.name)})
                  if isinstance(f.dataType, T.StringType) else T.StructField(f.name, f.dataType) for f in df.schema.fields]
        at_fault = F.array_compact(F.array(*[F.when(F.length(f.name) > f.metadata["width"], F.lit(f.name))
                                             for f in fields if f.metadata]))
        marked = df.withColumn("too_long", at_fault)
        store.declare("typed", name, T.StructType(fields))
        counts.append((name, store.write("typed", name, marked.where(F.size("too_long") == 0).drop("too_long")),
                       store.write("typed_rejects", name, marked.where(F.size("too_long") > 0))))
    return wh.spark.createDataFrame(counts, "table_name string, rows bigint, rejected bigint")


def run_quality_checks(wh: Warehouse, store: TableStore) -> DataFrame:
    """Run the nineteen checks on their default inputs; each check's rows
    are stored for review, and one row per check reports how many it
    returned and whether it passed (profiles always pass).

    The cleaned tables and the star schema are first put in a folder of this run,
    so that each is built once and not again for every check that reads it."""
    layers = TableStore(wh.spark, scratch_path(wh.spark, "checked-layers"))
    for name in RAW_TABLES:
        layers.write("silver", name, wh.silver(name))
    built = StoredWarehouse(layers, wh.as_of)
    built.raw = wh.raw
    layers.write("gold", "dim_customers", gold.dim_customers(built.customers, built.demographics, built.locations))
    layers.write("gold", "dim_products", gold.dim_products(built.products, built.categories))
    store_gold(layers, "fact_sales", gold.fact_sales(built.sales, built.dim_products, built.dim_customers), ["order_year"])
    rows = []
    for name, df in checks.default_checks(built).items():
        n = store.write("checks", name, df)
        kind = "profile" if name in checks.PROFILE_CHECKS else "violation"
        rows.append((name, kind, n, kind == "profile" or n == 0))
    return wh.spark.createDataFrame(
        rows, "check_name string, kind string, violations bigint, passed boolean")


def shown_by_views(store: TableStore, stage: str) -> list[tuple[str, str, int, int | None]]:
    """Rows and sales amount of each gold view, as another session reads them by name."""
    other, found = store.spark.newSession(), []
    for name in GOLD_VIEWS:
        amount = F.sum(F.col("sales_amount").cast("bigint")) if name == "fact_sales" else F.lit(None)
        found.append((stage, name, *other.table(f"{store.views}gold_{name}").agg(F.count(F.lit(1)), amount).first()))
    return found


def publish_and_refresh(wh: Warehouse, lines: DataFrame, store: TableStore) -> DataFrame:
    """Store the cleaned tables, publish the gold views, then add delivered sales
    ``lines`` to cleaned sales.  Returns what the views show before and after."""
    for name in RAW_TABLES:
        store.write("silver", name, wh.silver(name))
    publish_gold_views(store)
    found = shown_by_views(store, "published")
    receive_sales_lines(lines, store, wh.as_of)
    cleaned = store.read("silver", "crm_sales_details")
    store_silver(store, "crm_sales_details", sales_with_increments(cleaned, store).drop("source_file"))
    found += shown_by_views(store, "refreshed")
    return wh.spark.createDataFrame(found, "stage string, view_name string, rows bigint, amount bigint")
