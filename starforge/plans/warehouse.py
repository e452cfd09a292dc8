"""One warehouse run over a source folder: each layer is built lazily, once.

The class only composes DataFrames; nothing is computed until a result is
written or collected, except the dense-key checkpoints of the dimensions.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starforge import EXTRACT_CUTOFF
from starforge.plans import gold, silver
from starforge.sources.tables import read_parquet, read_raw


class Warehouse:
    """Layers of one run: ``raw(name)``, ``silver(name)`` and the gold tables.

    ``as_of`` is the single run time used for load stamps and date rules.
    """

    def __init__(self, spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self._raw: dict[str, DataFrame] = {}
        self._silver: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.source_dir, name)
        return self._raw[name]

    def table(self, name: str) -> DataFrame:
        """Any other table of the source folder, as stored."""
        return read_parquet(self.spark, self.source_dir, name)

    def silver(self, name: str) -> DataFrame:
        if name not in self._silver:
            self._silver[name] = silver.SILVER_STEPS[name](self.raw(name), self.as_of)
        return self._silver[name]

    @property
    def customers(self) -> DataFrame:
        return self.silver("crm_cust_info")

    @property
    def products(self) -> DataFrame:
        return self.silver("crm_prd_info")

    @property
    def sales(self) -> DataFrame:
        return self.silver("crm_sales_details")

    @property
    def demographics(self) -> DataFrame:
        return self.silver("erp_cust_az12")

    @property
    def locations(self) -> DataFrame:
        return self.silver("erp_loc_a101")

    @property
    def categories(self) -> DataFrame:
        return self.silver("erp_px_cat_g1v2")

    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.customers, self.demographics, self.locations)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.products, self.categories)

    @cached_property
    def fact_lines(self) -> DataFrame:
        """Fact rows that still carry the silver natural keys."""
        return gold.fact_lines(self.sales, self.dim_products, self.dim_customers)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_columns(self.fact_lines)

    def fact_with(self, product_cols: tuple[str, ...] = (),
                  customer_cols: tuple[str, ...] = ()) -> DataFrame:
        """The fact carrying the named dimension attributes, looked up in the
        same joins that assign the surrogate keys."""
        lines = gold.fact_lines(self.sales, self.dim_products, self.dim_customers,
                                tuple(product_cols), tuple(customer_cols))
        return gold.fact_columns(lines, tuple(product_cols) + tuple(customer_cols))
