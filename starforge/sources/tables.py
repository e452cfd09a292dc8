"""Read the raw (bronze) tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.schemas import BRONZE


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table, read from ``<source_dir>/<name>.parquet`` with its
    declared column names and types (narrower stored types are widened).
    Only the columns a query uses are read, and its filters are pushed to
    the scan."""
    schema = BRONZE[name]
    df = spark.read.parquet(table_path(source_dir, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Any table of the source folder, as stored."""
    return spark.read.parquet(table_path(source_dir, name))
