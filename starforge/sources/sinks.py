"""Table sinks: full refresh into versioned Parquet tables, and audited loads.

A table lives in ``<root>/<layer>/<table>/``.  Each refresh writes a new
version folder; only after the write has finished is a commit marker added
under ``_commits/``, and readers use the newest committed version.  A failed
or killed write therefore never leaves a table empty or half-written, and
repeating a refresh replaces the rows instead of adding to them.  Old
versions are kept for rollback; nothing is deleted.
"""

from __future__ import annotations

import json
import time
import traceback
import uuid
from collections.abc import Callable, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.schemas import AUDIT_SCHEMA
from starforge.session import scratch_path


OPEN_FOLDERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FOLDERS = 16


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as written to the shared folder, for several later readers."""
    path = scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fitted(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """``df`` in the declared column order; other columns or types are an error at
    once, and a text longer than its width when the rows are written."""
    types = {f.name: f.dataType for f in df.schema.fields}
    if types != {f.name: f.dataType for f in declared.fields}:
        raise ValueError(f"{name} is declared as {declared.simpleString()}, not {df.schema.simpleString()}")

    def checked(field: T.StructField):
        c = F.col(field.name)
        if "width" not in field.metadata:
            return c
        return (F.when(F.length(c) > field.metadata["width"], F.raise_error(F.lit(f"{name}.{field.name}: text too long")))
                .otherwise(c).alias(field.name))
    return df.select(*[checked(f) for f in declared.fields])


@contextmanager
def unsorted_folders(spark: SparkSession):
    """Let tasks write to up to ``OPEN_FOLDERS`` partition folders at once.  By default a
    task sorts all its rows by folder first, which takes the more memory the more rows it has."""
    before = spark.conf.get(OPEN_FOLDERS_CONF)
    spark.conf.set(OPEN_FOLDERS_CONF, str(OPEN_FOLDERS))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FOLDERS_CONF, before)


class TableStore:
    """Versioned Parquet tables under one root folder (any Hadoop file system).

    ``views`` stands before the names of the catalog views that show its tables, so
    that several warehouses can share a catalog."""

    def __init__(self, spark: SparkSession, root: str, views: str = ""):
        self.spark, self.views = spark, views
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path_cls(self.root).getFileSystem(conf)
        self._io = jvm.org.apache.commons.io.IOUtils

    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _markers(self, layer: str, table: str, kind: str) -> list[str]:
        path = self._path_cls(f"{self.table_dir(layer, table)}/{kind}")
        if not self._fs.exists(path):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(path))

    def write_text(self, path: str, text: str) -> None:
        """Write a small new file below the root; an existing one is an error."""
        out = self._fs.create(self._path_cls(path), False)
        out.write(text.encode())
        out.close()

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._path_cls(path))
        try:
            return str(self._io.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def current_version(self, layer: str, table: str) -> str | None:
        commits = self._markers(layer, table, "_commits")
        return commits[-1] if commits else None

    def exists(self, layer: str, table: str) -> bool:
        return self.current_version(layer, table) is not None

    def read(self, layer: str, table: str) -> DataFrame:
        version = self.current_version(layer, table)
        if version is None:
            raise FileNotFoundError(f"no committed version of {layer}.{table} under {self.root}")
        return self.spark.read.parquet(f"{self.table_dir(layer, table)}/{version}")

    def declared(self, layer: str, table: str) -> T.StructType | None:
        """The schema that the table was last declared with, if any."""
        path = f"{self.table_dir(layer, table)}/_declared"
        newest = self._markers(layer, table, "_declared")[-1:]
        return T.StructType.fromJson(json.loads(self._read_text(f"{path}/{newest[0]}"))) if newest else None

    def write(self, layer: str, table: str, df: DataFrame,
              partition_by: Sequence[str] = ()) -> int:
        """Full refresh: write ``df`` as a new version, then commit it.

        A table with a declared schema refuses other columns, other types and
        longer text, and then stays as it was.  Returns the number of rows written,
        read from the written files' footers (no second pass over the data).
        """
        declared = self.declared(layer, table)
        if declared is not None:
            df = fitted(df, declared, f"{layer}.{table}")
        version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.table_dir(layer, table)}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with unsorted_folders(df.sparkSession):
            writer.parquet(path)
        rows = self.spark.read.schema(df.schema).parquet(path).count()
        self.write_text(f"{self.table_dir(layer, table)}/_commits/{version}", str(rows))
        return rows

    def declare(self, layer: str, table: str, schema: T.StructType) -> None:
        """Set the columns and types that later writes have to fit, and the longest
        text of a column where its metadata has a ``width``."""
        name = f"s{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        self.write_text(f"{self.table_dir(layer, table)}/_declared/{name}", schema.json())

    def recreate(self, layer: str, table: str, schema: T.StructType) -> None:
        """Start a table afresh as an empty version with a declared schema."""
        self.declare(layer, table, schema)
        self.write(layer, table, self.spark.createDataFrame([], schema))

    # Append-only tables keep each append in its own folder, <table>/data/chunk=<id>/.

    def chunks(self, layer: str, table: str) -> list[str]:
        """Committed chunks of an append-only table, oldest first."""
        return self._markers(layer, table, "_chunks")

    def append(self, layer: str, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Add the rows of ``df``; returns how many there were.

        A write that is killed is never committed, and readers ignore it.  Rows
        are added each time: a caller that may repeat an append leaves out the
        rows it stored before.
        """
        together = Append(self, layer, table)
        rows = together.add(layer, table, df, partition_by).count()
        if rows:
            together.commit()
        return rows

    def read_appended(self, layer: str, table: str, schema: T.StructType,
                      chunks: Sequence[str] | None = None) -> DataFrame:
        """All rows of an append-only table, or those of ``chunks``; none when there are none."""
        data = f"{self.table_dir(layer, table)}/data"
        paths = [f"{data}/chunk={chunk}" for chunk in (self.chunks(layer, table) if chunks is None else chunks)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", data).parquet(*paths)
                .select(*schema.fieldNames()))

    def chunks_since(self, leader: tuple[str, str], layer: str, table: str) -> dict[str, bool]:
        """Chunks that ``leader`` got after the newest version of a table was written, and
        whether each brought rows for that table too (see :class:`Append`)."""
        written = (self.current_version(layer, table) or "v")[1:].split("-")[0]
        marks = f"{self.table_dir(*leader)}/_chunks"
        return {chunk: f"{layer}/{table}" in self._read_text(f"{marks}/{chunk}").split("\n")
                for chunk in self.chunks(*leader) if chunk[1:].split("-")[0] > written}


class Append:
    """Rows for several tables that readers see from the same moment on.

    The rows of each table are written first.  The commit is a single marker of the
    leading table that names the others, so a run that is killed at any point has
    changed all of them or none.
    """

    def __init__(self, store: TableStore, layer: str, table: str):
        self.store, self.tables = store, []
        self.chunk = f"c{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        self.marker = f"{store.table_dir(layer, table)}/_chunks/{self.chunk}"

    def add(self, layer: str, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write rows for a table and return them as written."""
        path = f"{self.store.table_dir(layer, table)}/data/chunk={self.chunk}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with unsorted_folders(df.sparkSession):
            writer.parquet(path)
        self.tables.append(f"{layer}/{table}")
        return self.store.spark.read.schema(df.schema).parquet(path)

    def commit(self) -> None:
        self.store.write_text(self.marker, "\n".join(self.tables))


class BucketedTable:
    """A stored table split into hash buckets of a key, where a merge
    rewrites only the buckets it touches.

    Layout: ``<table>/data/bucket=<b>/gen=<g>/``; a generation is committed
    by a marker under ``_gens/`` listing its buckets, and a bucket's current
    rows are those of the newest committed generation holding it.  Readers
    select those (bucket, generation) pairs with a filter on partition
    columns, so older generations and uncommitted writes are never read.
    """

    def __init__(self, store: TableStore, layer: str, table: str, key: str, buckets: int = 64):
        self.store, self.layer, self.table, self.key, self.buckets = store, layer, table, key, buckets
        self.root = store.table_dir(layer, table)
        # the first generation holds every bucket, so a stored table keeps the count it began with
        for _, held in sorted(self._generations().items())[:1]:
            self.buckets = len(held)

    def bucket_of(self, col: str | None = None):
        return F.pmod(F.xxhash64(F.col(col or self.key)), F.lit(self.buckets)).cast("int")

    def _generations(self) -> dict[str, list[int]]:
        return {gen: [int(b) for b in self.store._read_text(f"{self.root}/_gens/{gen}").split(",") if b]
                for gen in self.store._markers(self.layer, self.table, "_gens")}

    def exists(self) -> bool:
        return bool(self._generations())

    def current(self, schema, buckets: Sequence[int] | None = None) -> DataFrame:
        """Current rows (of the given buckets only, when given)."""
        newest: dict[int, str] = {}
        for gen, held in sorted(self._generations().items()):
            for b in held:
                newest[b] = gen
        if buckets is not None:
            newest = {b: g for b, g in newest.items() if b in set(buckets)}
        if not newest:
            return self.store.spark.createDataFrame([], schema)
        wide = T.StructType(list(schema.fields) + [T.StructField("bucket", T.IntegerType()),
                                                  T.StructField("gen", T.StringType())])
        df = self.store.spark.read.schema(wide).parquet(f"{self.root}/data")
        pairs = [f"{b}/{g}" for b, g in sorted(newest.items())]
        return df.where(F.concat_ws("/", F.col("bucket").cast("string"), "gen").isin(pairs)) \
                 .select(*schema.fieldNames())

    def write_buckets(self, df: DataFrame, buckets: Sequence[int] | None = None) -> int:
        """Write ``df`` as the new content of ``buckets`` (all when None):
        buckets in the list but absent from ``df`` become empty."""
        gen = f"g{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        held = list(range(self.buckets)) if buckets is None else sorted(set(buckets))
        path = f"{self.root}/data"
        tagged = df.withColumn("bucket", self.bucket_of()).withColumn("gen", F.lit(gen))
        tagged.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket", "gen").parquet(path)
        self.store.write_text(f"{self.root}/_gens/{gen}", ",".join(str(b) for b in held))
        return len(held)


def full_refresh(store: TableStore, layer: str, table: str, df: DataFrame,
                 columns: Sequence[str] | None = None) -> int:
    """Replace all rows of a stored table, assigning columns by name (and
    in ``columns`` order when given).  Repeating it does not add rows."""
    return store.write(layer, table, df.select(*columns) if columns else df)


def publish_view(store: TableStore, layer: str, table: str, name: str, columns: Sequence[str] | None = None) -> None:
    """Create or replace the catalog view ``name`` over the newest version of a
    stored table.  Every session of the catalog sees it; with a metastore it
    outlasts the application."""
    path = f"{store.table_dir(layer, table)}/{store.current_version(layer, table)}".replace("`", "``")
    chosen = ", ".join(f"`{c}`" for c in columns) if columns else "*"
    store.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {chosen} FROM parquet.`{path}`")


class RunLog:
    """What the steps of one run of a job did, written as each step ends, so
    that a killed run can be resumed from what it finished."""

    SCHEMA = T.StructType([*AUDIT_SCHEMA.fields, T.StructField("error", T.StringType())])

    def __init__(self, store: TableStore, job: str):
        self.store, self.job, self.rows = store, job, 0
        self.path = f"{store.table_dir('audit', job)}/runs/r{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        store._fs.mkdirs(store._path_cls(self.path))

    def add(self, row: tuple, error: str | None = None) -> None:
        record = dict(zip(self.SCHEMA.fieldNames(), (*row, error)))
        self.store.write_text(f"{self.path}/{self.rows:04d}.json", json.dumps(record))
        self.rows += 1

    @classmethod
    def newest(cls, store: TableStore, job: str) -> DataFrame:
        """The steps of the newest run, finished or not; its last row, of layer
        ``batch``, has the duration of the whole run and is missing if it was killed."""
        runs = store._markers("audit", job, "runs")
        if not runs:
            raise FileNotFoundError(f"no run of {job} is recorded under {store.root}")
        return store.spark.read.schema(cls.SCHEMA).json(f"{store.table_dir('audit', job)}/runs/{runs[-1]}")


@dataclass
class Step:
    """One audited step: ``run`` does the work and returns the row count."""

    layer: str
    table_name: str
    run: Callable[[], int]


def run_steps(spark: SparkSession, steps: Sequence[Step], on_error: str = "report",
              kept: dict[tuple[str, str], int] | None = None,
              skip: set[tuple[str, str]] | None = None, log: RunLog | None = None) -> DataFrame:
    """Run steps in order, timing each; stop at the first failure.

    Returns one audit row per step: status ``ok``, ``failed`` (the first
    failing step), ``skipped`` (every later step) or ``kept`` (a step in
    ``kept`` taken from an earlier run with its row count); steps in
    ``skip`` are recorded as skipped without running.  With
    ``on_error="raise"`` the failure is raised after the audit is built.
    ``log`` gets each row as its step ends, the text of a failure, and the
    duration of the whole run.
    """
    rows = []
    begun = time.perf_counter()

    def ended(*row, error: BaseException | None = None) -> None:
        rows.append(row)
        if log is not None:
            log.add(row, error and f"{type(error).__name__}: {error}")

    failure: BaseException | None = None
    for step in steps:
        key = (step.layer, step.table_name)
        if failure is not None or (skip is not None and key in skip):
            ended(*key, "skipped", None, 0.0)
            continue
        if kept is not None and key in kept:
            ended(*key, "kept", int(kept[key]), 0.0)
            continue
        start = time.perf_counter()
        try:
            n = step.run()
        except Exception as exc:  # the audit records any failure of a step
            failure = exc
            ended(*key, "failed", None, time.perf_counter() - start, error=exc)
            traceback.print_exc()
        else:
            ended(*key, "ok", int(n), time.perf_counter() - start)
    if log is not None:
        log.add(("batch", log.job, "failed" if failure else "ok", None, time.perf_counter() - begun))
    audit = spark.createDataFrame(rows, AUDIT_SCHEMA)
    if failure is not None and on_error == "raise":
        raise failure
    return audit
