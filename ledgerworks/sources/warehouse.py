"""Warehouse tables in the session catalog, and the write policies of the jobs.

Layers are catalog databases (``ds`` detail, ``dm`` marts, ``logs`` audit,
``rd`` raw deals) whose tables are Parquet folders under one root. Parquet
has no row-level UPDATE or DELETE, so every job computes the new state as a
DataFrame and writes it with one of these policies:

* ``append`` - add rows, no key check;
* ``replace_slices`` - rewrite whole partitions (a day or a report period)
  with dynamic partition overwrite: a failed write leaves the old slices in
  place, and requested slices that came out empty are cleared;
* ``full_refresh`` / ``upsert`` - the new state becomes a new version of the
  table, in a folder of its own. The catalog is pointed to it once it is
  complete, so a writer that stops at any moment leaves a whole table behind,
  and running readers keep the version they began with.

Each job run appends a start and an end event to ``logs.log_table``.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import functools
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.operators.merge import update_from, upsert_frame
from ledgerworks.schemas import ALL_TABLES, LOG_TABLE, TableSpec
from ledgerworks.session import checkpoint_root, checkpointed, matching_paths

LAYERS = ("ds", "dm", "logs", "rd")


def bucket_of(col, buckets: int):
    """Hash bucket of a key, stable across runs and engines' partitioning."""
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def _typed(spec: TableSpec, column: str, text: str):
    data_type = spec.schema[column].dataType.simpleString()
    if text == "__HIVE_DEFAULT_PARTITION__":
        return None
    if data_type == "date":
        return dt.date.fromisoformat(text)
    if data_type in ("int", "bigint"):
        return int(text)
    return text


def _partition_filter(spec: TableSpec, values: list[tuple]):
    """Rows in any of the given partitions (a disjunction the scan prunes on)."""
    conds = []
    for tup in values:
        parts = [F.col(c).isNull() if v is None else (F.col(c) == F.lit(v)) for c, v in zip(spec.partition_by, tup)]
        conds.append(functools.reduce(lambda a, b: a & b, parts))
    return functools.reduce(lambda a, b: a | b, conds)


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("'", "''") + "'"


@contextlib.contextmanager
def _session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


class Warehouse:
    """A set of typed tables under ``root``, registered in the session catalog.

    ``prefix`` is prepended to the layer names so that several warehouses can
    live in one session (for example one per test or per scratch run).
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "",
                 specs: Iterable[TableSpec] = ALL_TABLES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.specs = {s.name: s for s in specs}
        self._ready: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse in the shared checkpoint folder.

        Tables are created on first use.
        """
        tag = uuid.uuid4().hex[:10]
        return cls(spark, f"{checkpoint_root(spark)}/{label}-{tag}", prefix=f"{label}_{tag}_")

    # -- names -------------------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, spec: TableSpec | str) -> str:
        spec = self.specs[spec] if isinstance(spec, str) else spec
        return f"`{self.database(spec.layer)}`.`{spec.name}`"

    def location(self, spec: TableSpec, version: int = 0) -> str:
        """The folder of a table's version; the first has no number."""
        return f"{self.root}/{spec.layer}/{spec.name}" + (f".v{version:06d}" if version else "")

    def versions(self, spec: TableSpec, complete: bool = True) -> list[int]:
        """Versions that replaced the table since its first one, oldest first.

        A version counts as complete once Spark has marked its write as successful.
        """
        found = matching_paths(self.spark, f"{self.location(spec)}.v*" + ("/_SUCCESS" if complete else ""))
        return sorted(int(re.findall(r"\.v(\d+)", path)[-1]) for path in found)

    def table(self, spec: TableSpec | str) -> DataFrame:
        """The stored rows, columns in declared order (the table is created if missing)."""
        spec = self.ensure(spec)
        # Writes may come from another session sharing this catalog (a
        # streaming micro-batch), so drop any cached file listing first.
        self.spark.catalog.refreshTable(self.name(spec))
        return self.spark.table(self.name(spec)).select(*spec.columns)

    def stored(self, spec: TableSpec | str) -> DataFrame:
        """The stored rows with every stored column, derived bucket columns included."""
        spec = self.ensure(spec)
        self.spark.catalog.refreshTable(self.name(spec))
        return self.spark.table(self.name(spec))

    def ensure(self, spec: TableSpec | str) -> TableSpec:
        spec = self.specs[spec] if isinstance(spec, str) else spec
        if spec.name not in self._ready:
            self.create_tables([spec])
        return spec

    # -- creation (create_warehouse_tables) ---------------------------------
    def create_tables(self, specs: Iterable[TableSpec] | None = None) -> list[str]:
        """Create the layers and every missing table with its declared schema.

        Existing data under the table folders is picked up again, including
        its partitions, so reopening a warehouse in a new session is the
        same call.
        """
        created = []
        specs = list(specs or self.specs.values())
        for layer in sorted({s.layer for s in specs}):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` "
                           f"LOCATION '{self.root}/{layer}'")
        for spec in specs:
            self.specs.setdefault(spec.name, spec)
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
            part = f" PARTITIONED BY ({', '.join(spec.partition_by)})" if spec.partition_by else ""
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(spec)} ({cols}) USING parquet{part} "
                           f"LOCATION '{self.location(spec, max(self.versions(spec), default=0))}'")
            if spec.partition_by:
                self._recover_partitions(spec)
            self._ready.add(spec.name)
            created.append(self.name(spec))
        return created

    def _recover_partitions(self, spec: TableSpec) -> None:
        """Register partitions already stored under the table folder (none for a new table)."""
        try:
            self.spark.sql(f"ALTER TABLE {self.name(spec)} RECOVER PARTITIONS")
        except Exception as exc:  # a new table has no folder yet
            if "does not exist" not in str(exc):
                raise

    # -- writes --------------------------------------------------------------
    def _ordered(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Columns in stored order (partition columns last), cast to the declared types."""
        self.ensure(spec)
        missing = [c for c in spec.columns if c not in df.columns]
        if missing:
            raise ValueError(f"{spec.name}: missing columns {missing}")
        if spec.bucket and spec.bucket[0] not in df.columns:
            df = df.withColumn(spec.bucket[0], bucket_of(F.col(spec.bucket[1]), spec.bucket[2]))
        fields = ([f for f in spec.schema.fields if f.name not in spec.partition_by]
                  + [spec.schema[c] for c in spec.partition_by])
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        rows = self._ordered(spec, df)
        if spec.bucket:  # or each task would write a file to each bucket
            rows = rows.hint("rebalance", *spec.partition_by)
        rows.write.insertInto(self.name(spec), overwrite=False)

    def staged(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` under the warehouse's staging folder and cut its lineage.

        For rows that several steps read, or that are appended to a table they
        are computed from. They come back in the warehouse's own session, since
        a stream's batches belong to another one.
        """
        folder = f"{self.root}/_staging/{uuid.uuid4().hex}"
        return self.spark.read.schema(checkpointed(df, folder).schema).parquet(folder)

    def replace_slices(self, spec: TableSpec, df: DataFrame, slices: Iterable[tuple] | None = None,
                       gather: bool = True) -> None:
        """Replace whole partitions of ``spec`` by the rows of ``df``.

        ``slices`` lists the partition values the run is responsible for, as
        tuples in ``spec.partition_by`` order or prefixes of them (a day of a
        table partitioned by day and bucket). Every stored partition under a
        requested slice that gets no new rows is cleared, so a rerun never
        leaves stale or doubled rows. Partitions are written with dynamic
        overwrite: new files take the place of old ones once all are complete,
        so a failed write leaves the previous partitions, and ``df`` may be
        computed from them.

        The rows of a partition are gathered first, to be stored in few files.
        Without ``gather`` they stay where they are, and each task writes a file
        to each partition it has rows for: that suits large slices, whose rows
        cost more to move than some more files do.
        """
        if not spec.partition_by:
            raise ValueError(f"{spec.name} is not partitioned")
        rows = self._ordered(spec, df)
        if gather or spec.bucket:  # tasks have rows for every bucket of every day
            rows = rows.hint("rebalance", *spec.partition_by)
        requested = set(slices or ())
        before = self._files(spec) if requested else set()
        # A stream's batches belong to a session of their own.
        with _session_conf(rows.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            rows.write.insertInto(self.name(spec), overwrite=True)
        if not requested:
            return
        # A partition that still has a file from before got no new rows.
        kept = {self._slice_of(spec, path) for path in before & self._files(spec)} if before else set()
        stale = {part for part in kept if any(part[:len(r)] == r for r in requested)}
        stale |= {r for r in requested if len(r) == len(spec.partition_by)} - set(self.partitions(spec))
        for values in sorted(stale):
            self._clear_slice(spec, values)

    def _files(self, spec: TableSpec) -> set[str]:
        """Paths of all files that the table's partitions hold now."""
        return set(self.stored(spec).inputFiles())

    def _slice_of(self, spec: TableSpec, path: str) -> tuple:
        """The partition values that the path of a stored file names."""
        return self._values(spec, unquote(path).split("/")[-1 - len(spec.partition_by):-1])

    def _values(self, spec: TableSpec, named: list[str]) -> tuple:
        """Typed partition values from texts like ``column=value``."""
        values = dict(item.split("=", 1) for item in named)
        return tuple(_typed(spec, c, values[c]) for c in spec.partition_by)

    def partitions(self, spec: TableSpec) -> list[tuple]:
        """Stored partitions of a table from the catalog, as typed value tuples."""
        shown = self.spark.sql(f"SHOW PARTITIONS {self.name(spec)}").collect()
        return [self._values(spec, text.split("/")) for (text,) in shown]

    def _clear_slice(self, spec: TableSpec, values: tuple) -> None:
        part = ", ".join(f"{c}={_sql_literal(v)}" for c, v in zip(spec.partition_by, values))
        data = [f for f in spec.schema.fields if f.name not in spec.partition_by]
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data)
        with _session_conf(self.spark, "spark.sql.sources.partitionOverwriteMode", "static"):
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(spec)} PARTITION ({part}) "
                           f"SELECT {nulls} FROM (SELECT 1) WHERE false")

    def slices(self, spec: TableSpec, depth: int = 1) -> set[tuple]:
        """Stored partition values, cut to their first ``depth`` columns."""
        return {p[:depth] for p in self.partitions(spec)}

    def full_refresh(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Replace all rows by those of ``df``, which may be computed from the table itself; returns them as stored.

        The rows are written once, as a new version. Earlier versions stay for
        readers that still use them, until the operator's retention policy
        clears them. Two writers at a time can't both make the next version:
        the slower one fails and leaves the table to the other.
        """
        if spec.partition_by:
            self.replace_slices(spec, df, self.partitions(self.ensure(spec)))
            return self.table(spec)
        rows = self._ordered(spec, df)
        folder = self.location(spec, max(self.versions(spec, complete=False), default=0) + 1)
        rows.write.mode("errorifexists").parquet(folder)
        self._switch(spec, folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def _switch(self, spec: TableSpec, folder: str) -> None:
        """Point the catalog to a complete version; the only step that readers notice."""
        self.spark.sql(f"ALTER TABLE {self.name(spec)} SET LOCATION '{folder}'")

    def upsert(self, spec: TableSpec, batch: DataFrame) -> DataFrame:
        """Insert batch rows; a batch row replaces every column of the stored row with its key.

        When the table is partitioned by part of its key, only the partitions
        the batch touches are read and rewritten (a daily snapshot rewrites
        one day); otherwise the new state becomes the table's next version.
        """
        keys = list(spec.key)
        if spec.partition_by and set(spec.partition_by) <= set(keys):
            rows = self.staged(self._ordered(spec, batch)).select(*spec.columns)
            touched = [tuple(r) for r in rows.select(*spec.partition_by).distinct().collect()]
            if not touched:
                return rows
            stored = self.table(spec).where(_partition_filter(spec, touched))
            self.replace_slices(spec, upsert_frame(stored, rows, keys), touched)
            return self.table(spec).where(_partition_filter(spec, touched))
        new_state = upsert_frame(self.table(spec), self._ordered(spec, batch).select(*spec.columns), keys)
        return self.full_refresh(spec, new_state)

    # -- buckets ---------------------------------------------------------------
    def buckets_of(self, spec: TableSpec, rows: DataFrame) -> list[int]:
        """The buckets of a table that ``rows`` fall into."""
        _, source, count = spec.bucket
        return sorted(r[0] for r in rows.select(bucket_of(F.col(source), count)).distinct().collect())

    def in_buckets(self, spec: TableSpec, buckets: list[int]) -> DataFrame:
        """The stored rows of some buckets; the scan skips the others."""
        return self.stored(spec).where(F.col(spec.bucket[0]).isin(buckets)).select(*spec.columns)

    def update(self, spec: TableSpec, corrections: DataFrame, columns: list[str]) -> None:
        """Set ``columns`` of the stored rows whose key ``corrections`` holds, nulls included; other rows stay.

        Only the buckets with such keys are read and rewritten. Keys that the
        table lacks change nothing; one that is listed twice stops the update
        before it writes.
        """
        keys = list(spec.key)
        listed = self.staged(corrections.select(*keys, *columns))
        buckets = self.buckets_of(spec, listed)
        if not buckets:
            return
        stored = self.in_buckets(spec, buckets)
        changed = update_from(stored.join(listed.select(*keys).distinct(), keys, "left_semi"), listed, keys, columns)
        kept = stored.join(listed, keys, "left_anti")
        self.replace_slices(spec, kept.unionByName(changed), [(b,) for b in buckets])

    # -- run log ---------------------------------------------------------------
    def log_event(self, run_id: str, event: str, action: str, table: str, query_text: str | None = None,
                  slice_start=None, slice_end=None) -> None:
        row = self.spark.range(1).select(
            F.lit(run_id).alias("id"), F.lit(event).alias("event"), F.current_timestamp().alias("event_time"),
            F.expr("current_user()").alias("username"), F.lit(query_text).cast("string").alias("query_text"),
            F.lit(self.root).alias("database"), F.lit(action).alias("action"), F.lit(table).alias("table"),
            F.lit(slice_start).cast("date").alias("slice_start"), F.lit(slice_end).cast("date").alias("slice_end"))
        self.append(LOG_TABLE, row)

    @contextlib.contextmanager
    def logged_run(self, action: str, table: str, query_text: str | None = None,
                   slice_start=None, slice_end=None) -> Iterator[str]:
        """Log a start event, run the block, then log an end event (only on success).

        The end events double as a progress journal for jobs that are restarted.
        """
        run_id = uuid.uuid4().hex
        self.log_event(run_id, "start", action, table, query_text, slice_start, slice_end)
        yield run_id
        self.log_event(run_id, "end", action, table, query_text, slice_start, slice_end)
