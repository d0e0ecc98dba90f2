"""The monthly store: catalog tables partitioned by ``(month, batch)``.

``month`` is the UTC ``yyyy_MM`` of ``ts``, so a month filter prunes whole
folders. ``batch`` labels one load or one micro-batch: writing with dynamic
partition overwrite replaces exactly the partitions of that label, so a retried
load or a replayed micro-batch leaves one copy. Readers drop both columns.

Spark does all file handling through the catalog: partitions are added and
dropped with ``ALTER TABLE``, emptied with ``TRUNCATE TABLE`` and written with
``INSERT OVERWRITE``. Column lengths are declared as ``VARCHAR`` and enforced by
Spark on every insert, so an over-long value fails the whole write job, and the
commit protocol leaves nothing of it behind.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.timefmt import as_timestamp, month_label
from obsflow.presets import LOG_LIMITS, TELEM_LIMITS
from obsflow.schema import LOG_COLUMNS, TELEM_COLUMNS
from obsflow.session import shared_root

INIT_BATCH = "init"


@dataclass(frozen=True)
class StoreKind:
    """Data columns of a store, in order, with their SQL types."""

    columns: tuple[tuple[str, str], ...]

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.columns)


def _kind(order: Sequence[str], limits: dict[str, int]) -> StoreKind:
    types = {"ts": "TIMESTAMP", "msg": "STRING"}
    cols = tuple((c, types.get(c) or f"VARCHAR({limits[c]})") for c in order)
    return StoreKind(cols)


TELEM_STORE = _kind(TELEM_COLUMNS, TELEM_LIMITS)
LOG_STORE = _kind(LOG_COLUMNS, LOG_LIMITS)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def new_batch_label(prefix: str = "load") -> str:
    """A fresh batch label."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def in_range(stored: DataFrame, start: str | dt.datetime, end: str | dt.datetime) -> DataFrame:
    """Rows with ``start <= ts <= end`` of a table with a ``month``, which prunes what is read."""
    low, high = as_timestamp(start), as_timestamp(end)
    return stored.where(F.col("month").between(month_label(low), month_label(high)) & F.col("ts").between(low, high))


class MonthlyStore:
    """A catalog table of event rows partitioned by month and batch label."""

    def __init__(self, spark: SparkSession, table: str, kind: StoreKind = TELEM_STORE):
        self.spark = spark
        self.table = table
        self.kind = kind

    # lifecycle -------------------------------------------------------------

    def create(self, replace: bool = True) -> MonthlyStore:
        """Create the table empty (dropping any previous one when ``replace``)."""
        if replace:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")
        cols = ", ".join(f"{n} {t}" for n, t in self.kind.columns)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({cols}, month STRING, batch STRING) "
                       f"USING parquet PARTITIONED BY (month, batch)")
        return self

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.table)

    # partitions ------------------------------------------------------------

    def partitions(self) -> list[tuple[str, str]]:
        """Every ``(month, batch)`` partition, from the catalog (metadata only)."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.table}").collect()
        out = []
        for row in rows:
            spec = dict(part.split("=", 1) for part in row[0].split("/"))
            out.append((spec["month"], spec["batch"]))
        return sorted(out)

    def months_of(self, batch: str) -> set[str]:
        """The months in which a batch label has a partition."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.table} PARTITION (batch={_quote(batch)})").collect()
        return {row[0].split("/")[0].removeprefix("month=") for row in rows}

    def batches_of(self, month: str) -> list[str]:
        """The batch labels under which a month has a partition."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.table} PARTITION (month={_quote(month)})").collect()
        return sorted(row[0].split("/")[1].removeprefix("batch=") for row in rows)

    def existing(self, months: Iterable[str]) -> list[str]:
        """Those of ``months`` that exist."""
        return [m for m in sorted(set(months))
                if self.spark.sql(f"SHOW PARTITIONS {self.table} PARTITION (month={_quote(m)})").take(1)]

    def months(self) -> list[str]:
        """The months that exist, sorted."""
        return sorted({m for m, _ in self.partitions()})

    def add_months(self, months: Iterable[str]) -> list[str]:
        """Create empty months that do not exist yet; returns those created."""
        existing = set(self.months())
        created = [m for m in sorted(set(months)) if m not in existing]
        if created:
            specs = " ".join(f"PARTITION (month={_quote(m)}, batch={_quote(INIT_BATCH)})" for m in created)
            self.spark.sql(f"ALTER TABLE {self.table} ADD IF NOT EXISTS {specs}")
        return created

    def drop_months(self, months: Iterable[str]) -> list[str]:
        """Drop months with their rows; returns the months that existed."""
        wanted = set(months)
        parts = [(m, b) for m, b in self.partitions() if m in wanted]
        for month, batch in parts:
            self.spark.sql(f"ALTER TABLE {self.table} DROP IF EXISTS "
                           f"PARTITION (month={_quote(month)}, batch={_quote(batch)})")
        return sorted({m for m, _ in parts})

    def drop_batches(self, month: str, batches: Iterable[str]) -> None:
        for batch in batches:
            self.spark.sql(f"ALTER TABLE {self.table} DROP IF EXISTS "
                           f"PARTITION (month={_quote(month)}, batch={_quote(batch)})")

    def truncate(self) -> None:
        """Remove every row and keep the month partitions."""
        self.spark.sql(f"TRUNCATE TABLE {self.table}")

    # reading ---------------------------------------------------------------

    def read(self, with_partition: bool = False) -> DataFrame:
        df = self.spark.table(self.table)
        if with_partition:
            return df
        return df.select(*self.kind.names)

    def read_with_month(self) -> DataFrame:
        return self.spark.table(self.table).select(*self.kind.names, "month")

    def scan_month(self, month: str) -> DataFrame:
        """One month, read through partition pruning."""
        return self.spark.table(self.table).where(F.col("month") == month).select(*self.kind.names)

    def scan_range(self, start: str | dt.datetime, end: str | dt.datetime) -> DataFrame:
        """Rows with ``start <= ts <= end``, reading only the months that overlap."""
        return in_range(self.spark.table(self.table), start, end).select(*self.kind.names)

    # writing ---------------------------------------------------------------

    def _rows(self, df: DataFrame, batch: str) -> DataFrame:
        cols = [F.col(c) for c in self.kind.names]
        return df.select(*cols, month_label(F.col("ts")).alias("month"), F.lit(batch).alias("batch"))

    def write(self, df: DataFrame, batch: str, on_missing: str = "create") -> str:
        """Write rows into the month of their ``ts`` under ``batch``; returns the label.

        Rows must have a ``ts``. ``on_missing`` says what happens to rows whose
        month does not exist yet: ``create`` it, ``skip`` the rows, or raise an
        ``error``. Writing the same label again replaces that label's rows only.
        """
        mode = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        if mode.lower() != "dynamic":
            raise RuntimeError("spark.sql.sources.partitionOverwriteMode must be 'dynamic' before a store write")
        rows = self._rows(df.where(F.col("ts").isNotNull()), batch)
        if on_missing != "create":
            existing = self.months()
            missing = ~F.col("month").isin(existing)
            if on_missing == "skip":
                rows = rows.where(~missing)
            elif on_missing == "error":
                if rows.where(missing).limit(1).count():
                    raise ValueError(f"rows fall in months missing from {self.table}")
            else:
                raise ValueError(f"unknown on_missing: {on_missing}")
        before = self.months_of(batch)
        rows.write.insertInto(self.table, overwrite=True)
        if before:  # a rerun may have rows for fewer months than the run it replaces
            written = {r[0] for r in rows.select("month").distinct().collect()}
            for month in sorted(before - written):
                self.spark.sql(f"TRUNCATE TABLE {self.table} PARTITION (month={_quote(month)}, batch={_quote(batch)})")
        return batch

    def append_batch(self, df: DataFrame, batch: str) -> None:
        """Write rows that already carry ``month`` under ``batch`` (replacing that label)."""
        cols = [F.col(c) for c in self.kind.names]
        df.select(*cols, F.col("month"), F.lit(batch).alias("batch")).write.insertInto(self.table, overwrite=True)

    # maintenance -----------------------------------------------------------

    def storage_profile(self) -> DataFrame:
        """Per month and batch label: files, bytes, rows and the first and last ``ts``; see ``storage_profile``."""
        return storage_profile(self.spark.table(self.table))

    def compact(self, months: Iterable[str], rows_per_file: int = 5_000_000) -> list[str]:
        """Rewrite months as few ``ts``-sorted files under one new label each.

        The old labels are recorded in a log table first, and so is the new label
        once it is completely written. A rerun after a failure writes the new label
        again from all old ones, or, where it is complete, only drops what is left
        of the old ones.
        """
        log = f"{self.table}__compaction"
        shared_root(self.spark)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {log} (old_batch STRING, new_batch STRING, month STRING) "
                       f"USING parquet PARTITIONED BY (month)")
        done = []
        for month in sorted(set(months)):
            recorded = self.spark.table(log).where(F.col("month") == month).collect()
            current = [b for m, b in self.partitions() if m == month]
            if recorded:
                new = recorded[0]["new_batch"]
                old = [r["old_batch"] for r in recorded if r["old_batch"] != new]
            else:
                if not current:
                    continue
                new = new_batch_label("compact")
                old = current
                plan = self.spark.createDataFrame([(b, new, month) for b in old],
                                                  "old_batch string, new_batch string, month string")
                plan.write.insertInto(log)
            still_old = [b for b in old if b in current]
            if still_old and not any(r["old_batch"] == new for r in recorded):
                rows = (self.spark.table(self.table)
                        .where((F.col("month") == month) & F.col("batch").isin(still_old))
                        .select(*self.kind.names, "month"))
                count = rows.count()
                files = max(1, -(-count // rows_per_file))
                # The hash parts the rows of one ts among files.
                spread = rows.repartitionByRange(files, "ts", F.xxhash64(*self.kind.names))
                self.append_batch(spread.sortWithinPartitions("ts").checkpoint(), new)
                complete = self.spark.createDataFrame([(new, new, month)], "old_batch string, new_batch string, month string")
                complete.write.insertInto(log)
            # A month without rows has no files under the new label; its partition keeps the month in existence.
            self.spark.sql(f"ALTER TABLE {self.table} ADD IF NOT EXISTS PARTITION (month={_quote(month)}, batch={_quote(new)})")
            self.drop_batches(month, [b for b in still_old if b != new])
            self.spark.sql(f"ALTER TABLE {log} DROP IF EXISTS PARTITION (month={_quote(month)})")
            done.append(month)
        return done


def storage_profile(stored: DataFrame) -> DataFrame:
    """Per month and batch label of a table just read: files, bytes, rows and the first and last ``ts``.

    Reads only ``ts``, the labels and the file metadata columns. Rows are aggregated per
    file first (map-side), then per label, so a month split into many small
    labels, the sign that it needs compacting, shows as many files. A file that holds several labels counts for each.
    """
    per_file = (stored.select("month", "batch", "ts", F.col("_metadata.file_path").alias("file"),
                              F.col("_metadata.file_size").alias("size"))
                .groupBy("month", "batch", "file", "size")
                .agg(F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    return (per_file.groupBy("month", "batch")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"), F.sum("rows").alias("rows"),
                 F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")))


def replace_partition(rows: DataFrame, table: str, **partition: str) -> None:
    """Write rows into one named partition in place of what it held; no other partition is listed or touched."""
    spec = ", ".join(f"{column}={_quote(value)}" for column, value in partition.items())
    rows.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT * FROM {{rows}}", rows=rows)


def write_side_table(df: DataFrame, table: str, batch: str) -> None:
    """Write rows set aside by a load into a table partitioned by ``batch``.

    The same label replaces its own rows, so a retried load leaves one copy.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        df.limit(0).withColumn("batch", F.lit(batch)).write.format("parquet").partitionBy("batch").saveAsTable(table)
    replace_partition(df, table, batch=batch)
