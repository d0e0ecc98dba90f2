"""Retention without loss: expired months go to an archive before they are dropped.

The archive is a table partitioned by stored table, month and run. A journal table makes each run safe to
repeat after a stop at any point:

1. The run's name is noted, and then the month is copied under that name; a repeat copies it again, over the first attempt.
2. The copy is read back. When the rows of every load label are there with their multiplicity, the labels and their
   digests are noted. From now on the archive holds the truth, and a repeat doesn't copy again.
3. Each noted label is dropped from the store, unless rows came to it since; these stay for another round.
4. The month leaves the catalog, and its notes go last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.operators.multiset import fingerprints
from obsflow.plans.rollover import MonthCatalog, plan_rollover
from obsflow.session import shared_root
from obsflow.sources.store import MonthlyStore, new_batch_label, replace_partition

COLUMNS = ("ts", "device", "ec", "msg", "batch")


class Archive:
    """An archive table ``name`` and its journal ``name__journal``."""

    def __init__(self, catalog: MonthCatalog, name: str):
        self.catalog, self.spark, self.name, self.journal = catalog, catalog.spark, name, f"{name}__journal"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (ts TIMESTAMP, device STRING, ec STRING, msg STRING, batch STRING, "
                       "table_name STRING, month STRING, run STRING) USING parquet PARTITIONED BY (table_name, month, run)")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.journal} (run STRING, batch STRING, row_count BIGINT, digest STRING, "
                       "table_name STRING, month STRING, step STRING) USING parquet PARTITIONED BY (table_name, month, step)")

    def read(self) -> DataFrame:
        """Every archived row, as it was stored."""
        return self.spark.table(self.name).select("table_name", "ts", "device", "ec", "msg", "month", "batch")

    def noted(self, table: str, month: str, step: str) -> list:
        here = (F.col("table_name") == table) & (F.col("month") == month) & (F.col("step") == step)
        return self.spark.table(self.journal).where(here).collect()

    def note(self, rows: DataFrame, table: str, month: str, step: str) -> None:
        replace_partition(rows.select("run", "batch", "row_count", "digest").coalesce(1), self.journal,
                          table_name=table, month=month, step=step)

    def copy(self, store: MonthlyStore, table: str, month: str) -> list:
        """Copy a month, check the copy, and return the noted labels."""
        started = self.noted(table, month, "started")
        run = started[0].run if started else new_batch_label("archive")
        self.note(self.spark.createDataFrame([(run, None, None, None)], "run string, batch string, row_count long, digest string"),
                  table, month, "started")
        stored = store.read(with_partition=True).where(F.col("month") == month).select(*COLUMNS)
        replace_partition(stored, self.name, table_name=table, month=month, run=run)
        kept = self.spark.table(self.name).where(
            (F.col("table_name") == table) & (F.col("month") == month) & (F.col("run") == run))
        want, got = ({r.batch: r for r in fingerprints(rows, COLUMNS, ["batch"]).collect()} for rows in (stored, kept))
        if want != got:
            raise RuntimeError(f"the archive of {table} {month} differs from the store; nothing was dropped")
        empty = [(run, batch, 0, "") for batch in store.batches_of(month) if batch not in got]
        noted = [(run, r.batch, r.row_count, r.digest) for r in got.values()] + empty
        self.note(self.spark.createDataFrame(noted, "run string, batch string, row_count long, digest string"), table, month, "checked")
        return self.noted(table, month, "checked")

    def archive_month(self, table: str, month: str) -> None:
        """Move a month of one stored table to the archive; rows that arrive meanwhile are moved in another round."""
        store = self.catalog.stores[table]
        while True:
            checked = self.noted(table, month, "checked")
            if not checked and store.existing([month]):
                checked = self.copy(store, table, month)
            left = store.read(with_partition=True).where(F.col("month") == month)
            now = {r.batch: (r.row_count, r.digest) for r in fingerprints(left, COLUMNS, ["batch"]).collect()}
            store.drop_batches(month, [r.batch for r in checked if now.get(r.batch, (0, "")) == (r.row_count, r.digest)
                                       or r.batch not in now])
            if store.existing([month]):
                self.forget(table, month)
                continue
            self.catalog.unlist(table, month)
            self.forget(table, month)
            return

    def forget(self, table: str, month: str) -> None:
        # The note of a checked copy goes last: without it, a repeat would write over that copy.
        specs = ", ".join(f"PARTITION (table_name='{table}', month='{month}', step='{step}')" for step in ("started", "checked"))
        self.spark.sql(f"ALTER TABLE {self.journal} DROP IF EXISTS {specs}")

    def archive_expired(self, as_of: str | dt.date, age: int = 2) -> None:
        """Archive and drop, in every stored table, the month that lies ``age`` months before ``as_of``."""
        shared_root(self.spark)
        listed = {tuple(r) for r in self.catalog.read().select("table_name", "month").distinct().collect()}
        for table, month in {tuple(r) for r in self.spark.table(self.journal).select("table_name", "month").distinct().collect()} - listed:
            self.forget(table, month)  # a run that stopped after its last month had left the catalog
        expired = plan_rollover(self.catalog.read(), as_of, age).where(F.col("action") == "dropped").collect()
        for row in expired:  # one row for each stored table
            self.archive_month(row.table_name, row.month)
