"""Compaction of a monthly store while others read it.

A month's rows lie under load labels, and compaction puts them under a new one. Readers that go through ``QuietStore.read`` leave out
hidden labels: the new one until it is complete, then the old ones. What is hidden is noted in versions, each a new partition
of a small table, so readers see one version or the next, and never a mixture. Labels of new loads are never hidden.

The old files stay until ``clean`` drops them, so that reads which began before the change can finish; call it when these have ended.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.operators.multiset import fingerprints
from obsflow.session import shared_root
from obsflow.sources.store import MonthlyStore, new_batch_label, replace_partition

NOTE = "step string, role string, batch string"


class QuietStore:
    """A monthly store with a table ``<store>__versions`` of what readers leave out."""

    def __init__(self, store: MonthlyStore):
        self.store, self.spark, self.versions = store, store.spark, f"{store.table}__versions"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.versions} (step STRING, role STRING, batch STRING, month STRING, version STRING) "
                       "USING parquet PARTITIONED BY (month, version)")

    def latest(self) -> dict[str, tuple[int, str, dict[str, list[str]]]]:
        """For each month its last version: number, step, and labels by role."""
        found: dict[str, tuple[int, str, dict[str, list[str]]]] = {}
        for row in self.spark.table(self.versions).orderBy("month", "version").collect():  # a few rows for each compaction
            if row.month not in found or found[row.month][0] != int(row.version):
                found[row.month] = int(row.version), row.step, {"old": [], "new": []}
            found[row.month][2][row.role].append(row.batch)
        return found

    def note(self, month: str, step: str, old: list[str], new: str) -> None:
        number = self.latest().get(month, (0, "", {}))[0] + 1
        rows = [(step, "old", batch) for batch in old] + [(step, "new", new)]
        replace_partition(self.spark.createDataFrame(rows, NOTE).coalesce(1), self.versions, month=month, version=f"{number:09d}")
        for earlier in range(max(number - 3, 1), number - 1):  # readers may still look at the version before
            self.spark.sql(f"ALTER TABLE {self.versions} DROP IF EXISTS PARTITION (month='{month}', version='{earlier:09d}')")

    def read(self) -> DataFrame:
        """The store's rows as of now with their month and label, each once, however late they are read."""
        latest, visible = self.latest(), {}
        for month, batch in self.store.partitions():
            _, step, labels = latest.get(month, (0, "", {"old": [], "new": []}))
            if batch not in (labels["new"] if step == "writing" else labels["old"]):
                visible.setdefault(month, []).append(batch)
        chosen = [(F.col("month") == month) & F.col("batch").isin(batches) for month, batches in visible.items()]
        return self.store.read(with_partition=True).where(reduce(or_, chosen, F.lit(False)))

    def write(self, month: str, rows_per_file: int = 5_000_000) -> None:
        """Write the month's rows under a new, hidden label, sorted by time; after a stop, write them again."""
        _, step, labels = self.latest().get(month, (0, "", {}))
        if step == "switched":
            return
        new = labels["new"][0] if step == "writing" else new_batch_label("compact")
        old = [batch for batch in self.store.batches_of(month) if batch != new]
        self.note(month, "writing", old, new)
        rows = self.store.read(with_partition=True).where((F.col("month") == month) & F.col("batch").isin(old))
        files = max(1, -(-rows.count() // rows_per_file))
        spread = rows.repartitionByRange(files, "ts", F.xxhash64(*self.store.kind.names)).sortWithinPartitions("ts")
        replace_partition(spread.select(*self.store.kind.names).checkpoint(), self.store.table, month=month, batch=new)

    def switch(self, month: str) -> None:
        """Show the new label in place of the old ones, once it holds the same rows with their multiplicity."""
        _, step, labels = self.latest()[month]
        if step != "writing":
            return
        rows = self.store.read(with_partition=True).where(F.col("month") == month)
        old, new = (fingerprints(rows.where(F.col("batch").isin(labels[role])), self.store.kind.names).first() for role in ("old", "new"))
        if old != new:
            raise RuntimeError(f"rows of {month} changed while they were compacted; compact the month again")
        self.note(month, "switched", labels["old"], labels["new"][0])

    def clean(self, month: str) -> None:
        """Drop the old labels' files. Reads that began before the change must have ended."""
        _, step, labels = self.latest()[month]
        if step == "switched":
            self.store.drop_batches(month, labels["old"])
            self.note(month, "done", [], labels["new"][0])

    def compact(self, months: Iterable[str]) -> None:
        """All three steps for each month, or those that a stopped run has left."""
        shared_root(self.spark)
        for month in sorted(set(months)):
            for step in (self.write, self.switch, self.clean):
                step(month)
