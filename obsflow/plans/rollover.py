"""Monthly partition routine: retention, pre-creation and the month catalog.

The month catalog lists, per stored table, the months that exist. The routine
is planned as a DataFrame over the catalog (which months to drop, which to
create, per table) and then applied: dropped months lose their rows through
``ALTER TABLE .. DROP PARTITION`` on their own table only, created months are
added as empty partitions, and the catalog table is rewritten. The catalog has
one row per table and month, so it stays small whatever the data volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.timefmt import add_month_key, month_bounds, month_key
from obsflow.sources.store import MonthlyStore

ACTIONS_SCHEMA = "table_name string, month string, action string"


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)[:10])


def plan_rollover(catalog: DataFrame, as_of: str | dt.date, age: int = 2, ahead: int = 1,
                  catch_up: bool = False) -> DataFrame:
    """Actions ``(table_name, month, action)`` for one run, each table on its own.

    Drops month ``M - age`` when listed (every listed month up to it with
    ``catch_up``), then creates months ``M .. M + ahead`` when not listed.
    """
    current = month_key(_as_date(as_of))
    expired = add_month_key(current, -age)
    listed = catalog.select("table_name", "month").distinct()
    old = F.col("month") <= expired if catch_up else F.col("month") == expired
    drops = listed.where(old).withColumn("action", F.lit("dropped"))
    wanted_months = [add_month_key(current, k) for k in range(ahead + 1)]
    wanted = listed.select("table_name").distinct().select(
        "table_name", F.explode(F.array(*[F.lit(m) for m in wanted_months])).alias("month"))
    creates = wanted.join(listed, ["table_name", "month"], "left_anti").withColumn("action", F.lit("created"))
    return drops.unionByName(creates)


def catalog_rows(actions: DataFrame, created: str | dt.date) -> DataFrame:
    """Catalog rows for created months: bounds of the month and the creation time."""
    start = F.to_timestamp(F.concat(F.regexp_replace("month", "_", "-"), F.lit("-01")))
    return actions.where(F.col("action") == "created").select(
        "table_name", "month",
        F.concat(F.col("table_name"), F.lit("_"), F.col("month")).alias("partition_name"),
        start.alias("range_start"), F.add_months(start, 1).cast("timestamp").alias("range_end"),
        F.lit(str(_as_date(created))).cast("timestamp").alias("created"))


def apply_to_catalog(catalog: DataFrame, actions: DataFrame, as_of: str | dt.date) -> DataFrame:
    """The catalog after the actions: dropped pairs removed, created pairs added."""
    dropped = actions.where(F.col("action") == "dropped").select("table_name", "month")
    kept = catalog.join(dropped, ["table_name", "month"], "left_anti")
    return kept.unionByName(catalog_rows(actions, as_of).select(*catalog.columns))


class MonthCatalog:
    """A catalog table of months plus the stores whose months it lists."""

    def __init__(self, spark: SparkSession, table: str, stores: Mapping[str, MonthlyStore]):
        self.spark = spark
        self.table = table
        self.stores = dict(stores)

    def install(self, catalog: DataFrame) -> MonthCatalog:
        """Write the catalog table and create every listed month in its store."""
        catalog.write.mode("overwrite").format("parquet").saveAsTable(self.table)
        for name, months in self._listed().items():
            if name in self.stores:
                self.stores[name].add_months(months)
        return self

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def _listed(self) -> dict[str, list[str]]:
        rows = self.read().select("table_name", "month").distinct().collect()
        out: dict[str, list[str]] = {}
        for r in rows:
            out.setdefault(r["table_name"], []).append(r["month"])
        return out

    def run(self, as_of: str | dt.date, age: int = 2, ahead: int = 1, catch_up: bool = False) -> DataFrame:
        """Plan and apply one run; returns its actions (materialised before they are applied)."""
        actions = plan_rollover(self.read(), as_of, age, ahead, catch_up).checkpoint()
        self.apply(actions, as_of)
        return actions

    def unlist(self, table: str, month: str) -> None:
        """Take one month of one table off the catalog."""
        kept = self.read().where(~((F.col("table_name") == table) & (F.col("month") == month))).checkpoint()
        kept.write.mode("overwrite").format("parquet").saveAsTable(self.table)

    def apply(self, actions: DataFrame, as_of: str | dt.date) -> None:
        todo = actions.collect()
        for row in todo:
            store = self.stores.get(row["table_name"])
            if store is None:
                continue
            if row["action"] == "dropped":
                store.drop_months([row["month"]])
            else:
                store.add_months([row["month"]])
        updated = apply_to_catalog(self.read(), actions, as_of).checkpoint()
        updated.write.mode("overwrite").format("parquet").saveAsTable(self.table)


def replay_schedule(catalog: DataFrame, runs: Iterable[str | dt.date], age: int = 2, ahead: int = 1) -> DataFrame:
    """The catalog after successive runs, with ``created_at`` = the run that created each month.

    Months present from the start have a NULL ``created_at``. Each run's result
    is checkpointed before the next run plans against it.
    """
    state = catalog.select("table_name", "month").distinct().withColumn("created_at", F.lit(None).cast("date"))
    for as_of in runs:
        actions = plan_rollover(state, as_of, age, ahead)
        dropped = actions.where(F.col("action") == "dropped").select("table_name", "month")
        created = actions.where(F.col("action") == "created").select(
            "table_name", "month", F.lit(str(_as_date(as_of))).cast("date").alias("created_at"))
        state = state.join(dropped, ["table_name", "month"], "left_anti").unionByName(created).checkpoint()
    return state


def month_inventory(catalog: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and month: listed or not, row count, first and last ``ts``.

    Covers every catalog pair and every month holding rows in the given tables.
    """
    counts = None
    for name, rows in tables.items():
        part = rows.groupBy("month").agg(F.count(F.lit(1)).alias("row_count"), F.min("ts").alias("first_ts"),
                                         F.max("ts").alias("last_ts")).withColumn("table_name", F.lit(name))
        counts = part if counts is None else counts.unionByName(part)
    listed = catalog.select("table_name", "month").distinct().withColumn("listed", F.lit(True))
    joined = listed.join(counts, ["table_name", "month"], "full_outer")
    return joined.select("table_name", "month", F.coalesce("listed", F.lit(False)).alias("listed"),
                         F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"), "first_ts", "last_ts")


def month_end(key: str) -> dt.datetime:
    return month_bounds(key)[1]
