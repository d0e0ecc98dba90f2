"""A season replayed: telemetry arrives month by month while the monthly routine drops and creates months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.timefmt import add_month_key, as_timestamp, month_bounds, month_label
from obsflow.operators.filters import allow_list_live
from obsflow.presets import TELEM_LIMITS
from obsflow.sources.store import MonthlyStore

STATE = "run_month string, month string, dropped long, stored long, held long"


def replay_season(telem: DataFrame, store: MonthlyStore, refused_table: str, age: int = 2) -> DataFrame:
    """Replay ``telem`` by its ``recv`` into an empty ``store``; what became of every row, per run month and month.

    Each run month starts with the routine: the month ``age`` back goes with its rows, and the current and next one are
    created. Rows received in it that the live allow-list keeps are then stored if their own month exists, and set aside
    in ``refused_table`` if not. ``store`` is left as it stands after the last month. Rows without ``ts`` take no part.
    """
    spark = telem.sparkSession
    first, last = telem.agg(F.min(month_label(F.col("recv"))), F.max(month_label(F.col("recv")))).first()
    rows = allow_list_live(telem).where(F.col("ts").isNotNull() & F.coalesce(F.length("ec") <= TELEM_LIMITS["ec"], F.lit(True)))
    rows = rows.select(*store.kind.names, "recv", month_label(F.col("ts")).alias("month"))
    rows.withColumn("run_month", F.lit("")).limit(0).write.partitionBy("run_month").format("parquet").saveAsTable(refused_table)
    states, held, run = [], {}, first
    while run is not None and run <= last:
        before = dict(held)
        gone = store.drop_months([add_month_key(run, -age)])
        store.add_months([run, add_month_key(run, 1)])
        months = store.months()  # at most age + 1
        start, end = month_bounds(run)
        arrived = rows.where((F.col("recv") >= as_timestamp(start)) & (F.col("recv") < as_timestamp(end)))
        store.write(arrived, run, on_missing="skip")
        arrived.where(~F.col("month").isin(months)).withColumn("run_month", F.lit(run)).write.insertInto(refused_table, overwrite=True)
        counts = {(r["month"], r["batch"]): r["count"] for r in store.read(with_partition=True).groupBy("month", "batch").count().collect()}
        held = {m: sum(n for (month, _), n in counts.items() if month == m) for m in months}
        states += [(run, m, before.get(m, 0) if m in gone else 0, counts.get((m, run), 0), held.get(m, 0))
                   for m in sorted({*before, *months})]
        run = add_month_key(run, 1)
    refused = spark.table(refused_table).groupBy("run_month", "month").agg(F.count("*").alias("refused"))
    return (spark.createDataFrame(states, STATE).join(refused, ["run_month", "month"], "full_outer")
            .fillna(0, ["dropped", "stored", "refused", "held"])
            .select("run_month", "month", "dropped", "stored", "refused", "held"))
