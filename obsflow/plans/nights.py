"""The observation logs of all nights, kept as one log for each night."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.timefmt import format_timestamp, night_of
from obsflow.operators.projections import drop_empty_telemetry, project_comments, project_fields
from obsflow.presets import LOG_COLUMNS, LOG_FIELDS, STATUS_FIELDS, TELEMETRY_COLUMNS


def nightly_logs(telem: DataFrame, log: DataFrame) -> DataFrame:
    """Sightings, comments and telemetry of every night (noon to noon UTC), from the curated stores.

    A sighting is the first time in a night at which an observer status that says observing names a target and
    an observer. Comments keep empty texts. Telemetry rows carry at least one value, and repeated ones stay.
    """
    status = project_fields(telem.where(F.col("device") == "observers"), STATUS_FIELDS, obsname=False)
    sightings = (status.where((F.col("observing") == "true") & (F.col("obsname").isNotNull() | F.col("observer").isNotNull()))
                 .groupBy(night_of(F.col("ts")).alias("night"), "obsname", "observer")
                 .agg(format_timestamp(F.min("ts")).alias("ts_utc")))
    comments = project_comments(log, ("night", *LOG_COLUMNS)).where(F.col("comments_changes").isNotNull())
    values = drop_empty_telemetry(project_fields(telem, LOG_FIELDS, obsname=False)).select(
        night_of(F.col("ts")).alias("night"), format_timestamp(F.col("ts")).alias("ts_utc"), *TELEMETRY_COLUMNS)
    logs = sightings.unionByName(comments, allowMissingColumns=True).unionByName(values, allowMissingColumns=True)
    return logs.select("night", *LOG_COLUMNS)


def write_nightly_logs(logs: DataFrame, table: str) -> None:
    """Store one log for each night. A rerun replaces every night's log, and drops those of nights that have none any more.

    ``logs`` covers all nights of the table.
    """
    spark: SparkSession = logs.sparkSession
    ordered = logs.select(*LOG_COLUMNS, "night").repartition("night", F.xxhash64("ts_utc") % 8).sortWithinPartitions("night", "ts_utc")
    if not spark.catalog.tableExists(table):
        ordered.limit(0).write.partitionBy("night").format("parquet").saveAsTable(table)
    before = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    ordered.write.insertInto(table, overwrite=True)
    now = {f"night={r[0]}" for r in logs.select(F.col("night").cast("string")).distinct().collect()}
    for gone in sorted(before - now):  # one partition for each night
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (night=DATE'{gone.removeprefix('night=')}')")
