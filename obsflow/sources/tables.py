"""Readers for the event tables, with declared schemas.

A table is read with the schema it must have, matched by column name. Before the
read, the file schema (Parquet footers, no data) is checked: a missing column or
one of another type raises, instead of silently reading NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from obsflow import schema as S


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: StructType, wanted: StructType, where: str) -> None:
    """Raise when a wanted column is missing or has another type."""
    have = {f.name: f.dataType for f in found.fields}
    for field in wanted.fields:
        if field.name not in have:
            raise ValueError(f"{where}: column {field.name!r} is missing")
        if have[field.name] != field.dataType:
            raise ValueError(f"{where}: column {field.name!r} is {have[field.name].simpleString()}, "
                             f"expected {field.dataType.simpleString()}")


def read_declared(spark: SparkSession, path: str, wanted: StructType, columns: tuple[str, ...] | None = None,
                  check: bool = True) -> DataFrame:
    """Read Parquet with a declared schema; ``columns`` picks and orders the output."""
    if check:
        check_schema(spark.read.parquet(path).schema, wanted, path)
    df = spark.read.schema(wanted).parquet(path)
    return df.select(*(columns or wanted.fieldNames()))


class Tables:
    """The event tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def telem(self) -> DataFrame:
        """Raw telemetry ``ts, device, msg, ec, recv``."""
        return read_declared(self.spark, self.path("telem"), S.RAW_TELEM)

    def user_log(self) -> DataFrame:
        """Raw operator log ``ts, device, ec, msg``."""
        return read_declared(self.spark, self.path("user_log"), S.RAW_USER_LOG)

    def telem_stored(self) -> DataFrame:
        """Curated telemetry with its ``month`` and ``batch``."""
        return read_declared(self.spark, self.path("telem_stored"), S.STORED_TELEM)

    def user_log_stored(self) -> DataFrame:
        """Curated operator log with its ``month`` and ``batch``."""
        return read_declared(self.spark, self.path("user_log_stored"), S.STORED_LOG)

    def active_observing(self) -> DataFrame:
        """Observer status ``ts, device, msg, ec``."""
        return read_declared(self.spark, self.path("active_observing"), S.ACTIVE_OBSERVING)

    def month_catalog(self) -> DataFrame:
        """Monthly partitions that exist in the store."""
        return read_declared(self.spark, self.path("month_catalog"), S.MONTH_CATALOG)


def scan_raw(spark: SparkSession, path: str, kind: str = "telemetry") -> DataFrame:
    """Raw events as the envelope ``ts, device, ec, msg``, taken by name."""
    wanted = S.RAW_TELEM if kind == "telemetry" else S.RAW_USER_LOG
    return read_declared(spark, path, wanted, columns=("ts", "device", "ec", "msg"))
