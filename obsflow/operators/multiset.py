"""Tables compared as multisets of rows: NULL equals NULL, text is exact, and multiplicity counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES_PER_CHUNK = 100_000


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """64-bit hash of a row; a NULL counts in its own place."""
    return F.xxhash64(F.lit(seed), *[x for c in columns for x in (F.col(c).isNull(), F.col(c))])


def fingerprints(rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Number of rows and a digest for each group: equal multisets have equal ones, and others differ but for chance.

    The digest holds two sums of row hashes, so it doesn't depend on order, and repeated rows don't cancel out.
    """
    sums = [F.sum(row_hash(columns, seed).cast("decimal(20,0)")).cast("string") for seed in (0, 1)]
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("row_count"), F.concat_ws("/", *sums).alias("digest"))


def copies(left: DataFrame, right: DataFrame, columns: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Each distinct row with its numbers of copies in both tables, from one aggregate and without a join."""
    counts = [F.sum(F.when(F.col("_side") == side, 1).otherwise(0)).alias(name) for side, name in enumerate(names)]
    sides = [rows.select(*columns, F.lit(side).alias("_side")) for side, rows in enumerate((left, right))]
    return sides[0].unionByName(sides[1]).groupBy(*columns).agg(*counts)


def repeat_rows(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says, which is dropped; many copies are written by several tasks."""
    chunks = F.explode(F.sequence(F.lit(0), F.floor((F.col(times) - 1) / COPIES_PER_CHUNK).cast("int")))
    some = F.least(F.lit(COPIES_PER_CHUNK), F.col(times) - F.col("_chunk").cast("long") * COPIES_PER_CHUNK).cast("int")
    spread = rows.where(F.col(times) > 0).select("*", chunks.alias("_chunk")).repartition(F.xxhash64(*rows.columns), "_chunk")
    return spread.select(*[c for c in rows.columns if c != times], F.explode(F.array_repeat(F.lit(0), some)).alias("_copy")).drop("_copy")
