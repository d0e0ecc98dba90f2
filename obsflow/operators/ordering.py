"""Global time order without a single-partition window.

A window with ``ORDER BY ts`` and no ``PARTITION BY`` runs in one task. The
operators here get the same answers from distributed pieces:

1. collapse rows to their distinct ``ts`` values with a count (map-side combine,
   so a timestamp shared by a third of all rows still costs one row per task);
2. number or pair the distinct values inside fixed time buckets, one window
   partition per bucket;
3. stitch buckets together through a per-bucket summary, one row per bucket,
   which is small by construction (the time span divided by the bucket width);
4. join the result back to the rows on ``ts``; adaptive execution splits a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 60


def bucket_of(ts: Column, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Fixed-width time bucket number of a timestamp."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def distinct_counts(df: DataFrame, ts: str = "ts") -> DataFrame:
    """One row per distinct non-NULL ``ts`` with its row count ``_n``."""
    return df.where(F.col(ts).isNotNull()).groupBy(ts).agg(F.count(F.lit(1)).alias("_n"))


def time_rank(df: DataFrame, ts: str = "ts", out: str = "ts_rank",
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out`` = 1 + number of rows with a smaller ``ts`` (NULL for NULL ``ts``)."""
    return df.join(ranks_of_counts(distinct_counts(df, ts), ts, out, bucket_seconds), ts, "left")


def ranks_of_counts(counts: DataFrame, ts: str = "ts", out: str = "ts_rank",
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each distinct ``ts`` with its rank, from the numbers of rows ``_n`` that ``distinct_counts`` gives."""
    counts = counts.withColumn("_b", bucket_of(F.col(ts), bucket_seconds))
    totals = counts.groupBy("_b").agg(F.sum("_n").alias("_bn"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_b").orderBy(ts).rowsBetween(Window.unboundedPreceding, -1)
    # A left join keeps both uses of ``counts`` identical, so Spark computes them once.
    return (counts.withColumn("_in", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
            .join(offsets, "_b", "left")
            .select(ts, (F.lit(1) + F.coalesce(F.col("_off"), F.lit(0)) + F.col("_in")).cast("bigint").alias(out)))


def next_distinct(values: DataFrame, ts: str = "ts", out: str = "next_ts",
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """For a table of distinct ``ts``, add the next greater ``ts`` (NULL for the last)."""
    b = values.withColumn("_b", bucket_of(F.col(ts), bucket_seconds))
    inside = Window.partitionBy("_b").orderBy(ts)
    firsts = b.groupBy("_b").agg(F.min(ts).alias("_first"))
    # Frames running to UNBOUNDED FOLLOWING are recomputed per row; a reversed
    # order with a running frame from UNBOUNDED PRECEDING is incremental.
    later = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    following = firsts.select("_b", F.min("_first").over(later).alias("_next_bucket"))
    return (b.withColumn("_lead", F.lead(ts).over(inside))
            .join(following, "_b")
            .withColumn(out, F.coalesce(F.col("_lead"), F.col("_next_bucket")))
            .drop("_b", "_lead", "_next_bucket"))


def next_where(values: DataFrame, cond: str, ts: str = "ts", out: str = "next_ts",
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """For a table of distinct ``ts``, add the next greater ``ts`` whose boolean column ``cond`` is true."""
    b = values.withColumn("_b", bucket_of(F.col(ts), bucket_seconds))
    after = Window.partitionBy("_b").orderBy(F.col(ts).desc()).rowsBetween(Window.unboundedPreceding, -1)
    firsts = b.groupBy("_b").agg(F.min(F.when(F.col(cond), F.col(ts))).alias("_first"))
    later = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    following = firsts.select("_b", F.min("_first").over(later).alias("_next_bucket"))
    return (b.withColumn("_in", F.min(F.when(F.col(cond), F.col(ts))).over(after))
            .join(following, "_b")
            .withColumn(out, F.coalesce(F.col("_in"), F.col("_next_bucket")))
            .drop("_b", "_in", "_next_bucket"))


def previous_value(values: DataFrame, col: str, ts: str = "ts", out: str = "prev",
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """For a table of distinct ``ts``, add ``col`` of the row with the next smaller ``ts``."""
    b = values.withColumn("_b", bucket_of(F.col(ts), bucket_seconds))
    inside = Window.partitionBy("_b").orderBy(ts)
    lasts = b.groupBy("_b").agg(F.max_by(F.struct(F.lit(1).alias("_seen"), F.col(col).alias("_v")),
                                         F.col(ts)).alias("_last"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    preceding = lasts.select("_b", F.last("_last", ignorenulls=True).over(earlier).alias("_prev_bucket"))
    lag_seen = F.lag(F.lit(1)).over(inside)
    return (b.withColumn("_lag_seen", lag_seen).withColumn("_lag", F.lag(col).over(inside))
            .join(preceding, "_b")
            .withColumn(out, F.when(F.col("_lag_seen").isNotNull(), F.col("_lag"))
                        .otherwise(F.col("_prev_bucket").getField("_v")))
            .drop("_b", "_lag", "_lag_seen", "_prev_bucket"))


#: Rows of one ``ts`` that a task writes at a time.
COPIES_PER_CHUNK = 100_000


def next_timestamp(df: DataFrame, ts: str = "ts", out: str = "next_ts",
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Pair each row's ``ts`` with the following row's in one global order.

    Among ``k`` rows sharing a ``ts``, ``k - 1`` get that same ``ts`` and one gets
    the next greater value (NULL after the last). The pairs follow from the number
    of rows for each ``ts``; a large number is written in chunks by several tasks.
    """
    return pairs_of_counts(df.groupBy(ts).agg(F.count(F.lit(1)).alias("_n")), ts, out, bucket_seconds)


def pairs_of_counts(counts: DataFrame, ts: str = "ts", out: str = "next_ts",
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The pairs of ``next_timestamp`` from the number of rows ``_n`` of each distinct ``ts``."""
    following = next_distinct(counts.where(F.col(ts).isNotNull()), ts, "_next", bucket_seconds)
    counts = following.unionByName(counts.where(F.col(ts).isNull()), allowMissingColumns=True)
    chunk = F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / COPIES_PER_CHUNK).cast("int")))
    chunks = counts.select("*", chunk.alias("_chunk")).repartition(ts, "_chunk")
    first = F.col("_chunk").cast("long") * COPIES_PER_CHUNK + 1
    copies = F.explode(F.sequence(first, F.least(first + COPIES_PER_CHUNK - 1, F.col("_n"))))
    value = F.when(F.col("_copy") == F.col("_n"), F.col("_next")).otherwise(F.col(ts))
    return chunks.select("*", copies.alias("_copy")).select(ts, value.cast("timestamp").alias(out))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` with NULL matching NULL; right's key columns are dropped."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


def with_previous(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                  ts: str = "ts", bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``prev_<v>`` for each value column and ``has_prev``, per key, in the given order.

    ``order`` names columns sorted ascending, NULL first; it must start with ``ts``. Rows are windowed per key and time bucket;
    the first row of a bucket takes the last row of the key's previous non-empty
    bucket, found from a one-row-per-bucket summary. A hot key is therefore spread
    over its buckets instead of landing in one task.
    """
    b = df.withColumn("_b", bucket_of(F.col(ts), bucket_seconds))
    inside = Window.partitionBy(*keys, "_b").orderBy(*order)
    out = b.withColumn("_seen", F.lag(F.lit(1)).over(inside))
    for v in values:
        out = out.withColumn(f"_lag_{v}", F.lag(v).over(inside))
    sort_key = F.struct(*[F.col(c) for c in order])
    last = F.max_by(F.struct(*[F.col(v).alias(v) for v in values]), sort_key)
    lasts = b.groupBy(*keys, "_b").agg(last.alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    preceding = lasts.select(*keys, "_b", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    joined = _null_safe_join(out, preceding, keys + ["_b"])
    inside_seen = F.col("_seen").isNotNull()
    for v in values:
        joined = joined.withColumn(f"prev_{v}", F.when(inside_seen, F.col(f"_lag_{v}"))
                                   .otherwise(F.col("_before").getField(v)))
    joined = joined.withColumn("has_prev", inside_seen | F.col("_before").isNotNull())
    return joined.drop("_b", "_seen", "_before", *[f"_lag_{v}" for v in values])


def carry_forward(df: DataFrame, order: list[str], values: list[str], ts: str = "ts",
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Replace each value column by its last non-NULL value up to and including the row.

    One global order (starting with ``ts``), computed per time bucket and stitched
    across buckets through a one-row-per-bucket summary.
    """
    b = df.withColumn("_b", bucket_of(F.col(ts), bucket_seconds))
    upto = Window.partitionBy("_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = b
    for v in values:
        out = out.withColumn(f"_in_{v}", F.last(v, ignorenulls=True).over(upto))
    sort_key = F.struct(*[F.col(c) for c in order])
    aggs = [F.max_by(F.col(v), F.when(F.col(v).isNotNull(), sort_key)).alias(f"_last_{v}") for v in values]
    lasts = b.groupBy("_b").agg(*aggs)
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    preceding = lasts.select("_b", *[F.last(f"_last_{v}", ignorenulls=True).over(earlier).alias(f"_before_{v}")
                                     for v in values])
    joined = out.join(preceding, "_b", "left")
    for v in values:
        joined = joined.withColumn(v, F.coalesce(F.col(f"_in_{v}"), F.col(f"_before_{v}")))
    return joined.drop("_b", *[f"_in_{v}" for v in values], *[f"_before_{v}" for v in values])
