"""The instrument's state over time: sparse readings filled forward, and time accounted to states.

A reading holds until the next one of its kind. Filling forward needs the last value before each moment,
over any distance; it is found inside short time buckets, and across them from the buckets' last values. These
are one row for each bucket and are filled in the same way inside longer buckets, so no window spans all rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.operators.ordering import DEFAULT_BUCKET_SECONDS, bucket_of, next_distinct
from obsflow.operators.projections import project_fields
from obsflow.presets import REPORT_FIELDS, STATUS_FIELDS, Field

#: Bucket widths in seconds: a minute, then a day; the last values of days are few.
WIDTHS = (DEFAULT_BUCKET_SECONDS, 86_400)


def readings_by_time(rows: DataFrame, values: Sequence[str], ts: str = "ts", text: str = "msg") -> DataFrame:
    """One row for each distinct ``ts``. Of several rows with a value, the one with the greatest ``text`` gives it."""
    return rows.groupBy(ts).agg(*[F.max_by(v, F.when(F.col(v).isNotNull(), F.col(text))).alias(v) for v in values])


def last_before(moments: DataFrame, values: Sequence[str], ts: str = "ts", widths: Sequence[int] = WIDTHS) -> DataFrame:
    """Add ``_before``, a struct of each value's last one that isn't NULL at an earlier ``ts``; every ``ts`` occurs once."""
    bucket = f"_bucket_{len(widths)}"
    keyed = moments.withColumn(bucket, bucket_of(F.col(ts), widths[0])) if widths else moments
    order = Window.partitionBy(*([bucket] if widths else [])).orderBy(ts)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    inside = keyed.select("*", F.struct(*[F.last(v, ignorenulls=True).over(earlier).alias(v) for v in values]).alias("_before"),
                          F.lead(F.lit(True)).over(order).isNull().alias("_ends"))
    if not widths:
        return inside.drop("_ends")
    ends = inside.where("_ends").select(bucket, ts, *[F.coalesce(v, F.col("_before")[v]).alias(v) for v in values])
    previous = last_before(ends, values, ts, widths[1:]).select(bucket, F.col("_before").alias("_previous"))
    both = F.struct(*[F.coalesce(F.col("_before")[v], F.col("_previous")[v]).alias(v) for v in values])
    return inside.join(previous, bucket, "left").withColumn("_before", both).drop(bucket, "_ends", "_previous")


def fill_forward(moments: DataFrame, values: Sequence[str], ts: str = "ts", widths: Sequence[int] = WIDTHS) -> DataFrame:
    """Replace each value by the last one that isn't NULL at or before its ``ts``; every ``ts`` occurs once."""
    filled = last_before(moments, values, ts, widths)
    return filled.select(*[F.coalesce(c, F.col("_before")[c]).alias(c) if c in values else F.col(c) for c in moments.columns])


def state_timeline(telem: DataFrame, fields: Sequence[Field] = STATUS_FIELDS + REPORT_FIELDS) -> DataFrame:
    """The value in force of every field at each moment with a telemetry row; values never expire.

    Repeated rows change nothing, and neither does a reading whose value is missing.
    """
    sparse = project_fields(telem, fields, keep=("ts", "msg"), obsname=False)
    names = [f.column for f in fields]
    return fill_forward(readings_by_time(sparse, names), names).select("ts", *names)


def holding_times(telem: DataFrame) -> DataFrame:
    """For each distinct ``ts``, the microseconds ``_held`` until the next one; the last holds for none."""
    following = next_distinct(telem.select("ts").where(F.col("ts").isNotNull()).distinct())
    return following.select("ts", F.coalesce(F.unix_micros("next_ts") - F.unix_micros("ts"), F.lit(0)).alias("_held"))


def time_in_state(telem: DataFrame, fields: Sequence[Field], kinds: Mapping[str, tuple[Column, Sequence[Column]]],
                  names: Sequence[str]) -> DataFrame:
    """Hours for which states held, each from its moment until the next moment with a telemetry row.

    ``kinds`` gives for each kind of time when a state counts and the values to account it to, which get the
    ``names`` after the kind. A moment can count for several kinds. The last moment holds for no time.
    """
    states = state_timeline(telem, fields)
    counted = F.explode(F.array_compact(F.array(*[
        F.when(condition, F.struct(F.lit(kind).alias(names[0]), *[v.alias(n) for n, v in zip(names[1:], values, strict=True)]))
        for kind, (condition, values) in kinds.items()])))
    return (states.select("ts", counted.alias("_state")).join(holding_times(telem), "ts").select("_state.*", "_held")
            .groupBy(*names).agg((F.sum("_held") / F.lit(3_600_000_000)).alias("hours")))
