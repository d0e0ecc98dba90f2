"""Reports: the 25-column telemetry report, observing reports, the observation log,
and the operator-log lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.payload import json_text
from obsflow.functions.timefmt import format_timestamp, night_of
from obsflow.operators.aggregates import first_per_key, seeing_readings
from obsflow.operators.filters import filter_event_code, filter_recent, filter_time_range
from obsflow.operators.ordering import distinct_counts, ranks_of_counts
from obsflow.operators.periods import observing_periods, observing_sessions, period_join
from obsflow.operators.projections import (comments_only, drop_empty_telemetry, project_comments,
                                           project_fields, project_observers, project_telemetry)
from obsflow.presets import COMBINED_COLUMNS, LOG_COLUMNS, REPORT_COLUMNS, USER_LOG_EC
from obsflow.session import shared_root

Bound = str | dt.datetime | dt.date


def report_rows(telem: DataFrame) -> DataFrame:
    """Every row as the report's text columns, with its ``ts`` and no rank yet."""
    return project_fields(telem.select("ts", "device", "ec", "msg")).withColumn("ts_utc", format_timestamp(F.col("ts")))


def telemetry_report(telem: DataFrame, ordered: bool = False) -> DataFrame:
    """Every row as 25 text columns plus ``ts_rank`` (1 + rows with a smaller ``ts``).

    The rank is computed from ``ts`` alone and joined to the widened rows, so each
    payload is parsed once and its text is not shuffled. With ``ordered`` the rows are also sorted by time.
    """
    ranks = ranks_of_counts(distinct_counts(telem.select("ts")))
    out = report_rows(telem).join(ranks, "ts", "left").select(*REPORT_COLUMNS, "ts")
    if ordered:
        out = out.orderBy("ts")
    return out.drop("ts")


def observing_report(telem: DataFrame, month_rows: DataFrame, mode: str = "heartbeat",
                     month_end: Bound | None = None, closed: str | None = None) -> DataFrame:
    """The report restricted to observing periods derived from ``month_rows``.

    ``mode="heartbeat"`` pairs each active-observer row with the next one (both
    ends closed by default, so shared boundaries repeat); ``mode="session"`` runs
    from a switch to observing until the next switch away (half-open).
    """
    # Periods are one row per observer heartbeat of one month; they are
    # checkpointed so the bin-width probe and the join do not derive them twice.
    shared_root(telem.sparkSession)
    if mode == "heartbeat":
        periods = observing_periods(month_rows).checkpoint()
        inside = period_join(telem, periods, "observing_start", "observing_end", closed or "both")
    elif mode == "session":
        if month_end is None:
            raise ValueError("session mode needs month_end")
        sessions = observing_sessions(month_rows, month_end).checkpoint()
        inside = period_join(telem, sessions, "session_start", "session_end", closed or "left")
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return telemetry_report(inside)


def combine_sources(log: DataFrame, active: DataFrame, telem: DataFrame) -> DataFrame:
    """Comments, observer status and telemetry stacked in one 27-column text shape."""
    return (project_comments(log).unionByName(project_observers(active))
            .unionByName(project_telemetry(telem)).select(*COMBINED_COLUMNS))


def observation_log(log: DataFrame, active: DataFrame, telem: DataFrame, start: Bound, end: Bound,
                    rest: str = "all", align: str = "name") -> DataFrame:
    """First sightings per target and observer, every comment, then the combined rows again.

    ``rest="with_values"`` keeps only combined rows with a telemetry value in the
    last part; ``align="position"`` stacks that part by column position, which
    moves its comment into ``obsname``, ``obsname`` into ``observer`` and
    ``observer`` into ``comments_changes``.

    First sightings come from observer rows only and comments from log rows
    only, since no other source fills those columns; telemetry is scanned once.
    """
    log_r = filter_time_range(log, start, end)
    active_r = filter_time_range(active, start, end)
    telem_r = filter_time_range(telem, start, end)
    firsts = first_per_key(project_observers(active_r))
    comments = comments_only(project_comments(log_r))
    combined = combine_sources(log_r, active_r, telem_r)
    if rest == "with_values":
        combined = drop_empty_telemetry(combined)
    elif rest != "all":
        raise ValueError(f"unknown rest {rest!r}")
    return recombine(firsts, comments, combined, align)


def recombine(firsts: DataFrame, comments: DataFrame, rest: DataFrame, align: str = "name") -> DataFrame:
    """Stack first sightings, comments and the combined rows in the log's column order.

    ``rest`` is in the combined order (``ts_utc, comments_changes, obsname,
    observer, ...``). With ``align="name"`` its columns are matched by name; with
    ``align="position"`` they are placed by position under the log's order.
    """
    if align == "position":
        last = rest.select(*COMBINED_COLUMNS).toDF(*LOG_COLUMNS)
    elif align == "name":
        last = rest.select(*LOG_COLUMNS)
    else:
        raise ValueError(f"unknown align {align!r}")
    return firsts.select(*LOG_COLUMNS).unionByName(comments.select(*LOG_COLUMNS)).unionByName(last)


def ranked_latest(df: DataFrame, n: int, ts: str = "ts") -> DataFrame:
    """The ``n`` rows with the greatest ``ts`` and ``rank`` = 1 + rows with a greater ``ts``.

    Planned as a top-k (``TakeOrderedAndProject``); the rank is then numbered
    over those ``n`` rows only.
    """
    top = df.where(F.col(ts).isNotNull()).orderBy(F.col(ts).desc()).limit(n)
    rank = F.rank().over(Window.orderBy(F.col(ts).desc())).cast("bigint")
    return top.select(rank.alias("rank"), *df.columns)


def recent_user_logs(raw_log: DataFrame, as_of: Bound | None = None, days: int = 2, n: int = 20) -> DataFrame:
    """The newest ``n`` log entries later than ``as_of`` minus ``days``, from the raw log."""
    recent = filter_recent(filter_event_code(raw_log, USER_LOG_EC), days, as_of)
    return ranked_latest(recent, n)


def user_log_between(stored_log: DataFrame, start: Bound, end: Bound) -> DataFrame:
    """Curated log rows in a closed time range."""
    return filter_time_range(stored_log, start, end)


def night_summary(telem: DataFrame, log: DataFrame, active: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One row per observing night (UTC noon to noon, named by its evening date).

    Columns: telemetry rows, operator comments (entries with a ``message``),
    distinct targets and observers in the observer status, and the corrected
    seeing's reading count and approximate median. Each source is aggregated
    per night on its own (partial aggregation before the shuffle), and the
    one-row-per-night results are joined, so no source is gathered whole.
    """
    volume = (telem.where(F.col("ts").isNotNull()).groupBy(night_of(F.col("ts")).alias("night"))
              .agg(F.count(F.lit(1)).alias("telemetry_rows")))
    comments = (log.where(F.col("ts").isNotNull() & json_text(F.col("msg"), "message").isNotNull())
                .groupBy(night_of(F.col("ts")).alias("night")).agg(F.count(F.lit(1)).alias("comments")))
    people = (active.where(F.col("ts").isNotNull())
              .select(night_of(F.col("ts")).alias("night"), json_text(F.col("msg"), "obsName").alias("target"),
                      json_text(F.col("msg"), "observer").alias("observer")))
    targets = people.groupBy("night").agg(F.count_distinct("target").alias("targets"),
                                          F.count_distinct("observer").alias("observers"))
    seeing = seeing_readings(telem).groupBy("night").agg(
        F.count(F.lit(1)).alias("seeing_readings"), F.percentile_approx("fwhm", 0.5, accuracy).alias("seeing_p50"))
    out = volume.join(comments, "night", "full_outer").join(targets, "night", "full_outer") \
        .join(seeing, "night", "full_outer")
    return out.select("night",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("telemetry_rows", "comments", "targets", "observers", "seeing_readings")],
                      "seeing_p50")
