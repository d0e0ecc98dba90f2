"""Jobs over one data folder of event tables; each takes ``(spark, data_dir)``.

Every job reads the folder's tables (``telem``, ``telem_stored``, ``user_log``,
``user_log_stored``, ``active_observing``, ``month_catalog``) and returns a
DataFrame. Jobs that write build their stores in a fresh database under the
shared folder named by ``spark.checkpoint.dir`` and return what they read back.

The parameters below are the observatory's standing settings: the bulk
backfill range, the observation-log night and the month reports look at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.payload import json_text
from obsflow.operators import aggregates as agg
from obsflow.operators import calibration, changes, filters, ordering, projections, quality, timeline
from obsflow.operators import periods as per
from obsflow.functions.scalar import like_pattern
from obsflow.plans import loads, metrics, nights, reconcile, reports, rollover, season
from obsflow.plans.archive import Archive
from obsflow.plans.rollover import MonthCatalog
from obsflow.presets import LOG_COLUMNS, REPORT_FIELDS, STATUS_FIELDS, TELEM_CHANNEL, USER_LOG_CHANNEL
from obsflow.schema import RAW_TELEM, RAW_USER_LOG, STORED_TELEM
from obsflow.session import new_database, prepare, workspace
from obsflow.streaming import arrivals, feeds, route, stateful
from obsflow.sources.quiet import QuietStore
from obsflow.sources.store import INIT_BATCH, LOG_STORE, TELEM_STORE, MonthlyStore, in_range, storage_profile
from obsflow.sources.tables import Tables, scan_raw

# Bulk backfill range of curated telemetry (both ends closed).
BACKFILL_START, BACKFILL_END = "2024-11-01 00:00:00", "2025-01-01 00:00:00"
# Curated operator log starts here.
LOG_SINCE = "2024-11-01 00:00:00"
# The observation-log window (both ends closed).
NIGHT_START, NIGHT_END = "2024-11-18 00:00:00", "2024-11-20 00:00:00"
# Month the observing reports look at, and its end.
REPORT_MONTH = "2024_11"
REPORT_MONTH_END = "2024-12-01 00:00:00"
# Time the recent-log lookup is asked at.
RECENT_AS_OF = "2025-01-20 00:00:00"


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    prepare(spark)
    return Tables(spark, data_dir)


def _stored_telem(t: Tables) -> DataFrame:
    return t.telem_stored().select("ts", "device", "msg", "ec")


def _stored_log(t: Tables) -> DataFrame:
    return t.user_log_stored().select("ts", "device", "ec", "msg")


def _month_rows(t: Tables, month: str = REPORT_MONTH) -> DataFrame:
    return t.telem_stored().where(F.col("month") == month).select("ts", "device", "msg", "ec")


# --- scans ------------------------------------------------------------------

def scan_raw_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw telemetry read with the envelope schema, by column name."""
    t = _tables(spark, data_dir)
    return scan_raw(spark, t.path("telem"), "telemetry")


def scan_raw_user_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw operator log read with the envelope schema."""
    t = _tables(spark, data_dir)
    return scan_raw(spark, t.path("user_log"), "log")


# --- filters ----------------------------------------------------------------

def filter_event_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator log rows whose event code is exactly ``user_log``."""
    return filters.filter_event_code(_tables(spark, data_dir).user_log(), "user_log")


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw telemetry inside the observation-log window, both ends closed."""
    return filters.filter_time_range(_tables(spark, data_dir).telem(), NIGHT_START, NIGHT_END)


def filter_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw operator log rows from the log start on."""
    return filters.filter_since(_tables(spark, data_dir).user_log(), LOG_SINCE)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw telemetry rows that have a timestamp."""
    return filters.filter_not_null(_tables(spark, data_dir).telem(), ["ts"])


def allow_list_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw telemetry passing the loading allow-list."""
    return filters.allow_list_backfill(_tables(spark, data_dir).telem())


def allow_list_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw telemetry passing the routing allow-list."""
    return filters.allow_list_live(_tables(spark, data_dir).telem())


def filter_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observer status rows whose payload says observing is ``true``."""
    return filters.filter_payload(_tables(spark, data_dir).telem(), "observing", "true", device="observers")


# --- projections and the observation log -------------------------------------

def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated telemetry as the report's sparse text columns."""
    return projections.project_fields(_stored_telem(_tables(spark, data_dir)))


def project_fields_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated telemetry with the observation log's field map."""
    return projections.project_fields_log(_stored_telem(_tables(spark, data_dir)))


def project_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated log entries as comment rows of the observation log."""
    return projections.project_comments(_stored_log(_tables(spark, data_dir)))


def project_observers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observer status rows as target and observer rows of the observation log."""
    return projections.project_observers(_tables(spark, data_dir).active_observing())


def _night_sources(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    log = filters.filter_time_range(_stored_log(t), NIGHT_START, NIGHT_END)
    active = filters.filter_time_range(t.active_observing(), NIGHT_START, NIGHT_END)
    telem = filters.filter_time_range(_stored_telem(t), NIGHT_START, NIGHT_END)
    return log, active, telem


def combine_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments, observer status and telemetry of the night in one 27-column shape."""
    return reports.combine_sources(*_night_sources(_tables(spark, data_dir)))


def comments_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment row of the night's combined sources."""
    return projections.comments_only(combine_sources(spark, data_dir))


def drop_empty_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined rows of the night that carry a telemetry value."""
    return projections.drop_empty_telemetry(combine_sources(spark, data_dir))


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """First sighting of each target and observer pair in the night's combined sources."""
    return agg.first_per_key(combine_sources(spark, data_dir))


def _observation_log(spark: SparkSession, data_dir: str, rest: str, align: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.observation_log(_stored_log(t), t.active_observing(), _stored_telem(t),
                                   NIGHT_START, NIGHT_END, rest=rest, align=align)


def observation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27-column observation log of the night."""
    return _observation_log(spark, data_dir, "all", "name")


def observation_log_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation log with its last part stacked by column position."""
    return _observation_log(spark, data_dir, "all", "position")


def observation_log_with_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation log whose last part keeps only rows with a telemetry value."""
    return _observation_log(spark, data_dir, "with_values", "name")


# --- reports ------------------------------------------------------------------

def telemetry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All curated telemetry as the 25-column text report with its time rank."""
    return reports.telemetry_report(_stored_telem(_tables(spark, data_dir)))


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated telemetry with its time rank."""
    ranked = ordering.time_rank(_stored_telem(_tables(spark, data_dir)))
    return ranked.select("ts_rank", "ts", "device", "msg", "ec")


def next_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every curated telemetry time paired with the next one in one global order."""
    return ordering.next_timestamp(_stored_telem(_tables(spark, data_dir)))


def latest_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 20 curated log entries, ranked."""
    return reports.ranked_latest(_stored_log(_tables(spark, data_dir)), 20)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any 100 rows of the curated telemetry store."""
    return _stored_telem(_tables(spark, data_dir)).limit(100)


def recent_user_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 20 raw log entries of the two days before the lookup time."""
    return reports.recent_user_logs(_tables(spark, data_dir).user_log(), RECENT_AS_OF, days=2, n=20)


def observing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heartbeat observing periods of the report month."""
    return per.observing_periods(_month_rows(_tables(spark, data_dir)))


def observing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observing sessions of the report month."""
    return per.observing_sessions(_month_rows(_tables(spark, data_dir)), REPORT_MONTH_END)


def period_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated telemetry inside heartbeat periods, both ends closed."""
    t = _tables(spark, data_dir)
    return per.period_join(_stored_telem(t), per.observing_periods(_month_rows(t)), closed="both")


def period_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated telemetry inside heartbeat periods closed on the left only."""
    t = _tables(spark, data_dir)
    return per.period_join(_stored_telem(t), per.observing_periods(_month_rows(t)), closed="left")


def observing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report limited to heartbeat periods of the report month."""
    t = _tables(spark, data_dir)
    return reports.observing_report(_stored_telem(t), _month_rows(t), mode="heartbeat")


def observing_report_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report limited to observing sessions of the report month."""
    t = _tables(spark, data_dir)
    return reports.observing_report(_stored_telem(t), _month_rows(t), mode="session",
                                    month_end=REPORT_MONTH_END)


def observing_time_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and observing hours per target in the report month."""
    t = _tables(spark, data_dir)
    month = _month_rows(t)
    sessions = per.observing_sessions(month, REPORT_MONTH_END)
    names = (month.where(F.col("device") == "observers")
             .groupBy("ts").agg(F.min(json_text(F.col("msg"), "obsName")).alias("obsname")))
    hours = (F.unix_micros(F.col("session_end")) - F.unix_micros(F.col("session_start"))) / F.lit(3_600_000_000)
    return (sessions.join(names, sessions["session_start"] == names["ts"], "left")
            .groupBy("obsname").agg(F.count(F.lit(1)).alias("sessions"), F.sum(hours).alias("hours")))


def user_log_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated log entries inside the observation-log window, read through month pruning."""
    return in_range(_tables(spark, data_dir).user_log_stored(), NIGHT_START, NIGHT_END).select(*LOG_STORE.names)


# --- summaries ------------------------------------------------------------------

def dedupe_raw_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw telemetry collapsed to one row per group of copies."""
    return agg.dedupe_rows(_tables(spark, data_dir).telem())


def device_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw telemetry rows per device and month."""
    return agg.device_month_counts(_tables(spark, data_dir).telem())


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level payload keys per device."""
    return agg.payload_key_profile(_tables(spark, data_dir).telem())


def seeing_by_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected seeing summary per observing night."""
    return agg.seeing_by_night(_stored_telem(_tables(spark, data_dir)))


def seeing_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of seeing per night."""
    return agg.seeing_quantiles_approx(_stored_telem(_tables(spark, data_dir)))


def distinct_targets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct observed targets per month in raw observer status."""
    return agg.distinct_targets_approx(_tables(spark, data_dir).telem())


def preset_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every preset change on the stage devices."""
    return changes.preset_changes(_stored_telem(_tables(spark, data_dir)))


def camera_setting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every settings change on the two science cameras."""
    return changes.camera_setting_changes(_stored_telem(_tables(spark, data_dir)))


def heartbeat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences longer than two hours in each curated device's telemetry."""
    return changes.heartbeat_gaps(_stored_telem(_tables(spark, data_dir)))


def comment_context_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each operator comment with the filter preset and exposure time in force."""
    t = _tables(spark, data_dir)
    telem = _stored_telem(t)
    notes = _stored_log(t).select("ts", json_text(F.col("msg"), "message").alias("comment"))
    fw = telem.where((F.col("device") == "fwsci1") & (F.col("ec") == "telem_stage")).select(
        "ts", json_text(F.col("msg"), "presetName").alias("value"))
    cam = telem.where((F.col("device") == "camsci1") & (F.col("ec") == "telem_stdcam")).select(
        "ts", json_text(F.col("msg"), "exptime").alias("value"))
    return changes.context_asof(notes, {"fwsci1_preset": fw, "camsci1_exptime": cam})


def instrument_state_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state of the whole instrument at every moment the curated store has a reading."""
    return timeline.state_timeline(_stored_telem(_tables(spark, data_dir)))


def open_shutter_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours each science camera had its shutter open while observing, per target and filter."""
    wanted = ("obsname", "observing", "camsci1_shutter_state", "camsci2_shutter_state", "fwsci1", "fwsci2")
    fields = [f for f in STATUS_FIELDS + REPORT_FIELDS if f.column in wanted]
    cameras = {camera: ((F.col("observing") == "true") & (F.col(f"{camera}_shutter_state") == "OPEN"),
                        (F.col("obsname"), F.col(wheel)))
               for camera, wheel in (("camsci1", "fwsci1"), ("camsci2", "fwsci2"))}
    return timeline.time_in_state(_stored_telem(_tables(spark, data_dir)), fields, cameras, ("camera", "obsname", "filter_preset"))


def dark_frames_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Camera settings used for science each night, with their latest matching dark exposure."""
    return calibration.dark_frames_due(_stored_telem(_tables(spark, data_dir)))


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly summaries of every numeric reading of the curated store, written to a table of their own and read back."""
    table = f"{new_database(spark, 'metrics')}.hourly_metrics"
    metrics.update_hourly_metrics(_stored_telem(_tables(spark, data_dir)), table)
    return spark.table(table).select(*metrics.COLUMNS)


def reconcile_telemetry_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows missing from the curated store and rows stored too often, per device and listed month."""
    t = _tables(spark, data_dir)
    months = t.month_catalog().where(F.col("table_name") == "telem_stored").select("month")
    return reconcile.reconcile(t.telem(), _stored_telem(t), months, f"{new_database(spark, 'reconcile')}.telem_missing", INIT_BATCH)


def nightly_observation_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation log of every night, written as one log a night and read back."""
    t = _tables(spark, data_dir)
    table = f"{new_database(spark, 'nights')}.observation_logs"
    nights.write_nightly_logs(nights.nightly_logs(_stored_telem(t), _stored_log(t)), table)
    return spark.table(table).select("night", *LOG_COLUMNS)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw telemetry rows that arrived after their own month had ended."""
    return quality.late_arrivals(_tables(spark, data_dir).telem())


def quarantine_raw_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw telemetry labeled with the first rule each row breaks; bad rows are set aside."""
    t = _tables(spark, data_dir)
    labeled = quality.quarantine(t.telem())
    db = new_database(spark, "quarantine")
    quality.set_aside(labeled, f"{db}.telem_quarantine")
    return labeled


# --- helpers for store jobs --------------------------------------------------------

def _adopt_log(spark: SparkSession, t: Tables, purpose: str) -> MonthlyStore:
    db = new_database(spark, purpose)
    return loads.adopt(spark, t.user_log_stored(), f"{db}.user_log_stored", LOG_STORE)


def _adopt_telem(spark: SparkSession, t: Tables, purpose: str) -> MonthlyStore:
    db = new_database(spark, purpose)
    return loads.adopt(spark, t.telem_stored(), f"{db}.telem_stored", TELEM_STORE)


# --- stores and loads ---------------------------------------------------------------

def backfill_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated telemetry loaded from raw into a fresh monthly store, read back."""
    t = _tables(spark, data_dir)
    store = MonthlyStore(spark, f"{new_database(spark, 'backfill')}.telem_stored", TELEM_STORE).create()
    loads.backfill_telemetry(t.telem(), store, BACKFILL_START, BACKFILL_END, batch=INIT_BATCH)
    return store.read_with_month()


def raw_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate raw telemetry into a fresh store, then report it in time order."""
    return reports.telemetry_report(backfill_telemetry(spark, data_dir).drop("month"))


def backfill_user_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated log loaded from raw into a fresh store keyed by ``ts``, read back."""
    t = _tables(spark, data_dir)
    db = new_database(spark, "backfill_log")
    store = MonthlyStore(spark, f"{db}.user_log_stored", LOG_STORE).create()
    loads.backfill_user_log(t.user_log(), store, LOG_SINCE, batch=INIT_BATCH, rejected=f"{db}.user_log_rejected")
    return store.read_with_month()


def raw_to_observation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate raw log and telemetry into stores, then build the night's observation log."""
    t = _tables(spark, data_dir)
    log = backfill_user_log(spark, data_dir).drop("month")
    telem = backfill_telemetry(spark, data_dir).drop("month")
    return reports.observation_log(log, t.active_observing(), telem, NIGHT_START, NIGHT_END)


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log batch row labeled against the ``ts`` key: stored, repeated or accepted."""
    t = _tables(spark, data_dir)
    return loads.unique_key_check(loads.log_candidates(t.user_log(), LOG_SINCE), _stored_log(t))


def merge_user_log_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """New raw log entries merged insert-only into the curated log store, read back."""
    t = _tables(spark, data_dir)
    store = _adopt_log(spark, t, "merge_log")
    loads.merge_user_log(t.user_log(), store, LOG_SINCE, rejected=f"{store.table}_rejected")
    return store.read_with_month()


def upsert_telemetry_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new curated load merged into the telemetry store without storing rows twice."""
    t = _tables(spark, data_dir)
    store = _adopt_telem(spark, t, "upsert")
    loads.upsert_telemetry(t.telem(), store, BACKFILL_START, BACKFILL_END)
    return store.read_with_month()


def write_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observer status written into an empty monthly table under one label, read back."""
    t = _tables(spark, data_dir)
    store = MonthlyStore(spark, f"{new_database(spark, 'write')}.observer_status", TELEM_STORE).create()
    store.write(t.active_observing(), INIT_BATCH)
    return store.read_with_month()


def scan_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """One month of the curated telemetry store, read through partition pruning."""
    stored = _tables(spark, data_dir).telem_stored()
    return stored.where(F.col("month") == REPORT_MONTH).select(*TELEM_STORE.names)


def scan_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated telemetry store for the night's window, reading only overlapping months."""
    return in_range(_tables(spark, data_dir).telem_stored(), NIGHT_START, NIGHT_END).select(*TELEM_STORE.names)


def compact_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed months of the telemetry store rewritten as few time-sorted files, read back."""
    store = _adopt_telem(spark, _tables(spark, data_dir), "compact")
    store.compact(["2024_10", "2024_11", "2024_12"])
    return store.read_with_month()


def concurrent_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a reader finds in each month before, during and after its compaction."""
    store = _adopt_telem(spark, _tables(spark, data_dir), "quiet")
    quiet, seen = QuietStore(store), []

    def look(month: str, moment: str) -> None:
        copies = quiet.read().where(F.col("month") == month).groupBy(*TELEM_STORE.names).agg(F.count(F.lit(1)).alias("n"))
        seen.append((month, moment, *copies.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()))

    for month in store.months():
        look(month, "before")
        quiet.write(month)
        quiet.switch(month)
        look(month, "during")
        quiet.clean(month)
        look(month, "after")
    return spark.createDataFrame(seen, "month string, moment string, row_count long, distinct_rows long")


def existing_months_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw telemetry whose month exists in the curated store's catalog."""
    t = _tables(spark, data_dir)
    listed = t.month_catalog().where(F.col("table_name") == "telem_stored").select("month")
    return quality.existing_months_only(t.telem(), listed)



# --- month catalog and retention ----------------------------------------------------

ROLLOVER_AS_OF = "2025-01-15"
ENSURE_AS_OF = "2025-02-10"
SCHEDULE_RUNS = ("2024-10-01", "2024-11-01", "2024-12-01", "2025-01-01", "2025-02-01")


def _expiring(t: Tables, as_of: str, catch_up: bool = False) -> list[str]:
    """The months that a run of the monthly routine drops."""
    actions = rollover.plan_rollover(t.month_catalog(), as_of, catch_up=catch_up).where(F.col("action") == "dropped")
    return [r[0] for r in actions.select("month").distinct().collect()]


def _catalog_with_stores(spark: SparkSession, t: Tables, purpose: str, months: list[str] | None = None,
                         tables: tuple[str, ...] = ("telem_stored", "user_log_stored")) -> MonthCatalog:
    """The catalog installed over fresh stores: listed months created, and rows of ``tables`` loaded.

    Only rows of ``months`` are loaded where given, those that the job acts on.
    """
    db = new_database(spark, purpose)
    stores = {
        "telem_stored": MonthlyStore(spark, f"{db}.telem_stored", TELEM_STORE).create(),
        "user_log_stored": MonthlyStore(spark, f"{db}.user_log_stored", LOG_STORE).create(),
        "test_telem_stored": MonthlyStore(spark, f"{db}.test_telem_stored", TELEM_STORE).create(),
    }
    for name in tables:
        rows = getattr(t, name)()
        loads.adopt(spark, rows if months is None else rows.where(F.col("month").isin(months)), stores[name].table, stores[name].kind)
    return MonthCatalog(spark, f"{db}.month_catalog", stores).install(t.month_catalog())


def monthly_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run of the monthly routine for every stored table; returns its actions."""
    t = _tables(spark, data_dir)
    cat = _catalog_with_stores(spark, t, "rollover", _expiring(t, ROLLOVER_AS_OF))
    return cat.run(ROLLOVER_AS_OF)


def monthly_rollover_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly routine with catch-up: every month older than the previous one is expired."""
    t = _tables(spark, data_dir)
    cat = _catalog_with_stores(spark, t, "catch_up", _expiring(t, ROLLOVER_AS_OF, catch_up=True))
    return cat.run(ROLLOVER_AS_OF, catch_up=True)


def ensure_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and next months created where missing; returns the months created."""
    cat = _catalog_with_stores(spark, _tables(spark, data_dir), "ensure", tables=())
    actions = rollover.plan_rollover(cat.read(), ENSURE_AS_OF).where(F.col("action") == "created").checkpoint()
    cat.apply(actions, ENSURE_AS_OF)
    return actions


def expire_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month two before the current one dropped from every table; returns the months dropped."""
    t = _tables(spark, data_dir)
    cat = _catalog_with_stores(spark, t, "expire", _expiring(t, ROLLOVER_AS_OF))
    actions = rollover.plan_rollover(cat.read(), ROLLOVER_AS_OF).where(F.col("action") == "dropped").checkpoint()
    cat.apply(actions, ROLLOVER_AS_OF)
    return actions


def archive_expired_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month that expires moved from every stored table to an archive; the archived rows, read back."""
    t = _tables(spark, data_dir)
    cat = _catalog_with_stores(spark, t, "archive", _expiring(t, ROLLOVER_AS_OF))
    archive = Archive(cat, f"{cat.table}__archive")
    archive.archive_expired(ROLLOVER_AS_OF)
    return archive.read()


def rollover_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog after replaying the routine on the first of each month, with creation dates."""
    cat = _catalog_with_stores(spark, _tables(spark, data_dir), "schedule", tables=())
    created = {}
    for as_of in SCHEDULE_RUNS:
        actions = cat.run(as_of)
        for r in actions.where(F.col("action") == "created").collect():
            created[(r["table_name"], r["month"])] = as_of
    dates = spark.createDataFrame([(k[0], k[1], v) for k, v in created.items()],
                                  "table_name string, month string, created_at string")
    listed = cat.read().select("table_name", "month").distinct()
    return listed.join(dates, ["table_name", "month"], "left").select(
        "table_name", "month", F.col("created_at").cast("date").alias("created_at"))


def season_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw telemetry and the monthly routine replayed together through the season, with every row accounted for."""
    db = new_database(spark, "season")
    store = MonthlyStore(spark, f"{db}.telem", TELEM_STORE).create()
    return season.replay_season(_tables(spark, data_dir).telem(), store, f"{db}.telem_refused")


def partition_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows whose physical name matches the legacy pattern ``partition_%``."""
    cat = _tables(spark, data_dir).month_catalog()
    return cat.where(like_pattern(F.col("partition_name"), "partition_%")).select(
        "table_name", "month", "partition_name")


def month_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of each stored table, listed or holding rows, with counts and time bounds."""
    t = _tables(spark, data_dir)
    return rollover.month_inventory(t.month_catalog(), {"telem_stored": t.telem_stored(),
                                                        "user_log_stored": t.user_log_stored()})


def truncate_user_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated log store emptied with its months kept; rows left per listed month."""
    t = _tables(spark, data_dir)
    cat = _catalog_with_stores(spark, t, "truncate", tables=("user_log_stored",))
    store = cat.stores["user_log_stored"]
    store.truncate()
    months = spark.createDataFrame([(m,) for m in store.months()], "month string")
    listed = cat.read().where(F.col("table_name") == "user_log_stored").select("month").distinct()
    counts = store.read_with_month().groupBy("month").agg(F.count(F.lit(1)).alias("row_count"))
    return (listed.join(months, "month", "left_semi").join(counts, "month", "left")
            .select("month", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


# --- change feeds -------------------------------------------------------------------

def feed_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One change message per row the telemetry backfill stores, read back from the feed."""
    t = _tables(spark, data_dir)
    db = new_database(spark, "feed_telem")
    store = MonthlyStore(spark, f"{db}.telem_stored", TELEM_STORE).create()
    label = loads.backfill_telemetry(t.telem(), store, BACKFILL_START, BACKFILL_END, batch=INIT_BATCH)
    feeds.publish_batch(store, label, f"{db}.telem_feed", TELEM_CHANNEL)
    return feeds.read_feed(spark, f"{db}.telem_feed")


def feed_user_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One change message per row the log backfill stores, read back from the feed."""
    t = _tables(spark, data_dir)
    db = new_database(spark, "feed_log")
    store = MonthlyStore(spark, f"{db}.user_log_stored", LOG_STORE).create()
    label = loads.backfill_user_log(t.user_log(), store, LOG_SINCE, batch=INIT_BATCH,
                                    rejected=f"{db}.user_log_rejected")
    feeds.publish_batch(store, label, f"{db}.user_log_feed", USER_LOG_CHANNEL)
    return feeds.read_feed(spark, f"{db}.user_log_feed")


# --- streams --------------------------------------------------------------------------

def _telem_stream(spark: SparkSession, t: Tables) -> DataFrame:
    return route.read_stream(spark, t.path("telem"), RAW_TELEM)


def route_telemetry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw telemetry streamed into the existing months of a curated store; the stored rows."""
    t = _tables(spark, data_dir)
    db = new_database(spark, "route_telem")
    store = MonthlyStore(spark, f"{db}.telem_stored", TELEM_STORE).create()
    listed = [r[0] for r in t.month_catalog().where(F.col("table_name") == "telem_stored")
              .select("month").distinct().collect()]
    store.add_months(listed)
    route.route_telemetry(_telem_stream(spark, t), store, f"{workspace(spark, 'route_telem')}/checkpoint",
                          f"{db}.telem_feed", f"{db}.telem_rejected")
    return store.read_with_month()


def route_user_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log entries streamed into the existing months of the curated log store; the rows it added."""
    t = _tables(spark, data_dir)
    db = new_database(spark, "route_log")
    store = loads.adopt(spark, t.user_log_stored(), f"{db}.user_log_stored", LOG_STORE)
    listed = [r[0] for r in t.month_catalog().where(F.col("table_name") == "user_log_stored")
              .select("month").distinct().collect()]
    store.add_months(listed)
    stream = route.read_stream(spark, t.path("user_log"), RAW_USER_LOG)
    route.route_user_log(stream, store, f"{workspace(spark, 'route_log')}/checkpoint",
                         f"{db}.user_log_feed", f"{db}.user_log_rejected")
    return store.read(with_partition=True).where(F.col("batch").startswith("stream-")).select(
        *LOG_STORE.names, "month")


def stream_device_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts per device and month kept by a stream over raw telemetry; the final table."""
    t = _tables(spark, data_dir)
    db = new_database(spark, "stream_counts")
    stateful.write_running_counts(_telem_stream(spark, t), f"{db}.device_month_counts",
                                  f"{workspace(spark, 'stream_counts')}/checkpoint")
    return spark.table(f"{db}.device_month_counts")


def stream_telemetry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The telemetry report kept current by a stream over the curated store, after its last row."""
    t = _tables(spark, data_dir)
    table = f"{new_database(spark, 'live_report')}.telemetry_report"
    stream = route.read_stream(spark, t.path("telem_stored"), STORED_TELEM)
    arrivals.keep_report(stream, table, f"{workspace(spark, 'live_report')}/checkpoint")
    return arrivals.read_report(spark, table)


def live_observing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observing periods kept current by a stream over raw telemetry, after its last row."""
    t = _tables(spark, data_dir)
    table = f"{new_database(spark, 'live_periods')}.heartbeats"
    listed = t.month_catalog().where(F.col("table_name") == "telem_stored").select("month").distinct().collect()
    arrivals.keep_periods(_telem_stream(spark, t), table, f"{workspace(spark, 'live_periods')}/checkpoint", [r[0] for r in listed])
    return arrivals.read_periods(spark, table)


def stream_dedupe_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw telemetry streamed with later copies removed; the rows passed on."""
    t = _tables(spark, data_dir)
    db = new_database(spark, "stream_dedupe")
    stateful.write_first_arrivals(_telem_stream(spark, t), f"{db}.telem_first",
                                  f"{workspace(spark, 'stream_dedupe')}/checkpoint")
    return spark.table(f"{db}.telem_first").drop("epoch")


def night_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per observing night: telemetry volume, comments, targets, observers and median seeing."""
    t = _tables(spark, data_dir)
    return reports.night_summary(_stored_telem(t), _stored_log(t), t.active_observing())


def month_storage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes, rows and time span per month and batch label of the curated telemetry store."""
    t = _tables(spark, data_dir)
    return storage_profile(spark.read.schema(STORED_TELEM).parquet(t.path("telem_stored")))
