"""Result statements in DuckDB SQL, used to test the Spark jobs.

Each constant states what one job returns, over the tables registered as views
under their own names. They are written independently of the Spark code (the
field map is spelt out here by hand), so a test comparing the two checks both.
Numbers read from payloads are compared by value, since DuckDB and Spark spell
some of them differently (``0.00001`` against ``1.0E-5``).
"""

from __future__ import annotations

# A payload is read only when it is a strict JSON object. DuckDB's json_valid
# accepts NaN and Infinity, so those are refused separately.
_OBJ = ("(coalesce(try(json_type(msg)) = 'OBJECT', false) "
        "AND NOT regexp_matches(msg, '[:\\[,]\\s*-?(NaN|Infinity)'))")


def _f(path: str) -> str:
    return f"CASE WHEN {_OBJ} THEN try(json_extract_string(msg, '$.{path}')) END"


_UTC = "strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')"
_MONTH = "strftime(ts AT TIME ZONE 'UTC', '%Y_%m')"


def _cam(device: str, ec_test: bool, full: bool = True, gain: str = "emgain") -> str:
    g = f"device = '{device}'" + (" AND ec = 'telem_stdcam'" if ec_test else "")
    cols = [f"CASE WHEN {g} THEN {_f('exptime')} END AS {device}_exptime",
            f"CASE WHEN {g} THEN {_f('emGain')} END AS {device}_{gain}"]
    if full:
        cols += [f"CASE WHEN {g} THEN {_f('adcSpeed')} END AS {device}_read_out_speed",
                 f"CASE WHEN {g} THEN {_f('shutter.state')} END AS {device}_shutter_state",
                 f"CASE WHEN {g} THEN {_f('roi.h')} || 'x' || {_f('roi.w')} END AS {device}_roi"]
    return ",\n  ".join(cols)


def _stage(device: str) -> str:
    return f"CASE WHEN device = '{device}' THEN {_f('presetName')} END AS {device}"


def _telemetry(camsci1_ec: bool) -> str:
    return ",\n  ".join([
        f"CASE WHEN device = 'holoop' THEN {_f('state')} END AS holoop_state",
        f"CASE WHEN device = 'tcsi' AND ec = 'telem_telsee' THEN {_f('dimm_fwhm_corr')} END AS dimm_fwhm_corr",
        _stage("fwsci1"), _cam("camsci1", camsci1_ec), _stage("fwsci2"), _cam("camsci2", True),
        _cam("camwfs", True, full=False, gain="gain"),
        _stage("flipacq"), _stage("stagebs"), _stage("fwpupil"), _stage("fwfpm"), _stage("fwlyot"),
        _stage("stagescibs"), _stage("flipwfsf")])


_TELEM_NAMES = ("holoop_state, dimm_fwhm_corr, fwsci1, camsci1_exptime, camsci1_emgain, "
                "camsci1_read_out_speed, camsci1_shutter_state, camsci1_roi, fwsci2, camsci2_exptime, "
                "camsci2_emgain, camsci2_read_out_speed, camsci2_shutter_state, camsci2_roi, camwfs_exptime, "
                "camwfs_gain, flipacq, stagebs, fwpupil, fwfpm, fwlyot, stagescibs, flipwfsf")
_NULL23 = ", ".join(f"NULL::VARCHAR AS {c.strip()}" for c in _TELEM_NAMES.split(","))
_OBSNAME = f"CASE WHEN device = 'observers' THEN {_f('obsName')} END AS obsname"
_REPORT_BODY = f"{_UTC} AS ts_utc,\n  {_OBSNAME},\n  {_telemetry(True)}"

_BACKFILL_RULES = """(
    (ec = 'telem_stdcam' AND device IN ('camsci1', 'camsci2', 'camwfs'))
 OR (ec = 'telem_telsee' AND device = 'tcsi')
 OR device = 'holoop'
 OR (ec = 'telem_stage' AND device IN ('fwsci1', 'fwsci2', 'flipacq', 'stagebs', 'fwpupil', 'fwfpm',
                                        'fwlyot', 'stagescibs', 'flipwfsf'))
 OR device = 'observers')"""
_LIVE_RULES = _BACKFILL_RULES.replace("OR device = 'holoop'", "OR (ec = 'telem_loopgain' AND device = 'holoop')")

_NIGHT = "ts BETWEEN TIMESTAMPTZ '2024-11-18 00:00:00+00' AND TIMESTAMPTZ '2024-11-20 00:00:00+00'"
_BACKFILL_RANGE = "ts BETWEEN TIMESTAMPTZ '2024-11-01 00:00:00+00' AND TIMESTAMPTZ '2025-01-01 00:00:00+00'"
_LOG_SINCE = "ts >= TIMESTAMPTZ '2024-11-01 00:00:00+00'"

TELEMETRY_REPORT = f"""
SELECT rank() OVER (ORDER BY ts) AS ts_rank,
  {_REPORT_BODY}
FROM telem_stored
"""

PROJECT_FIELDS = f"""
SELECT ts, {_OBSNAME},
  {_telemetry(True)}
FROM telem_stored
"""

PROJECT_FIELDS_LOG = f"""
SELECT ts,
  {_telemetry(False)}
FROM telem_stored
"""

_COMMENTS = f"""SELECT {_UTC} AS ts_utc, {_f('message')} AS comments_changes,
  NULL::VARCHAR AS obsname, NULL::VARCHAR AS observer, {_NULL23}"""
_OBSERVERS = f"""SELECT {_UTC} AS ts_utc, NULL::VARCHAR AS comments_changes,
  {_f('obsName')} AS obsname, {_f('observer')} AS observer, {_NULL23}"""
_TELEM_ROWS = f"""SELECT {_UTC} AS ts_utc, NULL::VARCHAR AS comments_changes,
  NULL::VARCHAR AS obsname, NULL::VARCHAR AS observer,
  {_telemetry(False)}"""

PROJECT_COMMENTS = f"{_COMMENTS}\nFROM user_log_stored"
PROJECT_OBSERVERS = f"{_OBSERVERS}\nFROM active_observing"


def _combined(log: str = "user_log_stored", telem: str = "telem_stored") -> str:
    return f"""({_COMMENTS} FROM {log} WHERE {_NIGHT}
 UNION ALL {_OBSERVERS} FROM active_observing WHERE {_NIGHT}
 UNION ALL {_TELEM_ROWS} FROM {telem} WHERE {_NIGHT})"""


_LOG_ORDER = f"ts_utc, obsname, observer, comments_changes, {_TELEM_NAMES}"
_COMBINED_ORDER = f"ts_utc, comments_changes, obsname, observer, {_TELEM_NAMES}"
_ANY_TELEM = " OR ".join(f"{c.strip()} IS NOT NULL" for c in _TELEM_NAMES.split(","))

COMBINE_SOURCES = f"SELECT {_COMBINED_ORDER} FROM {_combined()} c"
COMMENTS_ONLY = f"SELECT {_LOG_ORDER} FROM {_combined()} c WHERE comments_changes IS NOT NULL"
DROP_EMPTY_TELEMETRY = f"SELECT {_COMBINED_ORDER} FROM {_combined()} c WHERE {_ANY_TELEM}"
FIRST_PER_KEY = f"""
SELECT DISTINCT ON (obsname, observer) {_LOG_ORDER}
FROM {_combined()} c
WHERE obsname IS NOT NULL OR observer IS NOT NULL
ORDER BY obsname, observer, ts_utc
"""


def _observation_log(last: str, log: str = "user_log_stored", telem: str = "telem_stored") -> str:
    return f"""
WITH c AS (SELECT * FROM {_combined(log, telem)} x)
SELECT * FROM (SELECT DISTINCT ON (obsname, observer) {_LOG_ORDER} FROM c
               WHERE obsname IS NOT NULL OR observer IS NOT NULL ORDER BY obsname, observer, ts_utc) f
UNION ALL SELECT {_LOG_ORDER} FROM c WHERE comments_changes IS NOT NULL
UNION ALL {last}
"""


OBSERVATION_LOG = _observation_log(f"SELECT {_LOG_ORDER} FROM c")
OBSERVATION_LOG_POSITIONAL = _observation_log(f"SELECT {_COMBINED_ORDER} FROM c")
OBSERVATION_LOG_WITH_VALUES = _observation_log(f"SELECT {_LOG_ORDER} FROM c WHERE {_ANY_TELEM}")

FILTER_EVENT_CODE = "SELECT ts, device, ec, msg FROM user_log WHERE ec = 'user_log'"
FILTER_TIME_RANGE = f"SELECT * FROM telem WHERE {_NIGHT}"
FILTER_SINCE = f"SELECT ts, device, ec, msg FROM user_log WHERE {_LOG_SINCE}"
FILTER_NOT_NULL = "SELECT * FROM telem WHERE ts IS NOT NULL"
ALLOW_LIST_BACKFILL = f"SELECT * FROM telem WHERE {_BACKFILL_RULES}"
ALLOW_LIST_LIVE = f"SELECT * FROM telem WHERE {_LIVE_RULES}"
FILTER_PAYLOAD = f"SELECT * FROM telem WHERE device = 'observers' AND {_f('observing')} = 'true'"
SCAN_RAW_TELEMETRY = "SELECT ts, device, ec, msg FROM telem"
SCAN_RAW_USER_LOG = "SELECT ts, device, ec, msg FROM user_log"
SORT_BY_TIME = "SELECT rank() OVER (ORDER BY ts) AS ts_rank, ts, device, msg, ec FROM telem_stored"
NEXT_TIMESTAMP = "SELECT ts, lead(ts) OVER (ORDER BY ts) AS next_ts FROM telem_stored"
LATEST_N = """SELECT rank() OVER (ORDER BY ts DESC) AS rank, ts, device, ec, msg
FROM user_log_stored ORDER BY ts DESC LIMIT 20"""
USER_LOG_BETWEEN = f"SELECT ts, device, ec, msg FROM user_log_stored WHERE {_NIGHT}"
SCAN_RANGE = f"SELECT ts, device, msg, ec FROM telem_stored WHERE {_NIGHT}"
SCAN_MONTH = "SELECT ts, device, msg, ec FROM telem_stored WHERE month = '2024_11'"

_BEATS = f"""SELECT ts FROM telem_stored
WHERE month = '2024_11' AND device = 'observers' AND {_f('observing')} = 'true'"""
OBSERVING_PERIODS = f"""SELECT ts AS observing_start, lead(ts) OVER (ORDER BY ts) AS observing_end
FROM ({_BEATS}) b"""
PERIOD_JOIN = f"""WITH p AS ({OBSERVING_PERIODS})
SELECT t.ts, t.device, t.msg, t.ec FROM telem_stored t
JOIN p ON t.ts BETWEEN p.observing_start AND p.observing_end"""
PERIOD_JOIN_LEFT = f"""WITH p AS ({OBSERVING_PERIODS})
SELECT t.ts, t.device, t.msg, t.ec FROM telem_stored t
JOIN p ON t.ts >= p.observing_start AND t.ts < p.observing_end"""
OBSERVING_REPORT = f"""WITH p AS ({OBSERVING_PERIODS}),
e AS (SELECT t.* FROM telem_stored t JOIN p ON t.ts BETWEEN p.observing_start AND p.observing_end)
SELECT rank() OVER (ORDER BY ts) AS ts_rank,
  {_REPORT_BODY}
FROM e"""

OBSERVING_SESSIONS = f"""WITH r AS (
  SELECT ts, bool_and(coalesce({_f('observing')} = 'true', false)) AS obs
  FROM telem_stored WHERE month = '2024_11' AND device = 'observers' GROUP BY ts),
s AS (SELECT ts, obs, lag(obs) OVER (ORDER BY ts) AS prev FROM r)
SELECT s.ts AS session_start,
  coalesce((SELECT min(r.ts) FROM r WHERE r.ts > s.ts AND NOT r.obs),
           TIMESTAMPTZ '2024-12-01 00:00:00+00') AS session_end
FROM s WHERE s.obs AND (s.prev IS NULL OR NOT s.prev)"""
OBSERVING_REPORT_SESSION = f"""WITH p AS ({OBSERVING_SESSIONS}),
e AS (SELECT t.* FROM telem_stored t JOIN p ON t.ts >= p.session_start AND t.ts < p.session_end)
SELECT rank() OVER (ORDER BY ts) AS ts_rank,
  {_REPORT_BODY}
FROM e"""
OBSERVING_TIME_BY_TARGET = f"""WITH p AS ({OBSERVING_SESSIONS}),
n AS (SELECT ts, min({_f('obsName')}) AS obsname FROM telem_stored
      WHERE month = '2024_11' AND device = 'observers' GROUP BY ts)
SELECT n.obsname, count(*) AS sessions,
  sum(epoch_us(p.session_end) - epoch_us(p.session_start)) / 3600e6 AS hours
FROM p LEFT JOIN n ON n.ts = p.session_start GROUP BY n.obsname"""

RECENT_USER_LOGS = """SELECT rank() OVER (ORDER BY ts DESC) AS rank, ts, device, ec, msg
FROM user_log WHERE ec = 'user_log' AND ts > TIMESTAMPTZ '2025-01-18 00:00:00+00'
ORDER BY ts DESC LIMIT 20"""

DEDUPE_RAW_TELEMETRY = """SELECT ts, device, msg, ec, count(*) AS copies, min(recv) AS first_recv
FROM telem GROUP BY ts, device, msg, ec"""
DEVICE_MONTH_COUNTS = f"""SELECT device, {_MONTH} AS month, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM telem GROUP BY ALL"""
PAYLOAD_KEY_PROFILE = f"""SELECT device, k AS payload_key, count(*) AS rows FROM (
  SELECT device, unnest(list_distinct(json_keys(msg))) AS k FROM telem WHERE {_OBJ}) GROUP BY ALL"""

_SEEING = f"""SELECT CAST((ts AT TIME ZONE 'UTC') - INTERVAL 12 HOUR AS DATE) AS night,
  CAST(json_extract(msg, '$.dimm_fwhm_corr') AS DOUBLE) AS v
FROM telem_stored WHERE device = 'tcsi' AND ec = 'telem_telsee' AND {_OBJ}
  AND json_type(msg, '$.dimm_fwhm_corr') IN ('DOUBLE', 'UBIGINT', 'BIGINT')"""
SEEING_BY_NIGHT = f"""SELECT night, count(*) AS readings, min(v) AS min_fwhm, max(v) AS max_fwhm,
  avg(v) AS mean_fwhm FROM ({_SEEING}) s GROUP BY night"""
SEEING_QUANTILES_APPROX = f"""SELECT night, quantile_disc(v, 0.5) AS p50, quantile_disc(v, 0.9) AS p90
FROM ({_SEEING}) s GROUP BY night"""
DISTINCT_TARGETS_APPROX = f"""SELECT {_MONTH} AS month, CAST(count(DISTINCT {_f('obsName')}) AS DOUBLE) AS distinct_targets
FROM telem WHERE device = 'observers' AND ts IS NOT NULL AND {_f('obsName')} IS NOT NULL GROUP BY ALL"""

PRESET_CHANGES = f"""WITH r AS (
  SELECT DISTINCT device, ts, {_f('presetName')} AS preset FROM telem_stored
  WHERE ec = 'telem_stage' AND device IN ('fwsci1', 'fwsci2', 'flipacq', 'stagebs', 'fwpupil', 'fwfpm',
                                           'fwlyot', 'stagescibs', 'flipwfsf')),
l AS (SELECT *, lag(preset) OVER w AS previous_preset, row_number() OVER w AS i FROM r
      WINDOW w AS (PARTITION BY device ORDER BY ts, preset NULLS FIRST))
SELECT device, ts, preset, previous_preset FROM l
WHERE i = 1 OR preset IS DISTINCT FROM previous_preset"""

HEARTBEAT_GAPS = """WITH d AS (SELECT DISTINCT device, ts FROM telem_stored),
l AS (SELECT device, lag(ts) OVER (PARTITION BY device ORDER BY ts) AS gap_start, ts AS gap_end FROM d)
SELECT device, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours
FROM l WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 2 * 3600e6"""

COMMENT_CONTEXT_ASOF = f"""SELECT c.ts, {_f('message').replace('msg', 'c.msg')} AS comment,
  (SELECT max({_f('presetName')}) FROM telem_stored t WHERE t.device = 'fwsci1' AND t.ec = 'telem_stage'
     AND t.ts = (SELECT max(u.ts) FROM telem_stored u WHERE u.device = 'fwsci1' AND u.ec = 'telem_stage'
                 AND u.ts <= c.ts AND {_f('presetName').replace('msg', 'u.msg')} IS NOT NULL)) AS fwsci1_preset,
  (SELECT max({_f('exptime')}) FROM telem_stored t WHERE t.device = 'camsci1' AND t.ec = 'telem_stdcam'
     AND t.ts = (SELECT max(u.ts) FROM telem_stored u WHERE u.device = 'camsci1' AND u.ec = 'telem_stdcam'
                 AND u.ts <= c.ts AND {_f('exptime').replace('msg', 'u.msg')} IS NOT NULL)) AS camsci1_exptime
FROM user_log_stored c"""

LATE_ARRIVALS = f"""SELECT *, {_MONTH} AS month, strftime(recv AT TIME ZONE 'UTC', '%Y_%m') AS recv_month,
  CAST(floor((epoch_us(recv) - epoch_us(ts)) / 1e6) AS BIGINT) AS lag_seconds
FROM telem WHERE ts IS NOT NULL AND strftime(recv AT TIME ZONE 'UTC', '%Y_%m') > {_MONTH}"""

QUARANTINE_RAW_TELEMETRY = f"""SELECT *, CASE
  WHEN ts IS NULL THEN 'null_ts'
  WHEN msg IS NULL OR NOT {_OBJ} THEN 'bad_payload'
  WHEN length(device) > 50 OR length(ec) > 20 THEN 'too_long'
  WHEN NOT coalesce({_BACKFILL_RULES}, false) THEN 'not_allowed'
  ELSE 'ok' END AS reason
FROM telem"""

BACKFILL_TELEMETRY = f"""SELECT ts, device, msg, ec, {_MONTH} AS month FROM telem
WHERE ts IS NOT NULL AND {_BACKFILL_RANGE} AND {_BACKFILL_RULES}"""
RAW_TO_REPORT = f"""SELECT rank() OVER (ORDER BY ts) AS ts_rank,
  {_REPORT_BODY}
FROM telem WHERE ts IS NOT NULL AND {_BACKFILL_RANGE} AND {_BACKFILL_RULES}"""

_LOG_CANDIDATES = f"SELECT ts, device, ec, msg FROM user_log WHERE ec = 'user_log' AND {_LOG_SINCE}"
BACKFILL_USER_LOG = f"""WITH c AS ({_LOG_CANDIDATES})
SELECT ts, device, ec, msg, {_MONTH} AS month FROM c
WHERE ts IN (SELECT ts FROM c GROUP BY ts HAVING count(*) = 1)"""
UNIQUE_KEY_CHECK = f"""WITH c AS ({_LOG_CANDIDATES})
SELECT c.*, CASE WHEN c.ts IN (SELECT ts FROM user_log_stored) THEN 'stored'
  WHEN c.ts IN (SELECT ts FROM c GROUP BY ts HAVING count(*) > 1) THEN 'repeated'
  ELSE 'accepted' END AS status FROM c"""
MERGE_USER_LOG_STORE = f"""WITH c AS ({_LOG_CANDIDATES})
SELECT ts, device, ec, msg, month FROM user_log_stored
UNION ALL
SELECT ts, device, ec, msg, {_MONTH} AS month FROM c
WHERE ts NOT IN (SELECT ts FROM user_log_stored)
  AND ts IN (SELECT ts FROM c GROUP BY ts HAVING count(*) = 1)"""
UPSERT_TELEMETRY_STORE = f"""WITH c AS (SELECT DISTINCT ts, device, msg, ec FROM telem
  WHERE ts IS NOT NULL AND {_BACKFILL_RANGE} AND {_BACKFILL_RULES})
SELECT ts, device, msg, ec, month FROM telem_stored
UNION ALL
SELECT ts, device, msg, ec, {_MONTH} AS month FROM c
WHERE NOT EXISTS (SELECT 1 FROM telem_stored s WHERE s.ts IS NOT DISTINCT FROM c.ts
  AND s.device IS NOT DISTINCT FROM c.device AND s.msg IS NOT DISTINCT FROM c.msg
  AND s.ec IS NOT DISTINCT FROM c.ec)"""
RAW_TO_OBSERVATION_LOG = _observation_log(
    f"SELECT {_LOG_ORDER} FROM c",
    log=f"(WITH c0 AS ({_LOG_CANDIDATES}) SELECT * FROM c0 WHERE ts IN "
        f"(SELECT ts FROM c0 GROUP BY ts HAVING count(*) = 1))",
    telem=f"(SELECT * FROM telem WHERE ts IS NOT NULL AND {_BACKFILL_RANGE} AND {_BACKFILL_RULES})")

WRITE_MONTHLY = f"SELECT ts, device, msg, ec, {_MONTH} AS month FROM active_observing"
COMPACT_MONTHS = "SELECT ts, device, msg, ec, month FROM telem_stored"
EXISTING_MONTHS_ONLY = f"""SELECT *, {_MONTH} AS month FROM telem WHERE ts IS NOT NULL
AND {_MONTH} IN (SELECT month FROM month_catalog WHERE table_name = 'telem_stored')"""
PARTITION_NAME_MATCH = """SELECT table_name, month, partition_name FROM month_catalog
WHERE partition_name LIKE 'partition_%'"""
MONTH_INVENTORY = """WITH counts AS (
  SELECT 'telem_stored' AS table_name, month, count(*) AS n, min(ts) AS lo, max(ts) AS hi FROM telem_stored GROUP BY month
  UNION ALL
  SELECT 'user_log_stored', month, count(*), min(ts), max(ts) FROM user_log_stored GROUP BY month),
listed AS (SELECT DISTINCT table_name, month FROM month_catalog)
SELECT coalesce(l.table_name, c.table_name) AS table_name, coalesce(l.month, c.month) AS month,
  l.month IS NOT NULL AS listed, coalesce(c.n, 0) AS row_count, c.lo AS first_ts, c.hi AS last_ts
FROM listed l FULL OUTER JOIN counts c ON l.table_name = c.table_name AND l.month = c.month"""
TRUNCATE_USER_LOG = """SELECT DISTINCT month, 0::BIGINT AS row_count FROM month_catalog
WHERE table_name = 'user_log_stored'"""

ROUTE_TELEMETRY_STREAM = f"""SELECT ts, device, msg, ec, {_MONTH} AS month FROM telem
WHERE ts IS NOT NULL AND {_LIVE_RULES}
  AND {_MONTH} IN (SELECT month FROM month_catalog WHERE table_name = 'telem_stored')
  AND coalesce(length(device) <= 50, true) AND coalesce(length(ec) <= 20, true)"""
ROUTE_USER_LOG_STREAM = f"""WITH c AS (SELECT ts, device, ec, msg FROM user_log
  WHERE ts IS NOT NULL AND ec = 'user_log'
    AND {_MONTH} IN (SELECT month FROM month_catalog WHERE table_name = 'user_log_stored'))
SELECT ts, device, ec, msg, {_MONTH} AS month FROM c
WHERE ts NOT IN (SELECT ts FROM user_log_stored)
  AND ts IN (SELECT ts FROM c GROUP BY ts HAVING count(*) = 1)"""
STREAM_DEVICE_MONTH_COUNTS = f"SELECT device, {_MONTH} AS month, count(*) AS rows FROM telem GROUP BY ALL"
STREAM_DEDUPE_TELEMETRY = "SELECT ts, device, msg, ec, min(recv) AS recv FROM telem GROUP BY ts, device, msg, ec"

_SETTINGS = ("exptime", "emgain", "read_out_speed", "shutter_state", "roi")
_CAMERA_READINGS = f"""SELECT DISTINCT device, ts, msg, {_f('exptime')} AS exptime, {_f('emGain')} AS emgain,
  {_f('adcSpeed')} AS read_out_speed, {_f('shutter.state')} AS shutter_state,
  {_f('roi.h')} || 'x' || {_f('roi.w')} AS roi
FROM telem_stored WHERE device IN ('camsci1', 'camsci2') AND ec = 'telem_stdcam'"""


def _same(c: str) -> str:
    return (f"(r.{c} IS NOT DISTINCT FROM r.prev_{c} OR "
            f"coalesce(TRY_CAST(r.{c} AS DOUBLE) = TRY_CAST(r.prev_{c} AS DOUBLE), false))")


CAMERA_SETTING_CHANGES = f"""WITH c AS ({_CAMERA_READINGS}),
r AS (SELECT *, row_number() OVER w AS i,
  {", ".join(f"lag({c}) OVER w AS prev_{c}" for c in _SETTINGS)}
  FROM c WINDOW w AS (PARTITION BY device ORDER BY ts, msg))
SELECT device, ts, {", ".join(_SETTINGS)} FROM r
WHERE i = 1 OR NOT ({" AND ".join(_same(c) for c in _SETTINGS)})"""

_NIGHT_OF = "CAST((ts AT TIME ZONE 'UTC') - INTERVAL 12 HOUR AS DATE)"
NIGHT_SUMMARY_COUNTS = f"""WITH v AS (SELECT {_NIGHT_OF} AS night, count(*) AS telemetry_rows FROM telem_stored
    WHERE ts IS NOT NULL GROUP BY 1),
c AS (SELECT {_NIGHT_OF} AS night, count(*) AS comments FROM user_log_stored
    WHERE ts IS NOT NULL AND {_f('message')} IS NOT NULL GROUP BY 1),
p AS (SELECT {_NIGHT_OF} AS night, count(DISTINCT {_f('obsName')}) AS targets,
    count(DISTINCT {_f('observer')}) AS observers FROM active_observing WHERE ts IS NOT NULL GROUP BY 1),
s AS (SELECT night, count(*) AS seeing_readings FROM ({_SEEING}) x GROUP BY 1),
n AS (SELECT night FROM v UNION SELECT night FROM c UNION SELECT night FROM p UNION SELECT night FROM s)
SELECT n.night, coalesce(telemetry_rows, 0) AS telemetry_rows, coalesce(comments, 0) AS comments,
  coalesce(targets, 0) AS targets, coalesce(observers, 0) AS observers,
  coalesce(seeing_readings, 0) AS seeing_readings
FROM n LEFT JOIN v USING (night) LEFT JOIN c USING (night) LEFT JOIN p USING (night) LEFT JOIN s USING (night)"""

# Query name -> statement.
_STATUS = ",\n  ".join([_OBSNAME, f"CASE WHEN device = 'observers' THEN {_f('observer')} END AS observer",
                       f"CASE WHEN device = 'observers' THEN {_f('observing')} END AS observing"])
_STATE_NAMES = ["obsname", "observer", "observing"] + [c.strip() for c in _TELEM_NAMES.split(",")]
INSTRUMENT_STATE_TIMELINE = f"""WITH r AS (SELECT ts, msg, {_STATUS}, {_telemetry(True)} FROM telem_stored),
m AS (SELECT ts, {", ".join(f"arg_max({c}, msg) FILTER ({c} IS NOT NULL) AS {c}" for c in _STATE_NAMES)} FROM r GROUP BY ts)
SELECT ts, {", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in _STATE_NAMES)} FROM m
WINDOW w AS (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
OPEN_SHUTTER_TIME = f"""WITH s AS ({INSTRUMENT_STATE_TIMELINE}),
h AS (SELECT *, coalesce(epoch_us(lead(ts) OVER (ORDER BY ts)) - epoch_us(ts), 0) AS held FROM s),
c AS (SELECT 'camsci1' AS camera, obsname, fwsci1 AS filter_preset, held FROM h
      WHERE observing = 'true' AND camsci1_shutter_state = 'OPEN'
      UNION ALL SELECT 'camsci2', obsname, fwsci2, held FROM h WHERE observing = 'true' AND camsci2_shutter_state = 'OPEN')
SELECT camera, obsname, filter_preset, sum(held) / 3600000000.0 AS hours FROM c GROUP BY ALL"""
_SETTING = ("exptime", "emgain", "read_out_speed", "roi")
_BY_VALUE = ", ".join(f"coalesce(TRY_CAST({c} AS DOUBLE)::VARCHAR, {c}) AS k_{c}" for c in _SETTING)
_KEYS = ", ".join(f"k_{c}" for c in _SETTING)
DARK_FRAMES_DUE = f"""WITH s AS ({INSTRUMENT_STATE_TIMELINE}),
h AS (SELECT *, {_NIGHT_OF} AS night, coalesce(epoch_us(lead(ts) OVER (ORDER BY ts)) - epoch_us(ts), 0) AS held FROM s),
c AS ({" UNION ALL ".join(f"SELECT '{c}' AS camera, ts, night, held, observing, {c}_shutter_state AS shutter, "
                          + ", ".join(f"{c}_{n} AS {n}" for n in _SETTING) + " FROM h" for c in ("camsci1", "camsci2"))}),
k AS (SELECT *, {_BY_VALUE} FROM c),
u AS (SELECT night, camera, {_KEYS}, {", ".join(f"min({c}) AS {c}" for c in _SETTING)}, sum(held) / 3600000000.0 AS hours
      FROM k WHERE observing = 'true' AND shutter = 'OPEN' GROUP BY night, camera, {_KEYS})
SELECT night, camera, {", ".join(_SETTING)}, hours, (SELECT max(ts) FROM k WHERE k.shutter = 'SHUT' AND k.camera = u.camera
  AND k.night <= u.night AND {" AND ".join(f"k.k_{c} IS NOT DISTINCT FROM u.k_{c}" for c in _SETTING)}) AS last_dark FROM u"""
RECONCILE_TELEMETRY_STORE = f"""WITH l AS (SELECT DISTINCT month FROM month_catalog WHERE table_name = 'telem_stored'),
a AS (SELECT ts, device, msg, ec, {_MONTH} AS month, 1 AS r, 0 AS s FROM telem WHERE {_BACKFILL_RULES}
      UNION ALL SELECT ts, device, msg, ec, {_MONTH}, 0, 1 FROM telem_stored),
n AS (SELECT ts, device, msg, ec, month, sum(r) AS r, sum(s) AS s FROM a WHERE month IN (SELECT month FROM l) GROUP BY ALL)
SELECT device, month, sum(r)::BIGINT AS raw_rows, sum(s)::BIGINT AS stored_rows, sum(greatest(r - s, 0))::BIGINT AS missing_rows,
  sum(greatest(s - r, 0))::BIGINT AS surplus_rows FROM n GROUP BY device, month"""
_NIGHT = "((ts AT TIME ZONE 'UTC') - INTERVAL 12 HOURS)::DATE AS night"
NIGHTLY_OBSERVATION_LOGS = f"""WITH s AS (SELECT {_NIGHT}, {_UTC} AS ts_utc, {_STATUS} FROM telem_stored),
t AS (SELECT {_NIGHT}, {_UTC} AS ts_utc, NULL::VARCHAR AS obsname, NULL::VARCHAR AS observer, NULL::VARCHAR AS comments_changes,
      {_telemetry(False)} FROM telem_stored)
SELECT night, min(ts_utc) AS ts_utc, obsname, observer, NULL::VARCHAR AS comments_changes, {_NULL23} FROM s
WHERE observing = 'true' AND (obsname IS NOT NULL OR observer IS NOT NULL) GROUP BY night, obsname, observer
UNION ALL SELECT {_NIGHT}, {_UTC}, NULL, NULL, {_f("message")}, {_NULL23} FROM user_log_stored WHERE {_f("message")} IS NOT NULL
UNION ALL SELECT * FROM t WHERE coalesce({_TELEM_NAMES}) IS NOT NULL"""
ARCHIVE_EXPIRED_MONTH = """SELECT 'telem_stored' AS table_name, ts, device, ec, msg, month, batch FROM telem_stored
WHERE month = '2024_11' AND month IN (SELECT month FROM month_catalog WHERE table_name = 'telem_stored')
UNION ALL SELECT 'user_log_stored', ts, device, ec, msg, month, batch FROM user_log_stored
WHERE month = '2024_11' AND month IN (SELECT month FROM month_catalog WHERE table_name = 'user_log_stored')"""
LIVE_OBSERVING_PERIODS = f"""SELECT ts AS observing_start, lead(ts) OVER (ORDER BY ts) AS observing_end
FROM ({ROUTE_TELEMETRY_STREAM}) WHERE device = 'observers' AND {_f("observing")} = 'true'"""
CONCURRENT_COMPACTION = """WITH d AS (SELECT month, count(*) AS n FROM telem_stored GROUP BY month, ts, device, msg, ec)
SELECT month, moment, sum(n)::BIGINT AS row_count, count(*) AS distinct_rows
FROM d, (VALUES ('before'), ('during'), ('after')) AS m(moment) GROUP BY month, moment"""
_RUN = "date_trunc('month', recv AT TIME ZONE 'UTC')"
SEASON_REPLAY = f"""WITH b AS (SELECT min({_RUN}) AS lo, max({_RUN}) AS hi FROM telem),
r AS (SELECT lo, unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS run FROM b),
e AS (SELECT strftime(run, '%Y_%m') AS run_month, strftime(run + to_months(k), '%Y_%m') AS month, k > -2 AS alive
      FROM r, (VALUES (-2), (-1), (0), (1)) AS o(k) WHERE k >= 0 OR run + to_months(k) >= lo),
c AS (SELECT strftime({_RUN}, '%Y_%m') AS run_month, {_MONTH} AS month, count(*) AS n FROM telem
      WHERE ts IS NOT NULL AND {_LIVE_RULES} AND coalesce(length(ec) <= 20, true) GROUP BY ALL),
s AS (SELECT run_month, month, alive, coalesce(n, 0) AS n, CASE WHEN alive THEN coalesce(n, 0) ELSE 0 END AS stored
      FROM e FULL JOIN c USING (run_month, month)),
t AS (SELECT *, sum(stored) OVER (PARTITION BY month ORDER BY run_month) AS total FROM s)
SELECT run_month, month, CASE WHEN NOT alive THEN total ELSE 0 END::BIGINT AS dropped, stored, n - stored AS refused,
  CASE WHEN alive THEN total ELSE 0 END::BIGINT AS held FROM t"""

STATEMENTS = {
    "season_replay": SEASON_REPLAY,
    "concurrent_compaction": CONCURRENT_COMPACTION,
    "instrument_state_timeline": INSTRUMENT_STATE_TIMELINE,
    "open_shutter_time": OPEN_SHUTTER_TIME,
    "dark_frames_due": DARK_FRAMES_DUE,
    "reconcile_telemetry_store": RECONCILE_TELEMETRY_STORE,
    "nightly_observation_logs": NIGHTLY_OBSERVATION_LOGS,
    "archive_expired_month": ARCHIVE_EXPIRED_MONTH,
    "stream_telemetry_report": TELEMETRY_REPORT,
    "live_observing_periods": LIVE_OBSERVING_PERIODS,
    "telemetry_report": TELEMETRY_REPORT,
    "project_fields": PROJECT_FIELDS,
    "project_fields_log": PROJECT_FIELDS_LOG,
    "project_comments": PROJECT_COMMENTS,
    "project_observers": PROJECT_OBSERVERS,
    "combine_sources": COMBINE_SOURCES,
    "comments_only": COMMENTS_ONLY,
    "drop_empty_telemetry": DROP_EMPTY_TELEMETRY,
    "first_per_key": FIRST_PER_KEY,
    "observation_log": OBSERVATION_LOG,
    "observation_log_positional": OBSERVATION_LOG_POSITIONAL,
    "observation_log_with_values": OBSERVATION_LOG_WITH_VALUES,
    "filter_event_code": FILTER_EVENT_CODE,
    "filter_time_range": FILTER_TIME_RANGE,
    "filter_since": FILTER_SINCE,
    "filter_not_null": FILTER_NOT_NULL,
    "allow_list_backfill": ALLOW_LIST_BACKFILL,
    "allow_list_live": ALLOW_LIST_LIVE,
    "filter_payload": FILTER_PAYLOAD,
    "scan_raw_telemetry": SCAN_RAW_TELEMETRY,
    "scan_raw_user_log": SCAN_RAW_USER_LOG,
    "sort_by_time": SORT_BY_TIME,
    "next_timestamp": NEXT_TIMESTAMP,
    "latest_n": LATEST_N,
    "user_log_between": USER_LOG_BETWEEN,
    "scan_range": SCAN_RANGE,
    "scan_month": SCAN_MONTH,
    "observing_periods": OBSERVING_PERIODS,
    "period_join": PERIOD_JOIN,
    "period_join_left": PERIOD_JOIN_LEFT,
    "observing_report": OBSERVING_REPORT,
    "observing_sessions": OBSERVING_SESSIONS,
    "observing_report_session": OBSERVING_REPORT_SESSION,
    "observing_time_by_target": OBSERVING_TIME_BY_TARGET,
    "recent_user_logs": RECENT_USER_LOGS,
    "dedupe_raw_telemetry": DEDUPE_RAW_TELEMETRY,
    "device_month_counts": DEVICE_MONTH_COUNTS,
    "payload_key_profile": PAYLOAD_KEY_PROFILE,
    "seeing_by_night": SEEING_BY_NIGHT,
    "preset_changes": PRESET_CHANGES,
    "camera_setting_changes": CAMERA_SETTING_CHANGES,
    "heartbeat_gaps": HEARTBEAT_GAPS,
    "comment_context_asof": COMMENT_CONTEXT_ASOF,
    "late_arrivals": LATE_ARRIVALS,
    "quarantine_raw_telemetry": QUARANTINE_RAW_TELEMETRY,
    "backfill_telemetry": BACKFILL_TELEMETRY,
    "raw_to_report": RAW_TO_REPORT,
    "backfill_user_log": BACKFILL_USER_LOG,
    "unique_key_check": UNIQUE_KEY_CHECK,
    "merge_user_log_store": MERGE_USER_LOG_STORE,
    "upsert_telemetry_store": UPSERT_TELEMETRY_STORE,
    "raw_to_observation_log": RAW_TO_OBSERVATION_LOG,
    "write_monthly": WRITE_MONTHLY,
    "compact_months": COMPACT_MONTHS,
    "existing_months_only": EXISTING_MONTHS_ONLY,
    "partition_name_match": PARTITION_NAME_MATCH,
    "month_inventory": MONTH_INVENTORY,
    "truncate_user_log": TRUNCATE_USER_LOG,
    "route_telemetry_stream": ROUTE_TELEMETRY_STREAM,
    "route_user_log_stream": ROUTE_USER_LOG_STREAM,
    "stream_device_month_counts": STREAM_DEVICE_MONTH_COUNTS,
    "stream_dedupe_telemetry": STREAM_DEDUPE_TELEMETRY,
}
