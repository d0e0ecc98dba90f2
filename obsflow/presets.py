"""Allow-lists and payload field maps, kept as plain data.

The operators take these as arguments, so any ``(ts, device, ec, msg)`` table
can be curated or reported with its own rules. The presets below are the
observatory's own settings.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """One allow-list rule: a device set, and an event code unless ``ec`` is None.

    ``ec=None`` means any event code, NULL included. Comparisons are exact.
    """

    devices: tuple[str, ...]
    ec: str | None = None


# Stage devices that report a named preset position.
STAGE_DEVICES = ("fwsci1", "fwsci2", "flipacq", "stagebs", "fwpupil", "fwfpm",
                 "fwlyot", "stagescibs", "flipwfsf")

# Cameras that report the standard camera telemetry.
CAMERA_DEVICES = ("camsci1", "camsci2", "camwfs")

# Loading allow-list used by bulk backfills; holoop passes with any event code.
BACKFILL_RULES = (
    Rule(CAMERA_DEVICES, "telem_stdcam"),
    Rule(("tcsi",), "telem_telsee"),
    Rule(("holoop",)),
    Rule(STAGE_DEVICES, "telem_stage"),
    Rule(("observers",)),
)

# Routing allow-list used on arrival; holoop needs its loop-gain event code.
LIVE_RULES = (
    Rule(("observers",)),
    Rule(CAMERA_DEVICES, "telem_stdcam"),
    Rule(("holoop",), "telem_loopgain"),
    Rule(("tcsi",), "telem_telsee"),
    Rule(STAGE_DEVICES, "telem_stage"),
)


@dataclass(frozen=True)
class Field:
    """One sparse report column: a payload value shown only on one device's rows.

    ``paths`` holds one or more key paths into the payload; several paths are
    joined with ``sep`` and the result is NULL when any part is NULL. ``ec``
    additionally requires that event code; None means no event-code test.
    """

    column: str
    device: str
    ec: str | None
    paths: tuple[tuple[str, ...], ...]
    sep: str = "x"


def _one(column: str, device: str, ec: str | None, *path: str) -> Field:
    return Field(column, device, ec, (tuple(path),))


def _roi(column: str, device: str, ec: str | None) -> Field:
    return Field(column, device, ec, (("roi", "h"), ("roi", "w")))


def _camera(prefix: str, device: str, ec: str | None, gain_name: str = "emgain",
            full: bool = True) -> list[Field]:
    fields = [_one(f"{prefix}_exptime", device, ec, "exptime"),
              _one(f"{prefix}_{gain_name}", device, ec, "emGain")]
    if full:
        fields += [_one(f"{prefix}_read_out_speed", device, ec, "adcSpeed"),
                   _one(f"{prefix}_shutter_state", device, ec, "shutter", "state"),
                   _roi(f"{prefix}_roi", device, ec)]
    return fields


def _telemetry_fields(camsci1_ec: str | None) -> tuple[Field, ...]:
    stage = {d: _one(d, d, None, "presetName") for d in STAGE_DEVICES}
    return tuple(
        [_one("holoop_state", "holoop", None, "state"),
         _one("dimm_fwhm_corr", "tcsi", "telem_telsee", "dimm_fwhm_corr"),
         stage["fwsci1"]]
        + _camera("camsci1", "camsci1", camsci1_ec)
        + [stage["fwsci2"]]
        + _camera("camsci2", "camsci2", "telem_stdcam")
        + _camera("camwfs", "camwfs", "telem_stdcam", gain_name="gain", full=False)
        + [stage[d] for d in ("flipacq", "stagebs", "fwpupil", "fwfpm", "fwlyot",
                              "stagescibs", "flipwfsf")]
    )


# The 23 telemetry columns of the report, in output order.
REPORT_FIELDS = _telemetry_fields("telem_stdcam")

# The observation log's map: the same columns, but camsci1 has no event-code test.
LOG_FIELDS = _telemetry_fields(None)

TELEMETRY_COLUMNS = tuple(f.column for f in REPORT_FIELDS)

# The report's target column, shown on observer rows.
OBSNAME_FIELD = _one("obsname", "observers", None, "obsName")

# Everything that observer status says.
STATUS_FIELDS = (OBSNAME_FIELD, _one("observer", "observers", None, "observer"),
                 _one("observing", "observers", None, "observing"))

# Column orders of the observation log's pieces.
COMBINED_COLUMNS = ("ts_utc", "comments_changes", "obsname", "observer") + TELEMETRY_COLUMNS
LOG_COLUMNS = ("ts_utc", "obsname", "observer", "comments_changes") + TELEMETRY_COLUMNS
REPORT_COLUMNS = ("ts_rank", "ts_utc", "obsname") + TELEMETRY_COLUMNS

# Store length limits on the curated tables.
TELEM_LIMITS = {"device": 50, "ec": 20}
LOG_LIMITS = {"device": 50, "ec": 50}

# Event code of operator log entries, and the change-feed channels.
USER_LOG_EC = "user_log"
TELEM_CHANNEL = "telem_updated"
USER_LOG_CHANNEL = "user_log_update"
