"""Small column helpers: text joins, guarded values, patterns and JSON rows."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow.functions.payload import is_json_value
from obsflow.functions.timefmt import FEED_TIME


def like_pattern(col: Column, pattern: str) -> Column:
    """SQL LIKE: ``_`` is any one character, ``%`` any run; case-sensitive."""
    return col.like(pattern)


def json_scalar(col: Column) -> Column:
    """A column as JSON text: strings quoted and escaped, times in feed form, NULL as null."""
    text = F.to_json(F.array(col), {"timestampFormat": FEED_TIME})
    return F.substring(text, F.lit(2), F.length(text) - 2)


def row_json(*named: tuple[str, Column], json_columns: tuple[str, ...] = ()) -> Column:
    """One JSON object per row, keys in the given order and NULLs kept as null.

    Columns named in ``json_columns`` hold JSON text that is embedded verbatim as
    a JSON value when it is strict JSON, and as null when it is not.
    """
    pieces: list[Column] = []
    for i, (name, col) in enumerate(named):
        pieces.append(F.lit(("{" if i == 0 else ",") + json.dumps(name) + ":"))
        if name in json_columns:
            pieces.append(F.when(is_json_value(col), col).otherwise(F.lit("null")))
        else:
            pieces.append(json_scalar(col))
    pieces.append(F.lit("}"))
    return F.concat(*pieces)
