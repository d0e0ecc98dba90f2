"""Reading JSON payloads kept as text.

Every field is read as text, as a path lookup on a JSON object: strings come
back unquoted, numbers and booleans as their JSON spelling (numbers pass through
a double, so ``1.50`` reads ``1.5``), and a missing key, a JSON null, a path
through a non-object or a payload that is not strict JSON gives NULL.

Strictness: the text is parsed as the first element of a JSON array whose second
element states the text's hash, which no text can state itself, with single quotes and ``NaN`` refused. Text
after the object breaks the array, or ends it before that second element, so
truncated, doubled or padded payloads all read as NULL. This is one Jackson pass
per row, inside the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, MapType, StringType, StructField, StructType

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


#: Key of the element that closes the array; see the module's text.
END = "_end"


def _end_mark(msg: Column) -> Column:
    return F.concat(F.lit(f'{{"{END}":'), F.xxhash64(msg), F.lit("}"))


def _wrapped(msg: Column) -> Column:
    return F.concat(F.lit("["), msg, F.lit(","), _end_mark(msg), F.lit("]"))


def _first_element(arr: Column, msg: Column) -> Column:
    """The array's first element when the end mark is its second and last, else NULL.

    The parsed array is bound once in a lambda: referring to it twice in a
    CASE expression would parse the payload twice.
    """
    return F.get(F.transform(F.array(arr), lambda a: F.when(
        (F.size(a) == 2) & (F.get(a, 1)[END] == F.xxhash64(msg).cast("string")), F.get(a, 0))), 0)


def paths_schema(paths: Iterable[Sequence[str]], leaf: DataType = StringType()) -> StructType:
    """A struct schema holding the given key paths, every leaf a string unless ``leaf`` says otherwise."""
    tree: dict = {}
    for path in paths:
        node = tree
        for i, key in enumerate(path):
            if i == len(path) - 1:
                node.setdefault(key, None)
            else:
                child = node.get(key)
                if not isinstance(child, dict):
                    child = {}
                    node[key] = child
                node = child

    def build(node: Mapping) -> StructType:
        fields = []
        for key, child in node.items():
            kind = leaf if child is None else build(child)
            fields.append(StructField(key, kind, True))
        return StructType(fields)

    return build(tree)


def parse_object(msg: Column, schema: StructType) -> Column:
    """The payload as a struct of the schema's paths; NULL unless a strict JSON object.

    A nested path whose value is not an object gives NULL for that path only.
    """
    marked = StructType([*(f for f in schema.fields if f.name != END), StructField(END, StringType())])
    return _first_element(F.from_json(_wrapped(msg), ArrayType(marked), STRICT_JSON), msg)


def parse_fields(msg: Column, paths: Iterable[Sequence[str]], leaf: DataType = StringType()) -> Column:
    """``parse_object`` for a list of key paths; with a double as ``leaf``, values that are no JSON numbers are NULL."""
    return parse_object(msg, paths_schema(paths, leaf))


def json_text(msg: Column, key: str) -> Column:
    """A top-level field as text, like ``msg ->> key``."""
    return parse_fields(msg, [(key,)]).getField(key)


def json_nested_text(msg: Column, *path: str) -> Column:
    """A nested field as text, like ``msg -> a ->> b``."""
    value = parse_fields(msg, [path])
    for key in path:
        value = value.getField(key)
    return value


def field_of(parsed: Column, path: Sequence[str]) -> Column:
    """Follow a key path inside a struct made by ``parse_object``."""
    value = parsed
    for key in path:
        value = value.getField(key)
    return value


def object_map(msg: Column) -> Column:
    """Top-level keys to value text; NULL unless a strict JSON object.

    Escapes in keys are decoded; a key repeated in one object keeps its last value.
    """
    return _first_element(F.from_json(_wrapped(msg), ArrayType(MapType(StringType(), StringType())),
                                      STRICT_JSON), msg)


def is_json_object(msg: Column) -> Column:
    """True when the text is strict JSON with an object at top level (never NULL)."""
    return F.coalesce(object_map(msg).isNotNull(), F.lit(False))


def is_json_value(msg: Column) -> Column:
    """True when the text is one strict JSON value of any kind (never NULL)."""
    arr = F.from_json(_wrapped(msg), ArrayType(StringType()), STRICT_JSON)
    return F.coalesce((F.size(arr) == 2) & (F.get(arr, 1) == _end_mark(msg)), F.lit(False))


def json_number(msg: Column, key: str) -> Column:
    """A top-level field as a double when it holds a JSON number, else NULL.

    Strings (even numeric-looking ones), booleans, objects and nulls give NULL.
    """
    schema = StructType([StructField(key, DoubleType(), True)])
    return parse_object(msg, schema).getField(key)
