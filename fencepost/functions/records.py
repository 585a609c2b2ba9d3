"""Node records and their two wire forms.

A node record has nine fields in fixed order.  On the node topic a record
travels as its cells joined by commas, missing cells written ``nan``, the whole
wrapped as a JSON string.  Matched events leave as the bare comma-joined line.
Decoding, validation, rendering and encoding are all built-in Column
expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fencepost.functions.text import decimal_or_null, json_string, shortest_double_text, text_or_nan

NODE_FIELDS = [
    "node_id",
    "project_id",
    "vsn",
    "address",
    "lat",
    "lon",
    "description",
    "start_timestamp",
    "end_timestamp",
]

NODE_SCHEMA = StructType(
    [StructField(f, DoubleType() if f in ("lat", "lon") else StringType()) for f in NODE_FIELDS]
)

# Validation outcomes, in the order the rules are checked.
OK = "ok"
NULL_OR_EMPTY = "null_or_empty"
TOO_FEW_FIELDS = "too_few_fields"
BAD_COORDINATE = "bad_coordinate"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


PARTS = "_parts"
LAT = "_lat"
LON = "_lon"


def _unquoted(value: Column) -> Column:
    # One leading and one trailing double quote come off where present.
    a = F.when(F.startswith(value, F.lit('"')), F.substr(value, F.lit(2))).otherwise(value)
    return F.when(F.endswith(a, F.lit('"')), F.substr(a, F.lit(1), F.length(a) - 1)).otherwise(a)


def split_fields(value: Column) -> Column:
    """The comma-separated fields of a message value, empty fields kept at either end."""
    return F.split(_unquoted(value), ",", -1)


def parsed(messages: DataFrame, value: str = "value") -> DataFrame:
    """Messages with ``_parts`` (the value's fields) and ``_lat``, ``_lon`` (the parsed coordinates).

    Each comes out of a one-row generator, so it is computed exactly once per
    row: Catalyst cannot copy a generator's output into each predicate and
    projection that reads it, which would split the same text and parse the
    same numbers a dozen times per row.
    """
    split = messages.select("*", F.inline(F.array(F.struct(split_fields(F.col(value)).alias(PARTS)))))
    coords = F.struct(decimal_or_null(F.get(F.col(PARTS), 4)).alias(LAT), decimal_or_null(F.get(F.col(PARTS), 5)).alias(LON))
    return split.select("*", F.inline(F.array(coords)))


def status_of(value: Column, parts: Column, lat: Column | None = None, lon: Column | None = None) -> Column:
    """``ok`` for a well-formed message, else the first rule it breaks.

    ``lat`` and ``lon`` are the parsed coordinates when already at hand.
    """
    lat = decimal_or_null(F.get(parts, 4)) if lat is None else lat
    lon = decimal_or_null(F.get(parts, 5)) if lon is None else lon
    return (
        F.when(value.isNull() | (value == ""), F.lit(NULL_OR_EMPTY))
        .when(F.size(parts) < 9, F.lit(TOO_FEW_FIELDS))
        .when(lat.isNull() | lon.isNull(), F.lit(BAD_COORDINATE))
        .otherwise(F.lit(OK))
    )


def message_status(value="value") -> Column:
    """``ok`` or the malformed reason, from the value alone (for one-off use)."""
    v = _col(value)
    return status_of(v, split_fields(v))


def _text_cell(c: Column) -> Column:
    # An empty cell or the text nan is a missing value; everything else stays byte for byte.
    return F.when(c.isNull() | (c == "") | (c == "nan"), F.lit(None).cast("string")).otherwise(c)


def fields_of(parts: Column, lat: Column | None = None, lon: Column | None = None) -> list[Column]:
    """The nine record fields from split message fields (meaningful for well-formed ones)."""
    coords = {"lat": lat, "lon": lon}
    out = []
    for i, name in enumerate(NODE_FIELDS):
        cell = F.get(parts, i)
        if name in coords:
            out.append((decimal_or_null(cell) if coords[name] is None else coords[name]).alias(name))
        else:
            out.append(_text_cell(cell).alias(name))
    return out


def _status(value: str) -> Column:
    return status_of(F.col(value), F.col(PARTS), F.col(LAT), F.col(LON))


def with_status(messages: DataFrame, value: str = "value") -> DataFrame:
    """Messages with a ``status`` column: ``ok`` or the malformed reason."""
    p = parsed(messages, value)
    return p.select(*messages.columns, _status(value).alias("status"))


def decode(messages: DataFrame, keep: list[str] | None = None, value: str = "value", on_error: str = "drop") -> DataFrame:
    """Well-formed messages as node records.

    ``keep`` lists message columns carried in front of the nine fields
    (for instance partition, offset, msg_ts).  Projection and filter only: no
    shuffle, and malformed rows are gone before any neighbour is looked up.
    ``on_error="drop"`` leaves malformed messages out (``quarantine`` lists
    them); ``on_error="fail"`` stops the job at the first one.  With
    ``on_error="mark"`` they stay, with null fields, and ``value`` and
    ``reason`` are those of ``quarantine``; well-formed ones have null there.
    """
    if on_error not in ("drop", "fail", "mark"):
        raise ValueError("on_error must be 'drop', 'fail' or 'mark'")
    keep = list(keep or [])
    p = parsed(messages, value)
    status = _status(value)
    keep_row = status == OK
    if on_error == "mark":
        fields = [F.when(keep_row, c).alias(name) for name, c in zip(NODE_FIELDS, fields_of(F.col(PARTS), F.col(LAT), F.col(LON)))]
        return p.select(*keep, *fields, F.when(~keep_row, F.col(value)).alias("value"), F.when(~keep_row, status).alias("reason"))
    if on_error == "fail":
        problem = F.concat(F.lit("malformed node message ("), status, F.lit("): "), F.coalesce(F.col(value), F.lit("null")))
        keep_row = F.when(keep_row, F.lit(True)).otherwise(F.raise_error(problem))
    ok = p.where(keep_row)
    return ok.select(*[F.col(c) for c in keep], *fields_of(F.col(PARTS), F.col(LAT), F.col(LON)))


def quarantine(messages: DataFrame, keep: list[str] | None = None, value: str = "value") -> DataFrame:
    """Malformed messages, unchanged, with the first rule each breaks as ``reason``."""
    keep = list(keep or [])
    p = parsed(messages, value)
    status = _status(value)
    return p.where(status != OK).select(*[F.col(c) for c in keep], F.col(value), status.alias("reason"))


def render_line(prefix: str = "") -> Column:
    """A record as an output line: nine fields joined by commas, missing as nan, no quotes.

    Coordinates print as the shortest text that reads back as the same double.
    ``prefix`` selects fields from a struct column, as in ``"ev."``.
    """
    cells = []
    for name in NODE_FIELDS:
        c = F.col(prefix + name)
        if name in ("lat", "lon"):
            cells.append(F.coalesce(shortest_double_text(c), F.lit("nan")))
        else:
            cells.append(text_or_nan(c))
    return F.concat_ws(",", *cells)


def encode_value(prefix: str = "") -> Column:
    """A record as a node-topic message value: the rendered line as a JSON string."""
    return json_string(render_line(prefix))


def message_value(cells: list[Column]) -> Column:
    """Cell texts as a message value: joined by commas, missing as nan, JSON-quoted."""
    return json_string(F.concat_ws(",", *[F.coalesce(c, F.lit("nan")) for c in cells]))


def cell_texts(df: DataFrame, columns: list[str]) -> list[Column]:
    """Cells of ``columns`` as text: doubles in shortest round-trip form, the rest as Spark casts them."""
    types = dict(df.dtypes)
    return [shortest_double_text(c) if types[c] in ("double", "float") else F.col(c).cast("string") for c in columns]


def encode_messages(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """A table as messages: one ``value`` per row from ``columns`` (all columns by default)."""
    return df.select(message_value(cell_texts(df, list(columns or df.columns))).alias("value"))
