"""Support-event JSON: parse the ``events`` array of a ticket document.

The stored text is an array of event objects, or a lone object that counts as
one event; any other JSON value or malformed text yields no events.  Each event
has the text fields ``ts``, ``type``, ``by`` and ``text``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlake.functions.times import parse_time

EVENT = T.StructType([T.StructField(n, T.StringType()) for n in ("ts", "type", "by", "text")])
EVENTS = T.ArrayType(EVENT)


def parse_events(c) -> Column:
    """``array<struct<ts,type,by,text>>``, never null; empty when there are no events."""
    c = F.col(c) if isinstance(c, str) else c
    strict = {"allowSingleQuotes": "false"}
    # The parser ignores what follows the first value; inside an object, it has to be read.
    whole = F.from_json(F.concat(F.lit('{"events":'), c, F.lit(',"end":1}')), "end int", strict)
    parsed = F.when(whole["end"] == 1, F.from_json(c, EVENTS, strict))
    return F.coalesce(F.filter(parsed, lambda e: e.isNotNull()), F.array().cast(EVENTS))


def latest_event_time(events: Column) -> Column:
    """Greatest valid event time of a parsed event array, or null.

    Works inside the row, so tickets need no explode before aggregation.
    """
    return F.array_max(F.transform(events, lambda e: parse_time(e["ts"])))


def duck_events(expr: str) -> str:
    """DuckDB form of :func:`parse_events`, for the DuckDB SQL the tests use."""
    typ = "'[{\"ts\":\"VARCHAR\",\"type\":\"VARCHAR\",\"by\":\"VARCHAR\",\"text\":\"VARCHAR\"}]'"
    obj = "'{\"ts\":\"VARCHAR\",\"type\":\"VARCHAR\",\"by\":\"VARCHAR\",\"text\":\"VARCHAR\"}'"
    return (
        f"(CASE WHEN NOT coalesce(json_valid({expr}), false) THEN [] "
        f"WHEN json_type({expr}) = 'ARRAY' THEN list_filter(json_transform({expr}, {typ}), lambda x: x IS NOT NULL) "
        f"WHEN json_type({expr}) = 'OBJECT' THEN [json_transform({expr}, {obj})] "
        f"ELSE [] END)"
    )
