"""Edge cases of the unified view, search and time parsing on small invented rows.

All names, ids and times below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from custlake.functions.search import InvalidSearchTerm, clean_term
from custlake.functions.times import parse_time, utc_iso_text


def jan(d: int) -> str:
    return f"2030-01-0{d}T00:00:00Z"


def ev(*times: str) -> str:
    return "[" + ", ".join(f'{{"ts": "{t}", "type": "reply", "by": "a"}}' for t in times) + "]"


@pytest.mark.parametrize("term", ["%", None, "   ", "#'%"])
def test_search_rejects_empty_terms(term):
    with pytest.raises(InvalidSearchTerm):
        clean_term(term)


@pytest.mark.parametrize("text,expected", [
    ("2030-01-02T03:04:05Z", "2030-01-02T03:04:05+00:00"),
    ("2030-01-02T03:04:05-0300", "2030-01-02T06:04:05+00:00"),
    ("2030-01-02T03:04:05-03:00", "2030-01-02T06:04:05+00:00"),
    ("2030-01-02T03:04:05+01", "2030-01-02T02:04:05+00:00"),
    ("2030-01-02T03:04:05.250000Z", "2030-01-02T03:04:05.250000+00:00"),
    ("2030-01-02T03:04:05", "2030-01-02T03:04:05+00:00"),
    ("2030", None),
    ("2030-01-02 03:04:05", None),
    ("2030-02-30T00:00:00Z", None),
    ("sem data", None),
    (None, None),
])
def test_time_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(utc_iso_text(parse_time("s"))).first()[0] == expected


def test_events_forms(spark):
    from custlake.functions.events import parse_events

    rows = ['[{"ts": "x"}]', '{"ts": "y", "type": "reply"}', '"text"', "junk", "[]", None, "[null]"]
    df = spark.createDataFrame([(r,) for r in rows], "e string")
    sizes = [r[0] for r in df.select(F.size(parse_events("e"))).collect()]
    assert sizes == [1, 1, 0, 0, 0, 0, 0]
