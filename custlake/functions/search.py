"""Customer-name search terms.

A term is trimmed, then stripped of every character other than ASCII letters
and digits, U+00C0 to U+00FF, space and ``_-.@``.  In the cleaned term ``_``
matches any one character; ``%`` cannot survive cleaning, so everything else is
literal.  Matching is a case-insensitive containment on the stored name, with
no accent folding or Unicode normalisation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a search term may keep: ASCII letters/digits, Latin-1 letters
# U+00C0..U+00FF, space, underscore, hyphen, dot and at-sign.
_DISALLOWED = re.compile(r"[^A-Za-z0-9À-ÿ _\-.@]")
DISALLOWED_TERM_CHARS = r"[^A-Za-z0-9\x{00C0}-\x{00FF} _\-.@]"


class InvalidSearchTerm(ValueError):
    """A search term that is missing or empty after cleaning."""


def clean_term(term: str | None) -> str:
    """Clean one search term; raise :class:`InvalidSearchTerm` when nothing is left."""
    if term is None:
        raise InvalidSearchTerm("search term is missing")
    cleaned = _DISALLOWED.sub("", term.strip())
    if cleaned == "":
        raise InvalidSearchTerm(f"search term {term!r} is empty after cleaning")
    return cleaned


def clean_term_col(term: Column) -> Column:
    """Spark form of :func:`clean_term`; empty text instead of an error."""
    trimmed = F.regexp_replace(term, r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, DISALLOWED_TERM_CHARS, "")


def trimmed(text: str | Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def name_matches(name: Column, cleaned_term: Column) -> Column:
    """Lower-cased name contains the lower-cased term, ``_`` being any one character."""
    return F.like(F.lower(name), F.concat(F.lit("%"), F.lower(cleaned_term), F.lit("%")))
