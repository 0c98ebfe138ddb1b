"""Text column expressions: field splitting, minute of day, query normalisation."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TAB = "\t"

# Functions here run inside Python workers; ship them with the task so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fields(col: Column | str, sep: str = TAB) -> Column:
    """Split on a one-character separator, dropping trailing empty fields.

    An empty string gives one empty field. ``split`` alone keeps trailing
    empties, so the trailing run of separators is removed first.
    """
    c = F.col(col) if isinstance(col, str) else col
    quoted = "\\" + sep if sep in ".[]{}()*+?^$|\\" else sep
    return F.split(F.regexp_replace(c, f"{quoted}+\\z", ""), quoted)


def raw_fields(col: Column | str, sep: str = ",") -> Column:
    """Split on a separator keeping every field, empty ones included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, sep, -1)


def field(arr: Column, i: int) -> Column:
    """Element ``i`` (0-based) of an array, NULL when out of range."""
    return F.get(arr, i)


def minute_of_day(first_field: Column) -> Column:
    """First five characters (``HH:mm``) of a field that has at least five; else NULL."""
    return F.when(F.length(first_field) >= 5, F.substring(first_field, 1, 5))


def valid_hh_mm(text: Column) -> Column:
    """True when ``text`` starts with a valid ``HH:mm`` (hour 00-23, minute 00-59)."""
    return text.rlike("^([01][0-9]|2[0-3]):[0-5][0-9]")


def valid_hh_mm_ss(text: Column) -> Column:
    """True when ``text`` is exactly a valid ``HH:mm:ss`` time of day."""
    return text.rlike("^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\\z")


def seconds_of_day(hh_mm_ss: Column) -> Column:
    """Seconds since midnight of a valid ``HH:mm:ss`` string."""
    return (F.substring(hh_mm_ss, 1, 2).cast("int") * 3600
            + F.substring(hh_mm_ss, 4, 2).cast("int") * 60
            + F.substring(hh_mm_ss, 7, 2).cast("int"))


def strip_brackets(text: Column) -> Column:
    """Remove one leading ``[`` and one trailing ``]`` when present."""
    return F.regexp_replace(F.regexp_replace(text, r"^\[", ""), r"\]\z", "")


def _normalize_one(text):
    if text is None:
        return None
    q = unicodedata.normalize("NFKC", text).strip().lower()
    return q or None


def _nfkc_trim_lower(texts: pd.Series) -> pd.Series:
    return texts.map(_normalize_one)


# Marked non-deterministic only so that filters on its result are not
# pushed below it, which would run the UDF a second time for each row.
_normalize_udf = F.pandas_udf(_nfkc_trim_lower, StringType()).asNondeterministic()


def normalized_query(third_field: Column) -> Column:
    """Canonical search query: brackets removed, NFKC, trimmed, lower-cased; NULL when empty.

    Spark has no Unicode normalisation function, so NFKC runs in an
    Arrow-batched pandas UDF; everything around it stays JVM-side.
    """
    return _normalize_udf(strip_brackets(third_field))


def terms(query: Column) -> Column:
    """Split a normalised query on runs of Unicode white space, no empty pieces."""
    return F.filter(F.split(query, r"(?U)\s+"), lambda t: F.length(t) > 0)


def url_host(url: Column) -> Column:
    """Lower-cased host of an ``http://`` or ``https://`` URL, else NULL."""
    return F.when(url.rlike("^https?://"),
                  F.lower(F.regexp_extract(url, r"^https?://([^/]*)", 1)))
