"""Scalar column functions: ids, epochs, calendar parts, labels, vectors."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from threadpulse.functions.text import WHITESPACE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_id_prefix(link_id: Column | str) -> Column:
    """Drop the first three characters, whatever they are (``t3_abc`` -> ``abc``).

    A value of three or fewer characters gives ``''``; NULL stays NULL.
    """
    return F.call_function("substr", _col(link_id), F.lit(4))


def epoch_to_day(seconds: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of an epoch-seconds instant in ``tz``.

    Independent of the session and machine time zones: UTC days come from integer
    arithmetic, other zones from an explicit UTC -> ``tz`` conversion.
    """
    s = _col(seconds)
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return F.date_from_unix_date(F.floor(s / F.lit(86400)).cast("int"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = F.timestamp_add("SECOND", s, epoch)
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc))


def month_of(day: Column | str) -> Column:
    return F.month(_col(day)).cast("int")


def year_of(day: Column | str) -> Column:
    return F.year(_col(day)).cast("int")


def vector_element(vector: Column | str, index: int = 1) -> Column:
    """Element ``index`` of an ML vector as a double; NULL if absent."""
    return F.get(vector_to_array(_col(vector)), index).cast("double")


# A hand label is a decimal number with optional sign and fraction, surrounded by
# optional white space. Only the values 1 and -1 carry a class.
_POSITIVE_LABEL = f"^{WHITESPACE}*[+]?0*1([.]0*)?{WHITESPACE}*$"
_NEGATIVE_LABEL = f"^{WHITESPACE}*-0*1([.]0*)?{WHITESPACE}*$"


def is_positive_label(label: Column | str) -> Column:
    """True when the label reads as the number 1 (``1``, ``+1``, `` 1.0``)."""
    return F.coalesce(_col(label).rlike(_POSITIVE_LABEL), F.lit(False))


def is_negative_label(label: Column | str) -> Column:
    """True when the label reads as the number -1 (``-1``, ``-1.0``)."""
    return F.coalesce(_col(label).rlike(_NEGATIVE_LABEL), F.lit(False))


def label_class(label: Column | str) -> Column:
    """``positive``, ``negative`` or ``neutral`` for a raw label string."""
    return (F.when(is_positive_label(label), "positive")
            .when(is_negative_label(label), "negative")
            .otherwise("neutral"))
