"""Column expressions that type one delimited field and say why it fails.

Each helper takes the raw field text (``NULL`` when the field is absent) and
returns built-in Spark expressions, so validation runs inside whole-stage
code generation with no Python per row.

Rules:

* an empty field is ``NULL`` for every type;
* ``int``: optional sign and ASCII digits, surrounding spaces allowed, within
  the 32-bit range, else ``bad_int``;
* ``date``: ``yyyy-MM-dd`` naming a real calendar day, else ``bad_date``;
* ``datetime``: ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``, a real date and
  time, else ``bad_date``;
* ``text``: kept exactly, padding included; over the limit in UTF-16 code
  units is ``too_long``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakehold.sources.feeds import TEXT_LIMIT

INT_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"

REASONS = ("field_count", "bad_int", "bad_date", "too_long")


def utf16_length(text: Column) -> Column:
    """Length of ``text`` in UTF-16 code units (supplementary characters count twice)."""
    return F.length(text) + F.length(F.regexp_replace(text, r"[^\x{10000}-\x{10FFFF}]+", ""))


def _too_long(text: Column, limit: int) -> Column:
    # UTF-8 never takes fewer bytes than UTF-16 takes units, so only longer texts need counting.
    return (F.octet_length(text) > limit) & (utf16_length(text) > limit)


def typed_value(raw: Column, kind: str) -> Column:
    """The field converted to its column type; ``NULL`` when empty or invalid."""
    value = F.nullif(raw, F.lit(""))
    if kind == "int":
        return F.when(value.rlike(INT_PATTERN), F.trim(value).try_cast("int"))
    if kind == "date":
        return F.when(value.rlike(DATE_PATTERN), value.try_cast("date"))
    if kind == "datetime":
        return F.when(value.rlike(DATETIME_PATTERN), value.try_cast("timestamp_ntz"))
    if kind == "text":
        return value
    raise ValueError(f"unknown field type {kind!r}")


def failure_reason(raw: Column, kind: str, limit: int = TEXT_LIMIT, typed: Column | None = None) -> Column:
    """The reject reason for one field, or ``NULL`` when the field loads.

    ``typed`` is the field's typed value where that is at hand already.
    """
    if kind == "text":
        return F.when(_too_long(raw, limit), F.lit("too_long"))
    bad = "bad_int" if kind == "int" else "bad_date"
    return F.when((raw != "") & (typed_value(raw, kind) if typed is None else typed).isNull(), F.lit(bad))
