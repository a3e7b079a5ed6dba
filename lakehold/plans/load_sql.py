"""Reference SQL (DuckDB) for the load rules, built from the feed layouts.

These queries state, independently of the Spark code path, what a load of
the ``landing_lines`` table yields: the typed rows of one feed (empty when
the feed has more rejects than its limit) and the rejected lines of every
file. Tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from lakehold.sources.feeds import MAX_ERRORS, TEXT_LIMIT, Feed

_TYPES = {"int": "INTEGER", "text": "VARCHAR", "date": "DATE", "datetime": "TIMESTAMP"}
_PATTERNS = {
    "int": r" *[+-]?[0-9]+ *",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "datetime": r"[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
}

# A data line: one trailing CR dropped.
_TEXT = "CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"


def _field(k: int, n: int) -> str:
    if k < n - 1:
        return f"split_part(t, ',', {k + 1})"
    return f"regexp_extract(t, '^(?:[^,]*,){{{n - 1}}}(.*)$', 1)"


def _value(kind: str, v: str) -> str:
    if kind == "int":
        return f"CASE WHEN regexp_full_match({v}, '{_PATTERNS['int']}') THEN TRY_CAST(trim({v}) AS INTEGER) END"
    if kind in ("date", "datetime"):
        return f"CASE WHEN regexp_full_match({v}, '{_PATTERNS[kind]}') THEN TRY_CAST({v} AS {_TYPES[kind]}) END"
    return v


def _reason(kind: str, v: str) -> str:
    if kind == "text":
        units = (f"(length({v}) + length(regexp_replace({v}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))")
        return f"CASE WHEN {v} IS NOT NULL AND {units} > {TEXT_LIMIT} THEN 'too_long' END"
    bad = "bad_int" if kind == "int" else "bad_date"
    return f"CASE WHEN {v} IS NOT NULL AND ({_value(kind, v)}) IS NULL THEN '{bad}' END"


def _parsed(feed: Feed) -> str:
    n = len(feed.columns)
    fields = ",\n    ".join(f"NULLIF({_field(k, n)}, '') AS f{k}" for k in range(n))
    reasons = ", ".join(
        [f"CASE WHEN length(t) - length(replace(t, ',', '')) < {n - 1} THEN 'field_count' END"]
        + [_reason(kind, f"f{k}") for k, (_, kind) in enumerate(feed.columns)])
    typed = ",\n    ".join(
        f"CAST({_value(kind, f'f{k}')} AS {_TYPES[kind]}) AS {name}"
        for k, (name, kind) in enumerate(feed.columns))
    return f"""
  SELECT line_no, line, {typed.replace(chr(10), ' ')},
         coalesce({reasons}) AS reason
  FROM (
    SELECT line_no, line, t,
    {fields}
    FROM (SELECT line_no, line, {_TEXT} AS t FROM landing_lines
          WHERE file_name = '{feed.file_name}') AS l
    WHERE line_no <> 1 AND t <> ''
  ) AS p"""


def feed_rows_sql(feed: Feed, max_errors: int = MAX_ERRORS) -> str:
    """The feed's table after a full refresh: loaded rows, or none when it fails."""
    cols = ", ".join(feed.column_names)
    return f"""
WITH parsed AS ({_parsed(feed)})
SELECT {cols} FROM parsed
WHERE reason IS NULL
  AND (SELECT count(*) FROM parsed WHERE reason IS NOT NULL) <= {max_errors}"""


def rejected_lines_sql(feeds: Sequence[Feed]) -> str:
    """Every rejected line of every file with its reason."""
    parts = [f"SELECT '{f.file_name}' AS file_name, CAST(line_no AS BIGINT) AS line_no, line, reason "
             f"FROM ({_parsed(f)}) AS x WHERE reason IS NOT NULL" for f in feeds]
    return "\nUNION ALL\n".join(parts)


def line_outcomes_sql(feeds: Sequence[Feed]) -> str:
    """Lines per file and outcome (``loaded`` or the reject reason), no error limit."""
    parts = [f"SELECT '{f.file_name}' AS file_name, coalesce(reason, 'loaded') AS outcome "
             f"FROM ({_parsed(f)}) AS x" for f in feeds]
    union = "\nUNION ALL\n".join(parts)
    return (f"SELECT file_name, outcome, CAST(count(*) AS BIGINT) AS lines FROM ({union}) AS o "
            f"GROUP BY file_name, outcome")
