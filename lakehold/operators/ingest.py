"""Turn landed text lines into typed rows of one feed, with a reject reason.

A lines DataFrame has ``file_name``, ``line_no`` and ``line``. Line 1 of a
file is its header. Parsing is a chain of narrow projections, so it runs in
the scan's tasks with no shuffle and no Python: the line is split once, the
fields are typed from that split, and the reason is read off the typed
values. Keeping the stages apart keeps each generated method small enough
for whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehold.functions.fields import failure_reason, typed_value
from lakehold.sources.feeds import TEXT_LIMIT, Feed

LINE_COLUMNS = ("file_name", "line_no", "line")


def data_text(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_data_line(line_no: Column, line: Column) -> Column:
    """True for lines that carry data: not the header and not empty."""
    return (line_no != 1) & (data_text(line) != "")


def fields(parts: Column, n: int) -> list[Column]:
    """The ``n`` fields of a line split at every comma; extra fields run into the last.

    Fields past the end of a short line are NULL.
    """
    out = [F.get(parts, k) for k in range(n - 1)]
    rest = F.when(F.size(parts) >= n,
                  F.array_join(F.slice(parts, n, F.size(parts) - n + 1), ","))
    return out + [rest]


def reason_from_fields(feed: Feed, parts: Column, values: Sequence[Column], typed: Sequence[Column],
                       limit: int = TEXT_LIMIT) -> Column:
    """Reject reason from the split line and its raw and typed field values, or NULL.

    Too few fields wins; otherwise the leftmost failing column decides.
    """
    reasons = [F.when(F.size(parts) < len(feed.columns), F.lit("field_count"))]
    for value, own, (_, kind) in zip(values, typed, feed.columns):
        reasons.append(failure_reason(value, kind, limit, own))
    return F.coalesce(*reasons)


def classify_lines(lines: DataFrame, feed: Feed, limit: int = TEXT_LIMIT) -> DataFrame:
    """Data lines of ``feed`` with typed columns plus ``line_no``, ``line`` and ``reason``.

    ``reason`` is NULL for lines that load. Typed columns of rejected lines
    are not meaningful.
    """
    n = len(feed.columns)
    own = lines.where((F.col("file_name") == feed.file_name)
                      & is_data_line(F.col("line_no"), F.col("line")))
    split = own.select("line_no", "line",
                       F.split(data_text(F.col("line")), ",", -1).alias("_parts"))
    raw = split.select("line_no", "line", "_parts",
                       *[f.alias(f"_f{k}") for k, f in enumerate(fields(F.col("_parts"), n))])
    values = [F.col(f"_f{k}") for k in range(n)]
    typed = raw.select(
        *[typed_value(v, kind).cast(feed.schema[k].dataType).alias(name)
          for k, (v, (name, kind)) in enumerate(zip(values, feed.columns))],
        "line_no", "line", "_parts", *values,
    )
    own = [F.col(name) for name in feed.column_names]
    return typed.select(*own, "line_no", "line",
                        reason_from_fields(feed, F.col("_parts"), values, own, limit).alias("reason"))


def validate_lines(lines: DataFrame, feeds: Sequence[Feed], limit: int = TEXT_LIMIT) -> DataFrame:
    """Every data line of the feeds' files with ``outcome``: ``loaded`` or its reason.

    One pass over the lines whatever the number of files. Each line is
    split once; its file decides, through small per-file lookups, how many
    fields it must have and which type each field position holds, so the
    checks are written once per position rather than once per file column
    (which would overflow the generated method).
    """
    known = [f.file_name for f in feeds]
    width = max(len(f.columns) for f in feeds)
    file = F.col("file_name")

    def per_file(values: dict[str, object]) -> Column:
        out = None
        for name, value in values.items():
            lit = F.lit(value)
            out = F.when(file == name, lit) if out is None else out.when(file == name, lit)
        return out

    n = per_file({f.file_name: len(f.columns) for f in feeds})
    kinds = [per_file({f.file_name: (f.columns[k][1] if k < len(f.columns) else None)
                       for f in feeds}) for k in range(width)]
    data = lines.where(file.isin(known) & is_data_line(F.col("line_no"), F.col("line")))
    split = data.select("file_name", "line_no", "line",
                        F.split(data_text(F.col("line")), ",", -1).alias("_parts"),
                        n.alias("_n"), *[k.alias(f"_t{i}") for i, k in enumerate(kinds)])
    parts, size, cols = F.col("_parts"), F.size(F.col("_parts")), F.col("_n")
    rest = F.array_join(F.slice(parts, cols, size - cols + 1), ",")
    values = [F.when(F.lit(k) < cols - 1, F.get(parts, k))
              .when((F.lit(k) == cols - 1) & (size >= cols), rest) for k in range(width)]
    raw = split.select("file_name", "line_no", "line", "_parts", "_n",
                       *[F.col(f"_t{k}") for k in range(width)],
                       *[v.alias(f"_f{k}") for k, v in enumerate(values)])
    reasons = [F.when(F.size("_parts") < F.col("_n"), F.lit("field_count"))]
    for k in range(width):
        t, v = F.col(f"_t{k}"), F.col(f"_f{k}")
        # Only the types some file has at this position get a check.
        present = sorted({f.columns[k][1] for f in feeds if k < len(f.columns)})
        check = None
        for kind in present:
            reason = failure_reason(v, kind, limit)
            check = F.when(t == kind, reason) if check is None else check.when(t == kind, reason)
        reasons.append(check)
    return raw.select("file_name", "line_no", "line",
                      F.coalesce(*reasons, F.lit("loaded")).alias("outcome"))
