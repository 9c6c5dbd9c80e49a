"""Column helpers shared by the diff, DML and sync operators.

Everything here builds Spark ``Column`` expressions or column-name lists; nothing touches rows.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

# Audit columns written by each sync convention, in output order.
HARD_AUDIT = ("is_deleted", "row_inserted_time", "row_updated_time")
SOFT_AUDIT = ("inserted_time", "updated_time", "operation", "is_deleted")
AUDIT_COLUMNS = frozenset(HARD_AUDIT + SOFT_AUDIT)


def parse_keys(keys: str | Sequence[str]) -> list[str]:
    """Accept ``"a, b"`` or ``["a", "b"]``; names are trimmed and empty names rejected."""
    names = keys.split(",") if isinstance(keys, str) else list(keys)
    names = [n.strip() for n in names]
    if not names or any(not n for n in names):
        raise ValueError(f"invalid key list: {keys!r}")
    return names


def resolve(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Map names to ``df``'s own column names, ignoring case; unknown names raise."""
    lookup = {c.lower(): c for c in df.columns}
    out = []
    for n in names:
        if n.lower() not in lookup:
            raise ValueError(f"column {n!r} not found; columns are {df.columns}")
        out.append(lookup[n.lower()])
    return out


def q(name: str) -> str:
    """Quote a column name for use in ``F.col`` / SQL text."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str, alias: str | None = None) -> Column:
    return F.col(f"{alias}.{q(name)}" if alias else q(name))


def shared_columns(source: DataFrame, target: DataFrame, exclude: Iterable[str] = AUDIT_COLUMNS) -> list[str]:
    """Target columns (in target order) that the source also has, matched ignoring case.

    Audit columns are never treated as payload.
    """
    src = {c.lower() for c in source.columns}
    skip = {e.lower() for e in exclude}
    return [c for c in target.columns if c.lower() in src and c.lower() not in skip]


def align_columns(source: DataFrame, target: DataFrame, exclude: Iterable[str] = AUDIT_COLUMNS,
                  cast: bool = False) -> DataFrame:
    """Project ``source`` onto the columns it shares with ``target``, in target order and naming.

    With ``cast=True`` each column is cast to the target's type.
    """
    common = shared_columns(source, target, exclude)
    src_names = resolve(source, common)
    types = dict((f.name, f.dataType) for f in target.schema.fields)
    cols = []
    for s, t in zip(src_names, common):
        c = col(s)
        if cast:
            c = c.cast(types[t])
        cols.append(c.alias(t))
    return source.select(*cols)


def payload_columns(df: DataFrame, keys: Sequence[str], ignore: Iterable[str] = ()) -> list[str]:
    """Non-key, non-audit columns of ``df``, minus ``ignore``."""
    skip = {k.lower() for k in keys} | {i.lower() for i in ignore} | set(AUDIT_COLUMNS)
    return [c for c in df.columns if c.lower() not in skip]


def row_struct(names: Sequence[str], alias: str | None = None) -> Column:
    """A struct of the named columns, compared field by field with NULL equal to NULL."""
    return F.struct(*[col(n, alias).alias(n) for n in names])


def rows_differ(left: Sequence[Column], right: Sequence[Column], null_safe: bool = True) -> Column:
    """True when any pair differs.

    ``null_safe`` (the default) treats NULL as equal to NULL, so a change to or from NULL counts.
    ``null_safe=False`` gives plain ``!=`` semantics, where such a change is missed.
    """
    if not left:
        return F.lit(False)
    if null_safe:
        terms = [~a.eqNullSafe(b) for a, b in zip(left, right)]
    else:
        terms = [F.coalesce(a != b, F.lit(False)) for a, b in zip(left, right)]
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def as_timestamp(value: _dt.datetime | str | None) -> Column:
    """A typed timestamp literal. Naive datetimes are taken as UTC."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0,
        microsecond: int = 0) -> _dt.datetime:
    return _dt.datetime(year, month, day, hour, minute, second, microsecond, tzinfo=_dt.timezone.utc)


def resolve_run_ts(spark, run_ts: _dt.datetime | None) -> _dt.datetime:
    """One run time for a whole run: the given one, or the current time captured once."""
    if run_ts is not None:
        return run_ts if run_ts.tzinfo else run_ts.replace(tzinfo=_dt.timezone.utc)
    return _dt.datetime.now(_dt.timezone.utc)


def stamp_soft_audit(df: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Append soft-sync audit columns for freshly inserted rows (replacing same-named columns)."""
    ts = as_timestamp(run_ts)
    base = [c for c in df.columns if c.lower() not in {a.lower() for a in SOFT_AUDIT}]
    return df.select(*[col(c) for c in base], ts.alias("inserted_time"), ts.alias("updated_time"),
                     F.lit("inserted").alias("operation"), F.lit(False).alias("is_deleted"))


def stamp_hard_audit(df: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Append hard-sync audit columns for freshly inserted rows (replacing same-named columns)."""
    ts = as_timestamp(run_ts)
    base = [c for c in df.columns if c.lower() not in {a.lower() for a in HARD_AUDIT}]
    return df.select(*[col(c) for c in base], F.lit(0).cast("int").alias("is_deleted"),
                     ts.alias("row_inserted_time"), ts.alias("row_updated_time"))


DAY_US = 86_400_000_000
_TOKENS = re.compile(r"yyyy|MM|dd|HH|mm|ss|SSSSSS|SSS")


def utc_parts(c: Column) -> dict:
    """Year, month, day, hour, minute, second and microsecond of a timestamp in UTC.

    Built from epoch microseconds with integer arithmetic, so the session time zone (and its
    daylight-saving gaps and overlaps) never enters.
    """
    micros = F.unix_micros(c)
    day_us = F.pmod(micros, F.lit(DAY_US))
    date = F.date_from_unix_date(((micros - day_us) / F.lit(DAY_US)).cast("int"))
    return {
        "yyyy": F.year(date), "MM": F.month(date), "dd": F.dayofmonth(date),
        "HH": (day_us / F.lit(3_600_000_000)).cast("int"),
        "mm": (F.pmod(day_us, F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int"),
        "ss": (F.pmod(day_us, F.lit(60_000_000)) / F.lit(1_000_000)).cast("int"),
        "SSSSSS": F.pmod(day_us, F.lit(1_000_000)).cast("int"),
        "SSS": (F.pmod(day_us, F.lit(1_000_000)) / F.lit(1000)).cast("int"),
    }


def utc_text(c: Column, fmt: str) -> Column:
    """Render a timestamp as UTC text with the pattern letters yyyy MM dd HH mm ss SSS SSSSSS.

    Smaller units are truncated, never rounded, and the session time zone plays no part.
    """
    parts = utc_parts(c)
    widths = {"yyyy": 4, "MM": 2, "dd": 2, "HH": 2, "mm": 2, "ss": 2, "SSSSSS": 6, "SSS": 3}
    spec, args, pos = [], [], 0
    for m in _TOKENS.finditer(fmt):
        spec.append(fmt[pos:m.start()].replace("%", "%%"))
        spec.append(f"%0{widths[m.group()]}d")
        args.append(parts[m.group()])
        pos = m.end()
    spec.append(fmt[pos:].replace("%", "%%"))
    return F.when(c.isNotNull(), F.format_string("".join(spec), *args))


def type_name(dt: DataType) -> str:
    return dt.simpleString()


def schema_drift(source_schema: StructType, target_schema: StructType,
                 exclude: Iterable[str] = AUDIT_COLUMNS) -> list[tuple[str, str, str | None, str | None]]:
    """Compare two schemas by name (ignoring case): (name, status, source_type, target_type)."""
    skip = {e.lower() for e in exclude}
    src = {f.name.lower(): f for f in source_schema.fields}
    tgt = {f.name.lower(): f for f in target_schema.fields if f.name.lower() not in skip}
    rows = []
    for f in target_schema.fields:
        low = f.name.lower()
        if low in skip:
            continue
        if low in src:
            rows.append((f.name, "both", type_name(src[low].dataType), type_name(f.dataType)))
        else:
            rows.append((f.name, "target_only", None, type_name(f.dataType)))
    for f in source_schema.fields:
        if f.name.lower() not in tgt:
            rows.append((f.name, "source_only", type_name(f.dataType), None))
    return rows
