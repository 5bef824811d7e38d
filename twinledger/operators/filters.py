"""Report filters, exclusions and row predicates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUPPORTED_OPERATIONS = ("in", "=", "!=")
SUPPORTED_GROUPS = ("AND",)


@dataclass(frozen=True)
class Filter:
    """One report filter: ``field operation value``; filters of group AND are combined with AND.

    ``in`` takes a comma-separated list; ``!=`` keeps rows where the field is null, as a report
    service that compares values rather than SQL three-valued logic does.
    """

    field: str
    operation: str
    value: str
    or_group: str = "AND"


class UnsupportedFilter(ValueError):
    """A filter whose operation or group the engine does not evaluate."""


def filter_condition(flt: Filter, column: Column | None = None) -> Column:
    """The boolean Column for one filter; comparisons are exact and case-sensitive."""
    if flt.or_group not in SUPPORTED_GROUPS:
        raise UnsupportedFilter(f"or_group {flt.or_group!r} is not supported")
    col = F.col(flt.field) if column is None else column
    if flt.operation == "in":
        return col.isin([v for v in flt.value.split(",")])
    if flt.operation == "=":
        return col == F.lit(flt.value)
    if flt.operation == "!=":
        return ~col.eqNullSafe(F.lit(flt.value))
    raise UnsupportedFilter(f"operation {flt.operation!r} is not supported")


def filters_condition(filters: Iterable[Filter], columns: dict[str, Column] | None = None) -> Column:
    """AND of all filters; an empty list keeps every row."""
    cond = F.lit(True)
    for flt in filters:
        cond = cond & filter_condition(flt, (columns or {}).get(flt.field))
    return cond


def apply_filters(df: DataFrame, filters: Sequence[Filter]) -> DataFrame:
    """Keep rows passing every filter."""
    return df.where(filters_condition(filters)) if filters else df


def exclude(df: DataFrame, column: str, value: str) -> DataFrame:
    """Drop rows whose ``column`` equals ``value``; rows where it is null are kept."""
    return df.where(~F.col(column).eqNullSafe(F.lit(value)))


def filters_from_rows(rows: Iterable[object]) -> tuple[Filter, ...]:
    """Filters from spec rows or dicts with field, operation, value and or_group."""
    out = []
    for r in rows or ():
        get = r.get if isinstance(r, dict) else (lambda k, _r=r: getattr(_r, k))
        out.append(Filter(get("field"), get("operation"), get("value"), get("or_group") or "AND"))
    return tuple(out)
