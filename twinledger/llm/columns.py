"""Carry a table's other columns through an operator, whatever their names are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASIDE = "_aside"


def set_aside(df: DataFrame, *used: str) -> DataFrame:
    """Keep the columns ``used`` and put all others into one struct, where their names can't clash."""
    others = [F.col(f"`{c}`") for c in df.columns if c not in used]
    return df.select(*used, F.struct(*(others or [F.lit(0)])).alias(ASIDE))


def put_back(df: DataFrame, columns: Sequence[str], used: Sequence[str], *added: str) -> DataFrame:
    """The original ``columns`` in their order and those ``added``, which replace any of the same name."""
    return df.select(*[c if c in used else F.col(ASIDE).getField(c).alias(c) for c in columns if c not in added],
                     *added)
