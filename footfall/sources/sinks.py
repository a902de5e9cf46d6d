"""Delimited text output, the layout downstream tools of the log and recommender jobs read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def key_value_lines(df: DataFrame, key: str | Column, values, sep: str = "\t", value_sep: str = ",") -> DataFrame:
    """One ``value`` column: ``key<sep>v1<value_sep>v2...``."""
    vals = [values] if isinstance(values, (str, Column)) else list(values)
    return df.select(F.concat(_text(key), F.lit(sep), F.concat_ws(value_sep, *[_text(v) for v in vals])).alias("value"))


def joined_lines(df: DataFrame, columns, sep: str = "|") -> DataFrame:
    """One ``value`` column joining ``columns`` with ``sep``."""
    return df.select(F.concat_ws(sep, *[_text(c) for c in columns]).alias("value"))


def write_lines(lines: DataFrame, path: str, replace: bool = False) -> None:
    """Write a one-column text table.

    ``replace=False`` fails when ``path`` exists, so a report never silently overwrites an
    earlier run; ``replace=True`` swaps the old output for the new one.
    """
    lines.write.mode("overwrite" if replace else "errorifexists").text(path)
