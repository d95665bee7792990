"""Carry a table's other columns through an operator, whatever they are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def set_aside(docs: DataFrame, *own: str) -> DataFrame:
    """The columns ``own``, and all others as one column ``rest``, where their names can't clash with any."""
    others = [F.col(quoted(name)) for name in docs.columns if name not in own]
    return docs.select(*own, F.struct(*others, F.lit(None).cast("int").alias("\0")).alias("rest"))


def brought_back(columns: list[str], *own: str) -> list[Column]:
    """All columns in their first order, to select from what ``set_aside`` made."""
    return [F.col(name) if name in own else F.col(f"rest.{quoted(name)}").alias(name) for name in columns]
