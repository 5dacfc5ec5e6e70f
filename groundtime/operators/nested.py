"""Nested records, as an event store returns them, turned into plain columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The struct in which each record and lookup names its type and address.
ENVELOPE = "attributes"


def _plain(value: Column, kind: T.DataType, path: tuple[str, ...], envelope: str) -> list[Column]:
    """Columns of a value: one, or those of each of its fields."""
    if not isinstance(kind, T.StructType):
        return [value.alias("_".join(path))]
    if path[-1] == envelope:
        return []
    return [column for field in kind for column in _plain(value.getField(field.name), field.dataType, (*path, field.name), envelope)]


def flatten_relations(records: DataFrame, envelope: str = ENVELOPE) -> DataFrame:
    """Replace every lookup, at any depth, by its fields, named by their path joined with '_'.

    `envelope` structs are dropped wherever they occur. Other columns, lists
    included, keep their name and value. A null lookup gives nulls in all its
    columns. One projection does it, so unused fields aren't read from files.
    """
    # Positions stand in for the names of the columns, which may hold any character.
    held = records.toDF(*(f"_{k}" for k in range(len(records.columns))))
    columns = [_plain(F.col(f"_{k}"), field.dataType, (field.name,), envelope) for k, field in enumerate(records.schema)]
    return held.select(*(column for group in columns for column in group))
