"""Column lists of jobs that add columns to a table, and bounded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def carried(table: DataFrame, needed: list[str], added: list[str]) -> tuple[DataFrame, list[str]]:
    """The table under names that can't clash, and the names to give back.

    The first column of each needed name keeps it. All others get numbered
    names, whatever they were called, and those that an added column replaces
    are left out. Names compare without case, as Spark resolves them. After
    the job has appended its own columns, `toDF(*names, *added)` restores the
    names.
    """
    inner, kept, found = [], [], set()
    replaced = {name.lower() for name in added}
    for number, name in enumerate(table.columns):
        match = next((n for n in needed if n.lower() == name.lower() and n not in found), None)
        inner.append(match or f"_column{number}")
        if match:
            found.add(match)
        if name.lower() not in replaced:
            kept.append(number)
    return table.toDF(*inner).select(*(inner[k] for k in kept)), [table.columns[k] for k in kept]


def sampled(table: DataFrame, key: str, size: int) -> DataFrame:
    """About twice `size` rows, or all if there are fewer, chosen by a hash of `key`.

    A sort with a limit gathers `size` rows from each task; after this filter
    all tasks together hold no more than the sample. Rows without a key are
    left out.
    """
    steps = 1 << 40
    share = min(1.0, 2 * size / max(1, table.count()))
    return table.where(F.col(key).isNotNull() & (F.pmod(F.xxhash64(key), F.lit(steps)) < int(share * steps)))
