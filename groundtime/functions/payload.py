"""Sparse write payloads: one JSON object per row with only supplied fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bookkeeping columns the store sets itself.
NOT_SENT = ("id", "created_at", "modified_at")


def sparse_payload(df: DataFrame, key: str = "id") -> DataFrame:
    """(key, payload): JSON of the row's fields in table order, without null, NaN or empty text.

    to_json leaves null fields out, so blanks and NaN are turned into nulls
    first; zero and false stay.
    """
    fields = []
    for f in df.schema.fields:
        if f.name in NOT_SENT:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c != "", c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        fields.append(c.alias(f.name))
    return df.select(key, F.to_json(F.struct(*fields), {"dateFormat": "yyyy-MM-dd"}).alias("payload"))
