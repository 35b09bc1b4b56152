"""Tell rows apart by id and text, so that no row is taken for another that shares one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_key(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Columns ``row`` (the whole input row), ``key`` and ``text``. Keys order by id, rows without an id last."""
    own, text = F.col(f"`{id_column}`"), F.col(f"`{text_column}`").cast("string")
    return docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"),
                       F.struct(own.isNull().alias("no_id"), own.alias("id"), F.xxhash64(text).alias("text")).alias("key"),
                       text.alias("text"))


def without(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """The input rows whose key isn't in column ``gone`` of ``keys``."""
    return keyed.join(keys, F.col("key") == F.col("gone"), "left_anti")
