"""Relational helpers: padding a frame to a wider schema."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pad_to_schema(df: DataFrame, schema: T.StructType,
                  constants: Mapping[str, Any] | None = None) -> DataFrame:
    """Select df into `schema` by name: missing columns become the given constant or a
    NULL of the declared type, and every column is cast to its declared type."""
    constants = dict(constants or {})
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in constants:
            value = F.lit(constants[field.name])
        elif field.name in present:
            value = F.col(field.name)
        else:
            value = F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)
