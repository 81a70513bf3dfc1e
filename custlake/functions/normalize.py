"""Schema-driven value normalisation for landing extracts as text-friendly Parquet.

Timestamps become UTC ISO text (``yyyy-MM-ddTHH:mm:ss+00:00``, six fraction
digits only when non-zero; zoneless values are taken as UTC), dates become ISO
dates, decimals become doubles; nested structs, arrays and maps are walked
with ``withField``-style rebuilding, ``transform`` and ``transform_values``.
Everything else passes unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlake.functions.times import utc_iso_text


def _date_text(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def normalize_column(c: Column, dtype: T.DataType, nested: bool = False) -> Column:
    """Normalise one value of type ``dtype``.

    At top level datetimes are converted to UTC text; inside nested values they
    are written in the same form without an offset.
    """
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return utc_iso_text(c.cast("timestamp"), "" if nested else "+00:00")
    if isinstance(dtype, T.DateType):
        return _date_text(c)
    if isinstance(dtype, T.DecimalType):
        return c.cast("double")
    if isinstance(dtype, T.StructType):
        return F.when(c.isNotNull(), F.struct(*[
            normalize_column(c[f.name], f.dataType, True).alias(f.name) for f in dtype.fields
        ]))
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: normalize_column(x, dtype.elementType, True))
    if isinstance(dtype, T.MapType):
        return F.transform_values(c, lambda k, v: normalize_column(v, dtype.valueType, True))
    return c


def normalize_values(df: DataFrame) -> DataFrame:
    """One select that normalises every column by its declared type."""
    return df.select(*[normalize_column(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])
