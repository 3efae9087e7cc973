"""Small driver-side tables (findings, fitted values, bounds) built as JVM literals.

``SparkSession.createDataFrame`` on a Python list ships the rows through Python worker
processes; these helpers build the same table from literal expressions instead, so plans
that use them stay inside the JVM.  Meant for control tables of at most a few thousand
rows; larger inputs go through Arrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LITERAL_ROWS = 2_000


def as_schema(schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    parsed = T._parse_datatype_string(schema)
    if not isinstance(parsed, T.StructType):
        raise ValueError(f"not a table schema: {schema}")
    return parsed


def local_frame(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """A DataFrame holding ``rows`` with ``schema``, without Python workers."""
    schema = as_schema(schema)
    fields = schema.fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                       for f in fields])
    if len(rows) > LITERAL_ROWS:
        import pandas as pd
        pdf = pd.DataFrame.from_records(rows, columns=[f.name for f in fields])
        return spark.createDataFrame(pdf, schema)
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, fields)])
               for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
