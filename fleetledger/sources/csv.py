"""CSV exchange of dimension tables with the reporting tool.

The tool expects UTF-8 with a byte-order mark, a header row and RFC 4180
quoting (quotes doubled).  Spark's CSV writer has no byte-order-mark
option, so the mark is written as the first character of the header: the
first column is renamed to U+FEFF + its name for the write.  Reading uses
the explicit schema; a header with other names or another order, or a
malformed line, fails the read.

NULL is written as an empty field and the empty string as ``""``.  On
reading, the parser's NULL marker is a character that never occurs in the
data, so an unquoted empty field comes back as NULL while ``""`` stays an
empty string.

Dimensions have a fixed, small size, so each is written as one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOM = "﻿"
_OPTIONS = dict(header="true", encoding="UTF-8", quote='"', escape='"', ignoreLeadingWhiteSpace="false",
                ignoreTrailingWhiteSpace="false")


def write_dimension_csv(df: DataFrame, path: str) -> None:
    first = df.columns[0]
    marked = df.withColumnRenamed(first, BOM + first)
    marked.coalesce(1).write.mode("overwrite").options(**_OPTIONS).csv(path)


def write_table_csv(df: DataFrame, path: str) -> None:
    """A table of any size as UTF-8 CSV files without a byte-order mark, each with a header row."""
    df.write.options(**_OPTIONS).csv(path)


def read_dimension_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).options(**_OPTIONS)
            .option("nullValue", "\u0000").option("mode", "FAILFAST").option("enforceSchema", "false")
            .csv(path))


def exchange_dimension(df: DataFrame, path: str) -> DataFrame:
    """Write a dimension and read it back; raises an error if any row differs."""
    write_dimension_csv(df, path)
    back = read_dimension_csv(df.sparkSession, path, df.schema)
    if not (back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty()):
        raise ValueError(f"rows changed on their way through {path}")
    return back
