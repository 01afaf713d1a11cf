"""Headed CSV files of vehicle rows, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailpipe.schema import VEHICLE_TABLE_SCHEMA
from tailpipe.session import ensure_utc

# How non-finite doubles and nulls are spelled in the files.
CSV_OPTIONS = {
    "header": "true",
    "mode": "FAILFAST",
    "nullValue": "",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
}


def read_vehicle_csv(spark: SparkSession, path: str, schema=VEHICLE_TABLE_SCHEMA, multi_line: bool = False) -> DataFrame:
    """Read vehicle CSV files with the declared schema.

    Empty cells read as null (never NaN); ``NaN``, ``Infinity`` and
    ``-Infinity`` read as those doubles; flags ``True``/``False`` (any case)
    as booleans; text keeps its case, spaces and Unicode.  Header names are
    checked against the schema, a malformed row fails the job, and a missing
    path is an error rather than an empty result.

    Text with line breaks needs ``multi_line``.  It is off unless asked for,
    as every file is then read by one task.
    """
    ensure_utc(spark)
    return spark.read.options(**CSV_OPTIONS, multiLine=multi_line).schema(schema).csv(path)


def csv_ready(df: DataFrame) -> DataFrame:
    """Vehicle rows with flags spelled True/False, ready for ``write.csv``."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.BooleanType):
            cols.append(F.when(F.col(f.name), "True").when(~F.col(f.name), "False").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_vehicle_csv(df: DataFrame, path: str) -> None:
    """Write vehicle rows as headed CSV in the spelling :func:`read_vehicle_csv` expects."""
    csv_ready(df).write.options(
        header="true",
        nullValue="",
        emptyValue="",
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
    ).mode("errorifexists").csv(path)
