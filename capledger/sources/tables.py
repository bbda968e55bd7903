"""Declared schemas for the raw tables and a reader that applies them.

Every job reads its inputs through :func:`read_table` so that column types are
fixed by the library, never inferred from whatever file happens to land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CELLS = T.ArrayType(T.StringType())

SCHEMAS: dict[str, T.StructType] = {
    # One row per extracted page of a printed report.
    "report_pages": T.StructType([
        T.StructField("filename", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("year", T.StringType()),
        T.StructField("text", T.StringType()),
    ]),
    # One row per page of a bound report, which may run to very many pages.
    "volume_pages": T.StructType([
        T.StructField("filename", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("year", T.StringType()),
        T.StructField("text", T.StringType()),
    ]),
    # One row per spreadsheet row of a budget or program workbook.
    "budget_cells": T.StructType([
        T.StructField("folder", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("sheet_no", T.IntegerType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("cells", _CELLS),
    ]),
    # One row per spreadsheet row of an agency summary workbook.
    "agency_cells": T.StructType([
        T.StructField("filename", T.StringType()),
        T.StructField("sheet_no", T.IntegerType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("cells", _CELLS),
    ]),
    # One row per feature of an exported map layer.
    "map_features": T.StructType([
        T.StructField("layer_no", T.IntegerType()),
        T.StructField("layer_name", T.StringType()),
        T.StructField("feature_no", T.LongType()),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("geometry", T.StringType()),
        T.StructField("edited_at", T.TimestampType()),
    ]),
    # Hand-kept project-number corrections.
    "key_fixes": T.StructType([
        T.StructField("cip_number", T.StringType()),
        T.StructField("cip_number_updated", T.StringType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("notes", T.StringType()),
    ]),
    # Hand-kept location corrections.
    "location_fixes": T.StructType([
        T.StructField("location", T.StringType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("location_corrected", T.StringType()),
    ]),
    # Display labels for output columns.
    "column_labels": T.StructType([
        T.StructField("variable", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("pos", T.IntegerType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
