"""Read Parquet or CSV exports from operational systems."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from martwright.operators.changes import conform_to_schema
from martwright.operators.numbering import number_rows
from martwright.sources.literals import as_struct
from martwright.sources.readers import read_csv, read_parquet
from martwright.sources.schemas import SCHEMAS
from martwright.sources.scratch import materialize

UNREADABLE_CELLS_COLUMN = "unreadable_cells"

_ROW_POSITION_COLUMN = "_place"
_SEQUENCE_COLUMNS = ("line_no", "entry_no")
_HEADER_ALIASES = {"date": "date_text"}


def read_export(
    spark: SparkSession,
    path: str,
    table: str,
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Read the raw ``table`` with its declared schema, choosing CSV or Parquet by file name.

    CSV columns are matched by header. A missing ``line_no`` or ``entry_no`` is generated by
    numbering rows across files in name order, and other missing columns come from ``defaults``.
    Values that fail to cast become null, with their raw text kept in the extra column
    ``unreadable_cells``.
    """
    files = spark.read.text(path).inputFiles()
    if not any(".csv" in file.rpartition("/")[2].lower() for file in files):
        return read_parquet(spark, path, SCHEMAS[table])

    schema, defaults = as_struct(SCHEMAS[table]), defaults or {}
    df = read_csv(spark, path, detect_types=False, place=_ROW_POSITION_COLUMN)
    for sequence_col in _SEQUENCE_COLUMNS:
        if sequence_col in schema.names and sequence_col not in df.columns:
            df = number_rows(materialize(df), [_ROW_POSITION_COLUMN], sequence_col)
    df = df.withColumnsRenamed(_HEADER_ALIASES)
    if missing_cols := [
        name for name in schema.names if name not in {*df.columns, *defaults}
    ]:
        raise ValueError(f"{path} lacks the columns {missing_cols}")

    cast_failures = [
        _cast_failure(field) for field in schema if field.name in df.columns
    ]
    df = df.withColumn(
        UNREADABLE_CELLS_COLUMN, F.array_compact(F.array(*cast_failures))
    )
    return conform_to_schema(
        df, schema.add(df.schema[UNREADABLE_CELLS_COLUMN]).toNullable(), defaults
    )


def _cast_failure(field: StructField) -> Column:
    text = F.col(field.name).cast("string")
    return F.when(
        text.isNotNull() & text.try_cast(field.dataType).isNull(),
        F.struct(F.lit(field.name).alias("column"), text.alias("text")),
    )
