"""Read Parquet, CSV and JSON files directly from their source paths."""

from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
)
from pyspark.sql.types import StructType

from martwright.sources.dialects import detect_csv_dialects, detect_json_formats
from martwright.sources.locations import Location
from martwright.sources.schemas import SCHEMAS

_DETECTED_TYPES = ("bigint", "decimal(18,2)", "double", "boolean", "date", "timestamp")


def get_table_path(input_dir: str, name: str) -> str:
    """Return the path of the raw table ``name`` in a directory of Parquet inputs."""
    return f"{input_dir}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read Parquet files. Passing ``schema`` avoids a job to infer it from the file footers."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the raw Parquet table ``name`` from ``input_dir`` with its declared schema."""
    return read_parquet(spark, get_table_path(input_dir, name), SCHEMAS[name])


def _detect_types(df: DataFrame) -> list[str]:
    """For each string column, return the first type that round-trips all values exactly."""

    def infer_type(column: Column) -> Column:
        def is_lossless_cast(dtype: str) -> Column:
            round_tripped = column.try_cast(dtype).cast("string")
            return F.every(F.when(column.isNotNull(), round_tripped.eqNullSafe(column)))

        return F.coalesce(
            *(F.when(is_lossless_cast(t), t) for t in _DETECTED_TYPES), F.lit("string")
        )

    return list(df.agg(*(infer_type(df[name]) for name in df.columns)).first())


def _with_detected_types(df: DataFrame) -> DataFrame:
    # Use temporary positional column names, since headers may contain dots and backticks.
    renamed_df = df.toDF(*(f"c{position}" for position in range(len(df.columns))))
    string_cols = [name for name, dtype in renamed_df.dtypes if dtype == "string"]
    inferred_types = zip(
        string_cols, _detect_types(renamed_df.select(string_cols)), strict=True
    )
    casts = {name: renamed_df[name].cast(dtype) for name, dtype in inferred_types}
    return renamed_df.withColumns(casts).toDF(*df.columns)


def _resolve_source_paths(
    groups: dict[tuple, list[str]], path: str, default: tuple
) -> dict[tuple, list[str]]:
    """Map each dialect to its input paths, using ``path`` itself unless dialects are mixed."""
    return groups if len(groups) > 1 else {next(iter(groups), default): [path]}


def _create_reader(spark: SparkSession, path: str) -> DataFrameReader:
    """Create a reader that discovers partition columns under ``path``, even for single files."""
    location = Location(spark, path)
    return spark.read.option("basePath", path) if location.is_folder() else spark.read


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    separator: str | None = None,
    header: bool = True,
    detect_types: bool = True,
    multi_line: bool = True,
    keep_quoted_empty: bool = False,
    place: str | None = None,
) -> DataFrame:
    """Read CSV files that escape quotes by doubling them.

    Empty fields become null, and all other text is preserved exactly.

    An initial scan detects each file's separator, line ending and whether it has multiline fields;
    files without them are split across tasks. Pass ``separator`` and ``multi_line=False`` to skip
    that scan. Without ``schema``, another pass infers column types losslessly, so a column with
    ``007``, or with both ``1.50`` and ``2``, stays a string. ``place`` names an extra position
    column for sorting the rows in file order.
    """
    dialects = detect_csv_dialects(spark, path) if multi_line or not separator else {}

    def read_dialect(
        files: list[str], detected_separator: str, line_end: str | None
    ) -> DataFrame:
        df = _create_reader(spark, path).csv(
            files,
            schema=schema,
            sep=separator or detected_separator,
            header=header,
            enforceSchema=False,
            escape='"',
            # Spark only preserves quoted empty strings if nullValue is set to something else.
            nullValue="\0" if keep_quoted_empty else None,
            multiLine=multi_line and line_end is not None,
            # When Spark auto-detects line endings, it also normalises those inside fields.
            lineSep=line_end,
        )
        split_cols = "_metadata.file_path", "_metadata.file_block_start"
        position = F.struct(*split_cols, F.monotonically_increasing_id())
        return df.withColumn(place, position) if place else df

    sources = _resolve_source_paths(dialects, path, (",", None))
    df = reduce(
        DataFrame.unionByName,
        (read_dialect(files, *dialect) for dialect, files in sources.items()),
    )
    untyped = schema is None and df.columns
    return _with_detected_types(df) if detect_types and untyped else df


def _common_type(one: DataType, other: DataType) -> DataType:
    """Return the type Spark would infer for a JSON field that has values of both types."""
    match one, other:
        case T.StructType(), T.StructType():
            fields = {field.name: field.dataType for field in one}
            for field in other:
                existing_type = fields.get(field.name, field.dataType)
                fields[field.name] = _common_type(existing_type, field.dataType)
            return StructType(
                [StructField(name, fields[name]) for name in sorted(fields)]
            )
        case ArrayType(), ArrayType():
            return ArrayType(_common_type(one.elementType, other.elementType))
        case NumericType(), NumericType() if one != other:
            return DoubleType()
    return one if one == other else StringType()


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    arrays: bool | None = None,
) -> DataFrame:
    """Read files that each contain either a JSON array of objects or JSON Lines.

    An initial scan detects each file's format, unless ``arrays`` specifies it for all files. Array
    files are not splittable, so large inputs should use many files or JSON Lines. A malformed file
    fails the read, since permissive mode would turn all of its rows into a single row of nulls.
    """
    sources = _resolve_source_paths(
        detect_json_formats(spark, path) if arrays is None else {},
        path,
        (bool(arrays),),
    )

    def read_sources(**options) -> list[DataFrame]:
        return [
            _create_reader(spark, path).json(
                files, multiLine=multi_line, mode="FAILFAST", **options
            )
            for (multi_line,), files in sources.items()
        ]

    if schema is None and len(sources) > 1:
        # A field that is always null in some files must take its type from the others.
        typed_schema, full_schema = (
            reduce(
                _common_type,
                (df.schema for df in read_sources(dropFieldIfAllNull=drop)),
            )
            for drop in (True, False)
        )
        schema = StructType(
            [
                typed_schema[f.name] if f.name in typed_schema.names else f
                for f in full_schema
            ]
        )
    return reduce(DataFrame.unionByName, read_sources(schema=schema))
