"""Profile document fields without knowing their names or nesting depth in advance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martwright.functions.documents import json_type, members, extract_strict
from martwright.operators.joins import skew_join
from martwright.plans.catalog.model import parse_documents
from martwright.sources.scratch import materialize

_LEVELS_PER_PASS = 5


def _describe_fields(value: Column, prefix: Column) -> Column:
    def describe(field: Column) -> Column:
        return F.struct(
            F.concat(prefix, field["key"]).alias("path"),
            json_type(field["value"]).alias("json_type"),
            field["value"].alias("value"),
        )

    return F.transform(F.map_entries(members(value)), describe)


def _expand_next_level() -> dict[str, Column]:
    """Build expressions that append the fields of ``level`` to ``found`` and expand its objects."""
    field_metadata = F.transform("level", lambda field: field.dropFields("value"))
    objects = F.filter("level", lambda field: field["json_type"] == "object")
    children = F.transform(
        objects,
        lambda field: _describe_fields(
            field["value"], F.concat(field["path"], F.lit("."))
        ),
    )
    return {"found": F.concat("found", field_metadata), "level": F.flatten(children)}


def profile_fields(documents: DataFrame) -> DataFrame:
    """Count documents by category, dotted field path and JSON type.

    Objects are reported and traversed recursively; arrays are reported but not traversed.
    """
    # Wrap the category in a struct to make the join key null-safe.
    group_key = F.struct(
        extract_strict("document", "category", StringType()).alias("category")
    )
    # There are few distinct schemas, so traverse only one representative document for each.
    by_schema = parse_documents(documents).groupBy(
        group_key.alias("group"), F.schema_of_variant("document")
    )
    traversal = by_schema.agg(
        F.count("*").alias("count"), F.first("document").alias("example")
    ).select(
        "group",
        "count",
        F.array().cast("array<struct<path: string, json_type: string>>").alias("found"),
        _describe_fields(F.col("example"), F.lit("")).alias("level"),
    )
    next_level_columns = _expand_next_level()
    while True:
        for _ in range(_LEVELS_PER_PASS):
            traversal = traversal.withColumns(next_level_columns)
        traversal = materialize(traversal)
        if traversal.filter(F.size("level") > 0).isEmpty():
            break

    fields = traversal.select("group", F.inline(F.array_distinct("found")), "count")
    field_counts = fields.groupBy("group", "path", "json_type").agg(
        F.sum("count").alias("documents")
    )
    category_counts = traversal.groupBy("group").agg(
        F.sum("count").alias("category_documents")
    )
    return skew_join(field_counts, category_counts, ["group"]).select(
        "group.category", "path", "json_type", "documents", "category_documents"
    )
