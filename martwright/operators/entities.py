"""Operators for entities whose attributes are denormalized across the rows of a flat file.

Every operator first counts rows per distinct value, which Spark partially aggregates before the
shuffle, so the cost of a hot entity depends only on its number of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from martwright.operators.joins import skew_join
from martwright.sources.scratch import materialize

ENTITY_ID = ["entity", "entity_id"]
ATTRIBUTE_ID = [*ENTITY_ID, "attribute"]


@dataclass(frozen=True)
class Entity:
    """An entity type with its key column and attribute columns, listing the name column first."""

    name: str
    key: str
    attributes: tuple[str, ...]

    def only(self, *attributes: str) -> Entity:
        """Return a copy of this entity with only the given attributes."""
        return replace(self, attributes=attributes)

    def identify(self, *fields: Column) -> Column:
        """Build a struct of ``entity``, ``entity_id`` and any additional ``fields``."""
        return F.struct(
            F.lit(self.name).alias("entity"),
            F.col(self.key).alias("entity_id"),
            *fields,
        )


def last_non_null(column: str, order_col: str) -> Column:
    """Aggregate to the last non-null value of ``column``, ordered by ``order_col``."""
    return F.max_by(column, F.when(F.col(column).isNotNull(), F.col(order_col)))


def build_entity_table(
    flat_df: DataFrame,
    entity: Entity,
    entries: DataFrame | None = None,
    order_col: str = "entry_no",
) -> DataFrame:
    """Build a table with one row per non-null key in ``flat_df`` or the authoritative ``entries``.

    Each attribute takes its last non-null value in ``entries``, ordered by ``order_col``. It falls
    back to the most frequent non-null value in ``flat_df`` (the lowest on ties), then to null.
    """
    key, attributes = entity.key, entity.attributes
    records = flat_df.select(
        key, *attributes, F.lit(None).cast("bigint").alias("_entry")
    )
    if entries is not None:
        records = records.union(entries.select(key, *attributes, order_col))
    value_counts = (
        records.filter(F.col(key).isNotNull())
        .groupingSets([[key, name] for name in attributes], key, *attributes)
        .agg(F.max("_entry").alias("_entry"), F.count("*").alias("_votes"))
    )

    def resolve_attribute(name: str) -> Column:
        entry = F.col("_entry")
        # Order by authoritative values first, then latest entry, highest count and lowest value.
        sort_key = F.struct(
            entry.isNull(), F.bitwise_not(entry), -F.col("_votes"), name
        )
        return F.min(F.when(F.col(name).isNotNull(), sort_key))[name].alias(name)

    return value_counts.groupBy(key).agg(*map(resolve_attribute, attributes))


def cells(
    flat_df: DataFrame, entities: Sequence[Entity], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot entity attributes to one row per cell, with ``value`` cast to string.

    Entities with a null key are skipped. Numeric attributes also populate ``number`` for sorting.
    """
    numeric_cols = {
        field.name
        for field in flat_df.schema
        if isinstance(field.dataType, NumericType)
    }
    structs = [
        entity.identify(
            F.lit(name).alias("attribute"),
            (F.col(name) if name in numeric_cols else F.lit(None))
            .cast("double")
            .alias("number"),
            F.col(name).cast("string").alias("value"),
        )
        for entity in entities
        for name in entity.attributes
    ]
    return flat_df.select(*keep_cols, F.inline(F.array(*structs))).filter(
        F.col("entity_id").isNotNull()
    )


def canonical_values(flat_df: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Return each attribute's mode (lowest on ties), with counts of matching and differing rows."""
    value_counts = (
        cells(flat_df, entities)
        .groupBy(*ATTRIBUTE_ID, "number", "value")
        .agg(F.count("value").alias("votes"))
    )
    return value_counts.groupBy(*ATTRIBUTE_ID).agg(
        F.min(F.struct(-F.col("votes"), "number", "value"))["value"].alias(
            "canonical_value"
        ),
        F.max("votes").alias("supporting_rows"),
        (F.sum("votes") - F.max("votes")).alias("other_rows"),
    )


def find_conflicting_values(
    flat_df: DataFrame, entities: Sequence[Entity], order_col: str
) -> DataFrame:
    """Return each ``variant`` of a conflicting attribute, with its row count and first position."""
    variants = materialize(
        cells(flat_df, entities, [order_col])
        .filter(F.col("value").isNotNull())
        .groupBy(*ATTRIBUTE_ID, F.col("value").alias("variant"))
        .agg(
            F.count("*").alias("row_count"),
            F.min(order_col).alias(f"first_{order_col}"),
        )
    )
    counts = variants.groupBy(*ATTRIBUTE_ID).agg(F.count("*").alias("variant_count"))
    return skew_join(variants, counts.filter(F.col("variant_count") > 1), ATTRIBUTE_ID)


def find_noncanonical_cells(
    flat_df: DataFrame, entities: Sequence[Entity], keep_cols: Sequence[str]
) -> DataFrame:
    """Return the non-null cells that differ from the canonical value, along with ``keep_cols``."""
    conflicts = canonical_values(flat_df, entities).filter(F.col("other_rows") > 0)
    conflicts = materialize(conflicts.select(*ATTRIBUTE_ID, "canonical_value"))
    return (
        skew_join(
            cells(flat_df, entities, keep_cols).drop("number"), conflicts, ATTRIBUTE_ID
        )
        .filter(F.col("value") != F.col("canonical_value"))
        .withColumnRenamed("value", "found_value")
    )


def find_deletion_anomalies(
    flat_df: DataFrame, entities: Sequence[Entity], is_deleted: Column, *aggs: Column
) -> DataFrame:
    """Return the entities whose rows all match ``is_deleted``, with ``aggs`` over those rows."""
    references = flat_df.select(
        "*", F.inline(F.array(*(entity.identify() for entity in entities)))
    )
    return (
        references.filter(F.col("entity_id").isNotNull())
        .groupBy(*ENTITY_ID)
        .agg(F.every(is_deleted.eqNullSafe(True)).alias("_lost"), *aggs)
        .filter("_lost")
        .drop("_lost")
    )


def find_unreferenced_entities(
    flat_df: DataFrame,
    entries: DataFrame,
    entities: Sequence[Entity],
    order_col: str = "entry_no",
) -> DataFrame:
    """Return entities in ``entries`` but not in ``flat_df``, with their last non-null name."""
    structs = [
        entity.identify(F.col(entity.attributes[0]).alias("name"))
        for entity in entities
    ]
    registered = (
        entries.select(order_col, F.inline(F.array(*structs)))
        .filter(F.col("entity_id").isNotNull())
        .groupBy(*ENTITY_ID)
        .agg(
            last_non_null("name", order_col).alias("entity_name"),
            F.count("*").alias("entries"),
        )
    )
    references = flat_df.select(
        F.inline(F.array(*(entity.identify() for entity in entities)))
    )
    return registered.join(references.distinct(), ENTITY_ID, "anti")
