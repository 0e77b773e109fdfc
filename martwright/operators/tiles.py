"""Split the pairwise vector comparisons within each cell into tasks of bounded size.

Each row is either a *member* of a ``cell`` or a ``visitor`` that probes it. Members and visitors
are hash-partitioned into blocks, and each pair of blocks to compare is one *tile*. A skewed cell
thus becomes many tiles, and no comparison needs more than two blocks.

Replicating each block to its tiles through a shuffle is quadratic in the cell size, so this is done
only for cells with few blocks. Blocks of larger cells are written once to scratch storage and read
by every task that needs them.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.operators.joins import skew_join
from martwright.sources.scratch import materialize, new_scratch_path

BLOCK_ROWS = 4096

CELL, VISITOR = "cell", "visitor"

_MAX_REPLICATION = 4
_BLOCK_COUNT_COLUMNS = ("_member_blocks", "_visitor_blocks")


def _with_block_counts(df: DataFrame, block_rows: int) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with its cells' block counts added, and a table of those counts per cell."""
    is_visitor = F.col(VISITOR)
    counts = [
        F.ceil(F.count_if(~is_visitor) / block_rows).alias("_member_blocks"),
        F.ceil(F.count_if(is_visitor) / block_rows).alias("_visitor_blocks"),
    ]
    if CELL in df.columns:
        cells = materialize(df.groupBy(CELL).agg(*counts))
        return skew_join(df, cells, [CELL]), cells
    single_cell = {CELL: 0, **df.agg(*counts).first().asDict()}
    columns = {name: F.lit(value) for name, value in single_cell.items()}
    return df.withColumns(columns), df.sparkSession.range(0, 1, 1, 1).withColumns(
        columns
    )


def _block_id(keys: Sequence[str]) -> Column:
    """Return a row's block ID within its cell. Visitor blocks are numbered after member blocks."""
    (member_blocks, visitor_blocks), key_hash = map(
        F.col, _BLOCK_COUNT_COLUMNS
    ), F.xxhash64(*keys)
    return F.when(
        F.col(VISITOR), member_blocks + F.pmod(key_hash, visitor_blocks)
    ).otherwise(F.pmod(key_hash, member_blocks))


def group_into_tiles(
    df: DataFrame,
    keys: Sequence[str],
    *,
    members_meet: bool,
    block_rows: int = BLOCK_ROWS,
) -> GroupedData:
    """Group rows, identified by ``keys``, so each visitor-member pair in a cell occurs exactly once.

    With ``members_meet``, so does each pair of members. Without a ``cell`` column, all rows belong
    to a single cell. The input is read twice, first to count the rows.
    """
    return _build_shuffled_tiles(
        _with_block_counts(df, block_rows)[0], keys, members_meet
    )


def _build_shuffled_tiles(
    with_counts: DataFrame, keys: Sequence[str], members_meet: bool
) -> GroupedData:
    is_visitor, member_blocks, visitor_blocks = map(
        F.col, (VISITOR, *_BLOCK_COUNT_COLUMNS)
    )
    first = F.when(is_visitor | F.lit(members_meet), 0).otherwise(member_blocks)
    last = (
        F.when(is_visitor, member_blocks).otherwise(member_blocks + visitor_blocks) - 1
    )
    columns = [CELL, *with_counts.drop(CELL, *_BLOCK_COUNT_COLUMNS).columns]
    replicated = with_counts.select(
        *columns,
        _block_id(keys).alias("_block"),
        F.explode(F.when(first <= last, F.sequence(first, last))).alias("_partner"),
    )
    tiled = replicated.select(
        *columns,
        F.least("_block", "_partner").alias("_low"),
        F.greatest("_block", "_partner").alias("_high"),
        (F.col("_block") > F.col("_partner")).alias("_in_high"),
    )
    return tiled.groupBy(CELL, "_low", "_high")


def split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return a tile's member block and partner block, or the same object twice for a self-pair."""
    rows = tile.drop_columns([CELL, VISITOR, "_low", "_high", "_in_high"])
    in_high = tile["_in_high"]
    if tile["_low"][0] == tile["_high"][0]:
        return rows, rows
    return rows.filter(pc.invert(in_high)), rows.filter(in_high)


def _serialize_block(block: pa.Table) -> pa.Table:
    id_columns = [CELL, VISITOR, "_block"]
    rows = block.drop_columns(id_columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    payload = pa.array([sink.getvalue().to_pybytes()])
    return block.select(id_columns).slice(0, 1).append_column("_rows", payload)


def _deserialize_block(payload: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(payload.as_py()).read_all()


def _build_materialized_tiles(
    with_counts: DataFrame,
    keys: Sequence[str],
    cells: Sequence[int],
    members_meet: bool,
) -> DataFrame:
    """Return one row per tile with both blocks serialized; the second is null for a self-pair."""
    spark = with_counts.sparkSession
    path = new_scratch_path(with_counts.sparkSession, "blocks")
    assigned = with_counts.withColumn("_block", _block_id(keys)).drop(
        *_BLOCK_COUNT_COLUMNS
    )
    schema = f"{assigned.select(CELL, VISITOR, '_block').schema.toNullable().toDDL()}, _rows binary"
    serialized = assigned.groupBy(CELL, "_block").applyInArrow(_serialize_block, schema)
    # Spark assigns files to tasks by size, which reflects memory use only if they are uncompressed.
    serialized.write.option("maxRecordsPerFile", 1).parquet(
        path, "errorifexists", CELL, "none"
    )
    stored = spark.read.schema(schema).parquet(path)

    def build_cell_tiles(cell: int) -> DataFrame:
        blocks = stored.filter(F.col(CELL) == cell)
        is_visitor = F.col(VISITOR)
        left = (
            blocks.filter(~is_visitor).select("_block", "_rows").toDF("_low", "members")
        )
        right = blocks.filter(is_visitor | F.lit(members_meet)).hint(
            "shuffle_replicate_nl"
        )
        partner = F.when(F.col("_low") < F.col("_block"), F.col("_rows")).alias(
            "others"
        )
        return left.join(right, F.col("_low") <= F.col("_block")).select(
            "members", partner
        )

    return reduce(DataFrame.union, map(build_cell_tiles, cells))


def map_tiles(
    df: DataFrame,
    keys: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], Iterable[pa.RecordBatch]],
    schema: StructType,
    *,
    members_meet: bool,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply ``compare`` to each tile's two blocks (see ``group_into_tiles`` and ``split_tile``).

    The bytes shuffled and written grow linearly with the row count, however skewed the cells are.
    """

    def compare_shuffled(tile: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from compare(*split_tile(pa.Table.from_batches(tile)))

    def compare_materialized(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns):
                members = _deserialize_block(left)
                yield from compare(
                    members, _deserialize_block(right) if right.is_valid else members
                )

    with_counts, cells = _with_block_counts(df, block_rows)
    replication = (
        F.col("_member_blocks") if members_meet else F.least(*_BLOCK_COUNT_COLUMNS)
    )
    skewed_cells = [
        cell
        for (cell,) in cells.filter(replication > _MAX_REPLICATION)
        .select(CELL)
        .collect()
    ]
    is_skewed = F.col(CELL).isin(skewed_cells)
    shuffled = _build_shuffled_tiles(with_counts.filter(~is_skewed), keys, members_meet)
    result = shuffled.applyInArrow(compare_shuffled, schema)
    if not skewed_cells:
        return result
    materialized = _build_materialized_tiles(
        with_counts.filter(is_skewed), keys, skewed_cells, members_meet
    )
    return result.union(materialized.mapInArrow(compare_materialized, schema))
