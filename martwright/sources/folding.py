"""Small-file compaction for tables that receive many small appends."""

from collections import defaultdict
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from martwright.sources.sizes import estimate_size_bytes
from martwright.sources.stored import StoredTable

# Once a table or partition has this many parts, the next append compacts the small ones.
MOST_PARTS = 32


def append_with_compaction(
    table: StoredTable,
    df: DataFrame,
    compact_fn: Callable[[DataFrame], DataFrame],
    **notes: Any
) -> None:
    """Append ``df``, rewriting it with the small parts via ``compact_fn`` if compaction is due.

    Starting from the largest, parts are skipped while they exceed the combined size of all smaller
    parts, so old rows are rarely rewritten.
    """
    parts_by_partition = defaultdict(list)
    small_parts = []
    for part in table.parts:
        parts_by_partition[part.partition("/")[2]].append(part)
    for parts in (
        parts for parts in parts_by_partition.values() if len(parts) >= MOST_PARTS
    ):
        part_sizes = sorted(
            (estimate_size_bytes(table.read_files([part])), part) for part in parts
        )
        while len(part_sizes) > 1 and part_sizes[-1][0] > sum(
            size for size, _ in part_sizes[:-1]
        ):
            part_sizes.pop()
        small_parts += [part for _, part in part_sizes]
    df = (
        compact_fn(table.read_files(small_parts).unionByName(df)) if small_parts else df
    )
    table.replace_files(small_parts, df, **notes)
