"""Sliding-window comparison of neighbouring rows in a sorted, range-partitioned DataFrame.

Each task scans one range partition. Its first and last windows are then compared with those of the
adjacent partitions. The ``seam`` column identifies each partition boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lanewise.llm.arrays import Batches, iter_group_batches
from lanewise.llm.frames import checkpoint_and_release

Comparison = Callable[[pa.RecordBatch], pa.RecordBatch]


def scan_windows(
    rows: DataFrame,
    order: Sequence[str],
    window: int,
    tasks: int,
    compare: Comparison,
    returns: str,
) -> DataFrame:
    """Sort ``rows`` by ``order``, apply ``compare`` to overlapping batches and union the results.

    Any two rows at most ``window`` apart share a batch if they are in the same or adjacent
    partitions. They may share two batches, so the results may contain duplicates. ``returns`` is
    the result schema as a DDL string.
    """
    scan_schema = (
        StructType()
        .add("found", StructType.fromDDL(returns))
        .add("end", rows.schema.toNullable())
        .add("seam", "long")
    )
    sorted_df = rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    scanned_df = checkpoint_and_release(
        sorted_df.mapInArrow(partial(_scan_range, compare, window), scan_schema)
    )
    boundary_df = (
        scanned_df.filter("seam IS NOT NULL")
        .select("seam", "end.*")
        .repartition("seam")
    )
    boundary_results = boundary_df.sortWithinPartitions("seam", *order).mapInArrow(
        partial(_scan_boundaries, compare), returns
    )
    return scanned_df.filter("seam IS NULL").select("found.*").union(boundary_results)


def _scan_range(
    compare: Comparison, window: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's results, then its first and last windows with boundary ids."""
    head = tail = None
    for batch in batches:
        rows = batch if tail is None else pa.concat_batches([tail, batch])
        if head is None or len(head) < window:
            head = rows[:window]
        tail, results = rows[-window:], compare(rows)
        null_columns = {
            "end": _null_structs(rows, len(results)),
            "seam": pa.nulls(len(results), pa.int64()),
        }
        yield pa.record_batch({"found": results.to_struct_array(), **null_columns})
    if head is not None:
        for boundary_id, edge_rows in enumerate(
            [head, tail], TaskContext.get().partitionId()
        ):
            columns = {
                "end": edge_rows.to_struct_array(),
                "seam": np.full(len(edge_rows), boundary_id),
            }
            yield pa.record_batch(
                {"found": _null_structs(results, len(edge_rows)), **columns}
            )


def _scan_boundaries(compare: Comparison, batches: Batches) -> Iterator[pa.RecordBatch]:
    for rows, bounds in iter_group_batches(batches, ["seam"]):
        yield from (compare(rows[start:end]) for start, end in pairwise(bounds))


def _null_structs(template: pa.RecordBatch, count: int) -> pa.StructArray:
    return pa.nulls(count, pa.struct(template.schema))
