"""Helpers for running NumPy and Arrow code in Spark tasks, on batches that fit in a Python worker's memory.

Callbacks return their output columns as a list, in schema order.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from newstide.functions.arrays import ColumnOrName
from newstide.llm.arrays import runs

TEXT_BATCH_BYTES = 2 << 20

Columns = Sequence[Any]


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Yield row slices holding about ``batch_bytes`` bytes of text each. A single text is never split."""
    cumulative_bytes = np.cumsum(
        np.asarray(pc.binary_length(texts).fill_null(0)), dtype=np.int64
    )
    for start, length in zip(*runs(cumulative_bytes // batch_bytes)):
        yield slice(start, start + length)


def _use_system_memory_pool() -> None:
    """Use the system allocator, so reused workers don't retain Arrow's peak memory on top of NumPy's."""
    pa.set_memory_pool(pa.system_memory_pool())


def _apply_to_group(
    func: Callable[..., Columns], output_schema: pa.Schema, *groups: pa.Table
) -> pa.Table:
    """Apply ``func`` and return its output in small batches, since the executor holds each batch off-heap."""
    _use_system_memory_pool()
    result = pa.table(func(*groups), schema=output_schema)
    if (
        max(table.get_total_buffer_size() for table in (result, *groups))
        < TEXT_BATCH_BYTES
    ):
        return result
    pa.default_memory_pool().release_unused()
    return pa.Table.from_batches(
        result.to_batches(1 + len(result) * TEXT_BATCH_BYTES // (result.nbytes + 1)),
        output_schema,
    )


def arrow_schema(schema: StructType | str) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of record batches."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _use_system_memory_pool()
        yield from (
            pa.record_batch(columns, schema=output_schema) for columns in func(batches)
        )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of rows, sized by the number of bytes in their ``text`` column."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch[row_slice])
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        )

    return map_batches(df, process_batches, schema)


def apply_text_udf(
    text: ColumnOrName,
    func: Callable[[pa.Array], Any],
    return_type: str,
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF that returns one ``return_type`` value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_texts(texts: pa.Array) -> pa.Array:
        _use_system_memory_pool()
        chunks = [
            pa.array(func(texts[row_slice]), arrow_type)
            for row_slice in iter_batch_slices(texts, batch_bytes)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(process_texts, return_type)(text)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for bounding the group size."""
    output_schema = arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return _apply_to_group(func, output_schema, group)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each size-bounded ``left`` group and the matching ``right`` group, which may be empty."""
    output_schema = arrow_schema(schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return (
            _apply_to_group(func, output_schema, left_group, right_group)
            if left_group.num_rows
            else output_schema.empty_table()
        )

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )
