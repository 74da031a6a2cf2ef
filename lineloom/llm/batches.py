"""Pass Arrow batches to NumPy code in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from lineloom.scaling.joins import scatter

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024**2
CHUNK_BYTES = 1024**2
ITEM_OVERHEAD_BYTES = 64
BLOCK_ROWS = 128


def chunk_by_size(
    items: Iterable, size: Callable = len, limit: int = CHUNK_BYTES
) -> Iterator[list]:
    """Group consecutive items into chunks of about ``limit`` bytes, never splitting an item."""
    chunk, chunk_bytes = [], 0
    for item in items:
        chunk.append(item)
        chunk_bytes += size(item) + ITEM_OVERHEAD_BYTES
        if chunk_bytes >= limit:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def values_of(column: Iterable[pa.Scalar]) -> Iterator:
    """Lazily convert a column's values to Python objects."""
    return (value.as_py() for value in column)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Lazily convert the rows of all batches to tuples."""
    for batch in batches:
        yield from zip(*map(values_of, batch.columns))


def map_texts(
    texts: Column, func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply ``func``, which returns one value per text, to a binary column without nulls."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in chunk_by_size(values_of(batch))]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, return_type)(texts)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_cells(
    cells: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to blocks of whole ``cell`` groups, batching small ones to reduce overhead."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, "cell", BLOCK_ROWS):
            yield from func(block).to_batches()

    return map_batches(
        scatter(cells, "cell").sortWithinPartitions("cell"), apply, schema
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``target_rows`` rows.

    Rows with the same key always stay in the same table.
    """
    buffer = []
    for batch in batches:
        for start in range(0, batch.num_rows, target_rows):
            chunk = batch.slice(start, target_rows)
            last_group_start = pc.index(chunk[key], chunk[key][-1]).as_py()
            if last_group_start or (buffer and buffer[-1][key][-1] != chunk[key][0]):
                yield pa.Table.from_batches([*buffer, chunk.slice(0, last_group_start)])
                buffer = []
            buffer.append(chunk.slice(last_group_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set, since a task holds several copies off-heap."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
