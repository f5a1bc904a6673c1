"""Process text in size-bounded Arrow chunks on Python workers and materialize the results."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from orderlake import scratch
from orderlake.llm.arrays import changes, offsets
from orderlake.session import default_settings

# Sized so the arrays built from a chunk fit in the CPU cache. A longer text gets its own chunk.
CHUNK_BYTES = 1 << 19

# Spark's defaults are tuned for narrow rows. Vectored I/O has no benefit for a single wide column,
# and each of its threads retains a buffer the size of that column.
SMALL_BUFFER_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "parquet.hadoop.vectored.io.enabled": "false",
}
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Columns = Mapping[str, object]


def encode_utf8(text: Column) -> Column:
    """Encode text as UTF-8, returning empty bytes for null."""
    return coalesce(text.cast("binary"), lit(b""))


def materialize_and_clean_shuffle(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and clean up its shuffle files, which are no longer needed."""
    with default_settings(
        df.sparkSession, SMALL_BUFFER_CONFIG | _SHUFFLE_CLEANUP_CONFIG
    ):
        return scratch.materialize(df, label)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, portion_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``func`` to chunks of non-null text and any other columns."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(arrays), ["text", *map(str, range(1, len(arrays)))]
        )
        chunks = text_portions([batch], portion_bytes)
        results = [func(*chunk.columns).cast(arrow_type) for chunk in chunks]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark as nondeterministic so the optimizer won't copy the call into every filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    output_schema: str,
    portion_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map ``func`` over chunks of ``df``, which must have a non-null ``text`` column."""
    return _map_chunks(
        df, partial(text_portions, portion_bytes=portion_bytes), func, output_schema
    )


def text_portions(
    batches: Iterable[pa.RecordBatch], portion_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``portion_bytes`` of ``text``, which must be non-null."""
    for batch in batches:
        # Workers are reused across tasks, and memory pools otherwise retain their peak allocation.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        boundaries = _chunk_boundaries(
            batch["text"], np.arange(len(batch)), portion_bytes
        )
        yield from (batch[start:end] for start, end in pairwise(boundaries))


def map_text_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    output_schema: str,
    portion_bytes: int = 1,
) -> DataFrame:
    """Like ``map_texts``, but for rows partitioned by integer ``keys``; groups are never split.

    By default each group is its own chunk. The caller must bound the group size.
    """

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            group_starts = np.flatnonzero(
                changes(*(batch[key].to_numpy() for key in keys))
            )
            boundaries = _chunk_boundaries(batch["text"], group_starts, portion_bytes)
            yield from (batch[start:end] for start, end in pairwise(boundaries[:-1]))
            pending = [batch[boundaries[-2] :]]
        yield from pending

    return _map_chunks(
        df.sortWithinPartitions(*keys), split_batches, func, output_schema
    )


def records(columns: Columns) -> pa.StructArray:
    """Build a struct array from named columns."""
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def to_list_array(values: object, lengths: np.ndarray) -> pa.ListArray:
    """Split flat ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(offsets(lengths), values)


def _map_chunks(
    df: DataFrame, split_batches: Callable, func: Callable, output_schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(output_schema))

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)

    return df.mapInArrow(apply, output_schema)


def _chunk_boundaries(
    texts: pa.Array, candidate_starts: np.ndarray, portion_bytes: int
) -> list[int]:
    """Return chunk start indices chosen from ``candidate_starts``, followed by the row count."""
    byte_offsets = offsets(pc.binary_length(texts).to_numpy())[candidate_starts]
    return [
        *candidate_starts[changes(byte_offsets // portion_bytes)].tolist(),
        len(texts),
    ]
