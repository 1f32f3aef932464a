"""Helpers for running numpy code in Spark tasks, on batches small enough to bound worker memory."""

import gc
from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from fleetpulse.workspace import add_package_to_worker_path

# Text is processed in slices of about this size, because the arrays derived from it are many times larger.
SLICE_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Columns = Iterable[np.ndarray | pa.Array | list]
Kept = TypeVar("Kept")

# Per-worker-process cache, keyed by stage id. It holds entries for the current stage only.
_stage_cache: dict[int, dict] = {}


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` once per partition. It must yield lists of columns in ``schema`` order."""
    _configure_arrow_batch_size()
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        _activate_stage_cache()
        return map(
            lambda columns: _to_record_batch(columns, arrow_schema), func(batches)
        )

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of whole rows of a DataFrame that has a ``text`` column."""
    return map_batches(
        df, lambda batches: map(func, slice_text_batches(batches)), schema
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` once per group. The caller must choose keys that bound the group size."""
    _configure_arrow_batch_size()
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        _activate_stage_cache()
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def make_text_udf(
    func: Callable[[pa.Array], np.ndarray], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from ``func``, which returns one value for each text in a slice."""
    _configure_arrow_batch_size()

    def apply(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch([texts], names=["text"])])
        return pa.array(np.concatenate([func(batch["text"]) for batch in slices]))

    return F.arrow_udf(apply, return_type)


def make_row_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with each row's values, converting one row at a time to Python objects."""
    _configure_arrow_batch_size()
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    # If the UDF is deterministic, Spark inlines it into a later filter on its result and runs it twice, in two sets
    # of workers.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def get_stage_cached(factory: Callable[..., Kept], *args: Hashable) -> Kept:
    """Return ``factory(*args)``, cached across a worker's tasks in one stage and evicted when the stage changes."""
    cache = _activate_stage_cache()
    if (factory, args) not in cache:
        cache[factory, args] = factory(*args)
    return cache[factory, args]


def iter_struct_lists(column: pa.ListArray) -> Iterator[list[np.ndarray]]:
    """Yield each list of structs as one numpy array per field."""
    fields = [numbers(field) for field in column.values.flatten()]
    offsets = numbers(column.offsets).tolist()
    for start, end in zip(offsets, offsets[1:]):
        yield [field[start:end] for field in fields]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Batches:
    """Split batches at row boundaries, so that a slice holds at most ``SLICE_BYTES`` of text plus one document."""
    for batch in batches:
        sizes = numbers(pc.binary_length(batch[column]).fill_null(0)).astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column without nulls to a numpy array."""
    return column.to_numpy(zero_copy_only=False)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = []
    for column, field in zip(columns, arrow_schema, strict=True):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        arrays.append(
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
    return pa.record_batch(arrays, schema=arrow_schema)


def _activate_stage_cache() -> dict:
    """Return the current stage's cache, evicting the previous stage's.

    Workers are reused across tasks, so memory would otherwise accumulate from stage to stage.
    """
    stage_id = TaskContext.get().stageId()
    if stage_id not in _stage_cache:
        if _stage_cache and _stage_cache.popitem()[1]:
            gc.collect()
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
    return _stage_cache.setdefault(stage_id, {})


def _configure_arrow_batch_size() -> None:
    """Limit Arrow batches to a few slices unless the session already sets a limit.

    Both the JVM and the Python worker hold several copies of each batch.
    """
    add_package_to_worker_path()
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_BYTES)
