"""Running array code over the Arrow batches of a DataFrame, and storing intermediate tables."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arrears.sources.tables import store
from arrears.sources.workspace import new_temp_path

SLICE_BYTES = 2**20
SLICE_ROWS = 2**10

# Up to this rank, Spark applies the limit of a window before the shuffle too.
_ROWS_PER_STRATUM = 1000

Kernel = Callable[[pa.RecordBatch], Sequence[Any]]


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once, into a new table on shared storage that outlives any executor."""
    return store(rows, new_temp_path(rows.sparkSession, label))


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Send a value of bounded size to each executor once, together with the code of its classes."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: Any) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)


def stratified_limit(
    rows: DataFrame, key: str, order: Sequence[Column | str], max_rows: int
) -> DataFrame:
    """At most ``max_rows`` rows: the first by ``order`` in each of many strata that a hash of ``key`` forms.

    Unlike a sort with a large limit, this does not send every task's best rows to a single task.
    """
    n_strata = max(1, -(-max_rows // _ROWS_PER_STRATUM))
    place = F.row_number().over(
        Window.partitionBy(F.pmod(F.xxhash64(key), F.lit(n_strata))).orderBy(*order)
    )
    name = make_unique_column_name(rows, "place")
    return (
        rows.withColumn(name, place)
        .where(F.col(name) <= max_rows // n_strata)
        .drop(name)
    )


def make_unique_column_name(rows: DataFrame, wanted: str) -> str:
    """``wanted``, prefixed until no column of ``rows`` has that name."""
    taken = {name.lower() for name in rows.columns}
    while wanted in taken:
        wanted = f"_{wanted}"
    return wanted


def text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with at most ``max_bytes`` of ``text``; a longer text is a slice of its own."""
    max_rows = max(1, max_bytes * SLICE_ROWS // SLICE_BYTES)
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        reached = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        first = 0
        while first < len(batch):
            fitting = (
                int(np.searchsorted(reached, reached[first] + max_bytes, "right"))
                - 1
                - first
            )
            count = min(max(fitting, 1), max_rows)
            yield batch.slice(first, count)
            first += count
            pa.default_memory_pool().release_unused()


def group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Whether each row of a sorted batch differs from the row before it in the numeric columns ``keys``."""
    starts = np.arange(len(batch)) == 0
    for key in keys:
        values = batch[key].to_numpy()
        starts[1:] |= values[1:] != values[:-1]
    return starts


def whole_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], rows: int = 2**12
) -> Iterator[pa.RecordBatch]:
    """Recut sorted batches to about ``rows`` rows so that none splits a group. Groups must be of bounded size."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        for first in range(0, len(batch), rows):
            merged = pa.concat_batches([*waiting, batch.slice(first, rows)])
            last_group = int(np.flatnonzero(group_starts(merged, keys))[-1])
            if last_group:
                yield merged.slice(0, last_group)
            waiting = [merged.slice(last_group)]
    yield from waiting


def map_batches(
    rows: DataFrame,
    kernel: Kernel,
    schema: str,
    recut: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]] = text_slices,
) -> DataFrame:
    """The table that ``kernel`` makes of each batch; it returns one array or list per column of ``schema``."""
    target = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in recut(batches):
            yield to_record_batch(kernel(batch), target)

    run.__name__ = getattr(kernel, "func", kernel).__name__
    return rows.mapInArrow(run, schema)


def append_columns(
    rows: DataFrame,
    kernel: Kernel,
    schema: str,
    inputs: Mapping[str, Column] | None = None,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Append the columns of ``schema``, which ``kernel`` computes row for row from ``text`` and ``inputs``.

    No other column leaves the JVM.
    """
    target = arrow_schema(schema)

    def run(arguments: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in text_slices(
            map(pa.RecordBatch.from_struct_array, arguments), max_bytes
        ):
            yield to_record_batch(kernel(batch), target).to_struct_array()

    run.__name__ = getattr(kernel, "func", kernel).__name__
    arguments = {"text": F.col("text").cast("string"), **(inputs or {})}
    # Without this mark, a filter on one of the results would run the kernel a second time.
    compute = F.arrow_udf(run, StructType.fromDDL(schema)).asNondeterministic()
    result = make_unique_column_name(rows, "result")
    rows = rows.withColumn(
        result,
        compute(F.struct(*[value.alias(name) for name, value in arguments.items()])),
    )
    return rows.withColumns({name: F.col(result)[name] for name in target.names}).drop(
        result
    )


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a DDL schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Sequence[Any], schema: pa.Schema) -> pa.RecordBatch:
    """Arrow arrays, NumPy arrays or lists as one batch of the given schema."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
