"""Helpers for running Python kernels on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from txnwatch.runtime.workspace import allocate_folder

Kernel = Callable[[pa.Array], pa.Array]

_BATCH_SIZE = 2**21
# Fixed cost added to each row's length, so batches of tiny rows also have a bounded row count.
_ROW_OVERHEAD = 256

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_to: WeakSet = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    context = spark.sparkContext
    with _ship_lock:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if context in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        staging_dir = allocate_folder(spark, "library")
        staging_dir.remove_at_exit()
        archive_path = staging_dir / "txnwatch-library.zip"
        archive_path.write_bytes(buffer.getvalue())
        context.addPyFile(archive_path.uri)
        _shipped_to.add(context)


def iter_batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`. Oversized items get their own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        max_offset = end_offsets[start] - sizes[start] + max_size
        stop = max(start + 1, int(np.searchsorted(end_offsets, max_offset, "right")))
        yield slice(start, stop)
        start = stop


def apply_batched(
    spark: SparkSession,
    kernel: Kernel,
    values: Column,
    return_type: pa.DataType,
    batch_size: int = _BATCH_SIZE,
) -> Column:
    """Apply `kernel` to strings or arrays in batches of about `batch_size` bytes or elements."""
    ship_library(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(batch.type)
                else pc.binary_length
            )
            sizes = length_fn(batch).fill_null(0).to_numpy() + _ROW_OVERHEAD
            for batch_slice in iter_batch_slices(sizes, batch_size):
                yield kernel(batch[batch_slice])
                pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, from_arrow_type(return_type))(values)


def valid_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8("text")


def annotate(documents: DataFrame, kernel: Kernel, schema: pa.StructType) -> DataFrame:
    """Apply `kernel` to `text` and add or replace one column per field in `schema`."""
    result = apply_batched(documents.sparkSession, kernel, valid_utf8_text(), schema)
    return documents.withColumns({name: result[name] for name in schema.names})


def as_struct(schema: pa.StructType, *columns: object) -> pa.StructArray:
    """Build a kernel's output struct array from one array or list per field."""
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(schema))
