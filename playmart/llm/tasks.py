"""Helpers for running NumPy code over a text column in slices to bound task memory usage."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from playmart.llm.ragged import find_run_starts

SLICE_BYTES = 2**19

# Per-row overhead added to the text size, since each row may need its own sketch or vector.
_ROW_BYTES = 256

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Release this process's freed memory to the operating system.

    Spark reuses idle Python workers across tasks. Their allocators would otherwise retain the peak
    memory of any earlier task, which counts against the executor throughout a multi-stage job.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def releasing(transform: BatchTransform) -> BatchTransform:
    """Wrap a ``mapInArrow`` transform to call ``release_memory`` after its last batch."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        release_memory()

    return wrapper


def slice_by_bytes(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_bytes`` bytes without splitting any text."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    for start, end in pairwise(
        [*find_run_starts(cumulative_bytes // slice_bytes).tolist(), len(texts)]
    ):
        yield texts[start:end]


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield slices of the ``text`` column from each record batch."""
    for batch in batches:
        yield from slice_by_bytes(batch["text"])


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column | str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF of type ``return_type``.

    Only the text is sent to Python, so other columns add no overhead and may have any name.
    """

    @arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(text_slice) for text_slice in slice_by_bytes(texts, slice_bytes)]
        )
        release_memory()
        return results

    # The UDF is deterministic; the flag stops the optimizer from evaluating it twice in a filter.
    return apply_to_slices.asNondeterministic()(column)
