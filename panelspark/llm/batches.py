"""Executor-side Arrow batch utilities for memory management, word splitting and hashing."""

import gc
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def release_memory() -> None:
    """Return unused memory to the OS.

    Workers are reused across tasks, so their allocators would otherwise stay at peak usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` to large rows while keeping off-heap memory usage low and stable.

    Lowers the session's Arrow batch size limit from 64 MB to 8 MB unless it is explicitly set.
    """

    def run_with_cleanup(batches: Batches) -> Batches:
        gc.collect()
        release_memory()
        yield from func(batches)
        release_memory()

    if rows.sparkSession.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        rows.sparkSession.conf.set(_MAX_BATCH_BYTES_KEY, 8_000_000)
    return rows.mapInArrow(run_with_cleanup, schema)


class WorkerSingleton:
    """An object built once per Python worker from broadcast arguments and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def split_batches_by_bytes(
    batches: Batches, column: str = "text", limit: int = 2**22
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with roughly ``limit`` bytes in ``column``."""
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(pc.binary_length(batch[column]).to_numpy())
        split_points = np.flatnonzero(np.diff(cumulative_bytes // limit)) + 1
        for start, stop in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes and each string's offsets into it."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def concatenate_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """For each ``i``, concatenate the lists selected by ``indices[offsets[i]:offsets[i + 1]]``.

    The lists must be numeric. Viewing them as binary values lets Arrow copy each list in bulk
    instead of element by element.
    """
    values = lists.values.to_numpy()
    byte_offsets = lists.offsets.to_numpy().astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    binary_view = pa.Array.from_buffers(pa.large_binary(), len(lists), buffers)
    data, data_offsets = get_string_buffers(binary_view.take(indices))
    return pa.ListArray.from_arrays(
        data_offsets[offsets] // values.itemsize, data.view(values.dtype)
    )


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_parts(cls, parts: pa.ListArray) -> "Words":
        """Build from the output of a string split, dropping empty strings."""
        flat_parts = parts.flatten()
        is_non_empty = pc.binary_length(flat_parts).to_numpy() > 0
        encoded = flat_parts.filter(is_non_empty).dictionary_encode()
        offsets = lengths_to_offsets(is_non_empty)[parts.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Words":
        """Build from texts by lowercasing A-Z and splitting on ASCII whitespace."""
        return cls.of_parts(pc.ascii_split_whitespace(pc.ascii_lower(texts)))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word in the texts."""
        distinct_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            self.codes
        ]


def compute_shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each shingle of ``width`` consecutive words."""
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes ^= hashes >> np.uint64(29)
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes
