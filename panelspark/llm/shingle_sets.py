"""Word shingle sets for documents, and detection of the shingles shared between sets.

Most shingles occur in only one text and can never contribute to an overlap. Finding the shared ones
is the only step of the similarity join that shuffles every shingle, so they are packed: 32 bits of
the hash are shuffled and the other bits select the shard. A hash collision only makes a shingle
appear shared, which adds work later but causes no false negatives.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from panelspark.llm.batches import (
    Batches,
    Words,
    lengths_to_offsets,
    map_batches,
    release_memory,
    run_start_mask,
    compute_shingle_hashes,
    split_batches_by_bytes,
    get_string_buffers,
)

_SHINGLES_PER_SHARD = 2**21
# With more shards than this, a task processes several shards sequentially.
_MAX_TASKS = 100_000
# A shingle is common if it occurs in more than this many sets within one input batch.
_COMMON_SHINGLE_THRESHOLD = 16
_HALF_HASH_BITS = np.uint64(32)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = Words.of_texts(texts)
    lengths = np.diff(words.bounds)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    hashes = compute_shingle_hashes(padded_hashes, width)
    spans = pairwise(lengths_to_offsets(lengths + padding).tolist())
    sorted_shingles = (
        np.sort(hashes[start : max(start, stop - width + 1)]) for start, stop in spans
    )
    return [shingles[run_start_mask(shingles)] for shingles in sorted_shingles]


def set_id(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest that is identical for equal shingle sets."""
    return xxhash.xxh3_128_digest(shingles)


def to_short_ids(set_ids: Sequence[bytes]) -> np.ndarray:
    """Truncate set ids to the 64-bit ids that are shuffled with the shingles."""
    return np.frombuffer(b"".join(set_ids), np.int64)[::2]


def _pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the slices of ``values`` delimited by ``bounds`` into an Arrow binary array."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _unpack_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return get_string_buffers(column.combine_chunks())[0].view(dtype)


def _run_offsets(values: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def _build_postings(
    shingle_sets: dict[bytes, np.ndarray], num_shards: int
) -> pa.RecordBatch:
    """Partition the sets' shingles by shard and return one row of packed postings per shard.

    A common shingle is already known to be shared. One of its postings goes to the shingle's own
    shard and the rest are spread across all shards by set id, to avoid skew from frequent lines.
    """
    shingles = np.concatenate(list(shingle_sets.values()))
    short_ids = np.repeat(
        to_short_ids(list(shingle_sets)), list(map(len, shingle_sets.values()))
    )
    sorted_shingles = np.sort(shingles)
    common_shingles = sorted_shingles[_COMMON_SHINGLE_THRESHOLD:][
        sorted_shingles[_COMMON_SHINGLE_THRESHOLD:]
        == sorted_shingles[:-_COMMON_SHINGLE_THRESHOLD]
    ]
    is_common = pc.is_in(pa.array(shingles), pa.array(common_shingles)).to_numpy(
        zero_copy_only=False
    )

    shard_ids = ((shingles >> _HALF_HASH_BITS) % np.uint64(num_shards)).astype(
        np.min_scalar_type(num_shards)
    )
    _, first_idx = np.unique(shingles[is_common], return_index=True)
    redistributed_idx = np.delete(np.flatnonzero(is_common), first_idx)
    shard_ids[redistributed_idx] = short_ids[redistributed_idx] % num_shards

    order = np.argsort(shard_ids, kind="stable")
    bounds = _run_offsets(shard_ids[order])
    return pa.record_batch(
        {
            "shard": shard_ids[order[bounds[:-1]]].astype(np.int32),
            "shingles": _pack_binary(shingles[order].astype(np.uint32), bounds),
            "owners": _pack_binary(short_ids[order], bounds),
            "common": _pack_binary(is_common[order], bounds),
        }
    )


def _find_shared_in_shard(postings: pa.Table, num_shards: int) -> pa.Table:
    """Return one row per set with its shared shingles in this shard and their frequencies."""
    release_memory()
    shingles = _unpack_binary(postings["shingles"], np.uint32)
    order = np.argsort(shingles)
    shingles = shingles[order]
    is_common = _unpack_binary(postings["common"], np.bool_)[order]
    is_run_start = run_start_mask(shingles)
    is_repeated = is_common | ~(is_run_start & np.roll(is_run_start, -1))
    shingles = shingles[is_repeated]
    is_common = is_common[is_repeated]
    short_ids = _unpack_binary(postings["owners"], np.int64)[order[is_repeated]]

    is_run_start = run_start_mask(shingles)
    run_ids = np.cumsum(is_run_start) - 1
    is_shared = (
        np.bincount(
            run_ids, is_common | (short_ids != short_ids[is_run_start][run_ids])
        )[run_ids]
        > 0
    )
    # A shard sees only a fraction of a common shingle's postings, so scale up their count.
    frequencies = np.bincount(
        run_ids, np.where(is_common, max(num_shards, _COMMON_SHINGLE_THRESHOLD), 1)
    )[run_ids]
    entries = shingles.astype(np.uint64) << _HALF_HASH_BITS | frequencies.clip(
        max=2**32 - 1
    ).astype(np.uint64)

    order = np.flatnonzero(is_shared)[np.argsort(short_ids[is_shared], kind="stable")]
    short_ids = short_ids[order]
    entries = entries[order]
    is_distinct = run_start_mask(short_ids) | run_start_mask(entries)
    return pa.table(
        {
            "short_id": short_ids[run_start_mask(short_ids)],
            "most_shared": np.diff(_run_offsets(short_ids)),
            "entries": _pack_binary(
                entries[is_distinct], _run_offsets(short_ids[is_distinct])
            ),
        }
    )


def find_shared_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return one row per set that shares shingles with another set, keyed by ``short_id``.

    ``most_shared`` is an upper bound on the number of shared shingles, and ``report`` is the input
    to :func:`estimate_shingle_frequencies`.

    ``total_shingles`` determines the number of shards, so that each fits in one task.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_shards = max(4 * parallelism, -(-total_shingles // _SHINGLES_PER_SHARD))

    def generate_postings(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches):
            shingle_sets = compute_shingle_sets(batch["text"], width)
            yield _build_postings(
                {set_id(shingles): shingles for shingles in shingle_sets}, num_shards
            )

    return (
        map_batches(
            texts,
            generate_postings,
            "shard int, shingles binary, owners binary, common binary",
        )
        .repartitionById(min(num_shards, _MAX_TASKS), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda postings: _find_shared_in_shard(postings, num_shards),
            "short_id long, most_shared long, entries binary",
        )
        .groupBy("short_id")
        .agg(
            F.sum("most_shared").alias("most_shared"),
            collect_list("entries").alias("report"),
        )
    )


def estimate_shingle_frequencies(
    shingles: np.ndarray, report: Sequence[bytes]
) -> np.ndarray:
    """Estimate how many sets contain each of a set's shingles; 0 means that no other set does."""
    entries = np.sort(np.frombuffer(b"".join(report), np.uint64))
    entry_hashes = (entries >> _HALF_HASH_BITS).astype(np.uint32)
    query_hashes = shingles.astype(np.uint32)
    idx = np.minimum(np.searchsorted(entry_hashes, query_hashes), len(entries) - 1)
    return np.where(
        entry_hashes[idx] == query_hashes, entries[idx].astype(np.uint32), 0
    ).astype(np.int64)
