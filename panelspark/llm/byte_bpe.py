"""Byte-level BPE: encode text to token ids with character offsets, and decode ids to bytes.

No shuffle is required. Special tokens are never emitted: if one appears in the input, it is encoded
as ordinary text.

Each input row produces one output row, regardless of text length, duplicates or null ids. Extra
columns are ignored, and empty input produces empty output.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from panelspark.llm.batches import (
    Batches,
    WorkerSingleton,
    lengths_to_offsets,
    map_batches,
    split_batches_by_bytes,
    get_string_buffers,
)
from panelspark.llm.encoder import broadcast_encoder
from panelspark.llm.expressions import sanitized_text

_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def bytes_to_unicode() -> dict[int, str]:
    """Map each byte to the character that represents it in a byte-level vocabulary.

    Visible Latin-1 characters map to themselves; other bytes map to U+0100 onwards, in order.
    """
    invisible_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    substitutes = {
        byte: chr(0x100 + index) for index, byte in enumerate(invisible_bytes)
    }
    return {byte: substitutes.get(byte, chr(byte)) for byte in range(256)}


class _TokenByteTable:
    """Lookup table from token id to bytes, built by inverting :func:`bytes_to_unicode`."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        char_to_byte = {char: byte for byte, char in bytes_to_unicode().items()}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.__getitem__, token))
            for token, token_id in config["model"]["vocab"].items()
        }
        id_to_bytes |= {
            added["id"]: added["content"].encode() for added in config["added_tokens"]
        }
        self._unknown = max(id_to_bytes) + 1
        token_bytes = [
            id_to_bytes.get(token_id, _REPLACEMENT_CHAR_BYTES)
            for token_id in range(self._unknown + 1)
        ]
        self._tokens = pa.array(token_bytes, pa.binary())

    def _spell(self, ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated bytes, each token's byte offset and each row's token offset."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self._unknown), flat_ids, self._unknown
        )
        row_offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        return *get_string_buffers(self._tokens.take(flat_ids)), row_offsets

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Return each row's bytes. Tokens are concatenated before any UTF-8 decoding."""
        data, token_offsets, row_offsets = self._spell(ids)
        buffers = [
            None,
            pa.py_buffer(token_offsets[row_offsets].astype(np.int32)),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(ids), buffers)

    def offsets(self, ids: pa.ListArray) -> list[pa.ListArray]:
        """Return each token's start and end offsets within its text, in code points."""
        data, token_offsets, row_offsets = self._spell(ids)
        cumulative_chars = lengths_to_offsets(data & 0xC0 != 0x80)
        chars_before_row = np.repeat(
            cumulative_chars[token_offsets[row_offsets[:-1]]], np.diff(row_offsets)
        )
        starts = cumulative_chars[token_offsets[:-1] + 1] - 1 - chars_before_row
        ends = cumulative_chars[token_offsets[1:]] - chars_before_row
        return [
            pa.ListArray.from_arrays(row_offsets, positions.astype(np.int32))
            for positions in (starts, ends)
        ]


def _broadcast_token_byte_table(
    spark: SparkSession, tokenizer_path: str | Path
) -> WorkerSingleton:
    return WorkerSingleton(
        spark, _TokenByteTable, Path(tokenizer_path).read_text(encoding="utf-8")
    )


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    offsets: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``. Null or empty text yields no tokens.

    ``offsets`` adds each token's ``starts`` and ``ends`` in code points (end exclusive). If a
    character is split across tokens, each token's span includes it. ``decoded`` adds the decoded
    bytes, which allows a round-trip check without a second Python stage.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    byte_table = _broadcast_token_byte_table(docs.sparkSession, tokenizer_path)

    def encode_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches):
            ids = encoder.get().encode(batch["text"])
            columns = {"doc_id": batch["doc_id"], "ids": ids}
            if offsets:
                columns["starts"], columns["ends"] = byte_table.get().offsets(ids)
            if decoded:
                columns["decoded"] = byte_table.get().decode(ids)
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>"
    schema += ", starts array<int>, ends array<int>" if offsets else ""
    schema += ", decoded binary" if decoded else ""
    return map_batches(
        docs.select(col("doc_id").cast("long"), sanitized_text()),
        encode_batches,
        schema,
    )


def decode_tokens(tokens: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id``, the ``decoded`` bytes and their ``text``.

    Characters split across tokens are reassembled. An incomplete character, such as one truncated
    at the edge of a context window, becomes U+FFFD in ``text``. Null and unknown ids also decode to
    U+FFFD, and a null list decodes to an empty value.
    """
    byte_table = _broadcast_token_byte_table(tokens.sparkSession, tokenizer_path)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            decoded = byte_table.get().decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    return (
        tokens.select(col("doc_id").cast("long"), "ids")
        .transform(map_batches, decode_batches, "doc_id long, decoded binary")
        .withColumn("text", make_valid_utf8(col("decoded").cast("string")))
    )
