"""Token encoding, counting and storage match the tokenizer libraries run on full texts."""

import base64
import math
import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, normalizers

from panelspark.llm import token_counts
from panelspark.llm.byte_bpe import decode_tokens, encode_documents
from panelspark.llm.encoder import CachingEncoder, _PlainWords, broadcast_encoder
from panelspark.llm.tables import BYTE_BPE_FILE, WORD_BPE_FILE, get_tokenizer_path
from panelspark.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    to_row_multiset,
    documents,
    generate_text,
    build_rows_with_edge_cases,
)

# Pre-tokenizer regex for the byte-level BPE vocabulary.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ROWS = build_rows_with_edge_cases(
    [generate_text(n, n) for n in (30, 31, 5, 1, 3000, 40_000)] + ["a b", "c d"]
)


@pytest.fixture(scope="module")
def by_ranks():
    lines = get_tokenizer_path("byte_bpe_50k.tiktoken").read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def by_words():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(WORD_BPE_FILE)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoders():
    return [
        CachingEncoder(
            get_tokenizer_path(name).read_text(encoding="utf-8"), special_as_text
        )
        for name, special_as_text in ((BYTE_BPE_FILE, True), (WORD_BPE_FILE, False))
    ]


boundary_chars = st.sampled_from(
    [*" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u0301'.,sΣa1é×ÿ€"]
)
text_chars = boundary_chars | st.characters(exclude_categories=["Cs", "Cn"])


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.text(text_chars, max_size=30), min_size=1, max_size=5))
@example(["ends in blank lines \n\n", "next", "\n", "\nlast"])
def test_chunked_encoding_matches_reference(encoders, by_ranks, by_words, texts):
    for encoder, reference_encode in zip(encoders, (by_ranks, by_words)):
        assert encoder.encode(pa.array(texts)).to_pylist() == list(
            map(reference_encode, texts)
        )


def test_latin_character_pairs_match_reference(encoders, by_words):
    texts = [
        " ".join(chr(first) + chr(second) for second in range(256))
        for first in range(256)
    ]
    assert encoders[1].encode(pa.array(texts)).to_pylist() == list(map(by_words, texts))


def test_punctuation_after_latin_characters_matches_reference(
    encoders, by_ranks, by_words
):
    texts = [f"a{chr(code_point)}. {chr(code_point)},." for code_point in range(0x180)]
    for encoder, reference_encode in zip(encoders, (by_ranks, by_words)):
        assert encoder.encode(pa.array(texts)).to_pylist() == list(
            map(reference_encode, texts)
        )


def test_plain_word_fast_path_requires_per_character_normalizer():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(WORD_BPE_FILE)))
    assert _PlainWords.of(tokenizer) is not None
    tokenizer.normalizer = normalizers.Replace("ab", "c")
    assert _PlainWords.of(tokenizer) is None


def test_rejects_tokenizer_with_prepend_normalizer(spark, tmp_path):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(BYTE_BPE_FILE)))
    tokenizer.normalizer = normalizers.Prepend("^")
    tokenizer.save(str(tmp_path / "marked.json"))
    with pytest.raises(ValueError, match="each word on its own"):
        broadcast_encoder(spark, tmp_path / "marked.json")


def test_ids_offsets_and_round_trip(spark, by_ranks):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(BYTE_BPE_FILE)))
    tokenizer.encode_special_tokens = True

    def build_expected_row(doc_id: int, text: str) -> tuple:
        offsets = tokenizer.encode(text, add_special_tokens=False).offsets
        starts, ends = (tuple(pair[i] for pair in offsets) for i in (0, 1))
        return doc_id, tuple(by_ranks(text)), starts, ends, text.encode()

    docs = documents(spark, ROWS)
    encoded = encode_documents(
        docs, get_tokenizer_path(BYTE_BPE_FILE), offsets=True, decoded=True
    )
    assert to_row_multiset(encoded) == Counter(
        build_expected_row(doc_id, text or "") for doc_id, text in ROWS
    )
    decoded = decode_tokens(encoded, get_tokenizer_path(BYTE_BPE_FILE))
    assert to_row_multiset(decoded, "doc_id", "text") == Counter(
        (doc_id, text or "") for doc_id, text in ROWS
    )


def test_decoding_handles_split_characters_and_invalid_ids(spark, by_ranks):
    ids = by_ranks("a𝔘")
    assert len(ids) > 2
    rows = [
        (1, ids),
        (2, ids[:-1]),
        (3, None),
        (4, [ids[0], None, -1, 10**6]),
        (5, [50256]),
    ]
    tokens = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    decoded = decode_tokens(tokens, get_tokenizer_path(BYTE_BPE_FILE))
    assert dict(to_row_multiset(decoded, "doc_id", "text").keys()) == {
        1: "a𝔘",
        2: "a\ufffd",
        3: "",
        4: "a\ufffd\ufffd\ufffd",
        5: "<|endoftext|>",
    }


def test_histogram_gives_exact_truncation_totals_and_quantiles(spark, by_ranks):
    lengths = sorted(len(by_ranks(text)) for _, text in ROWS if text)
    docs = documents(spark, [row for row in ROWS if row[1]])
    histogram = token_counts.compute_length_histogram(
        docs, get_tokenizer_path(BYTE_BPE_FILE)
    )
    profile = token_counts.compute_length_profile(histogram)

    def count_retained_tokens(limit: int) -> int:
        return sum(min(length, limit) for length in lengths)

    assert to_row_multiset(
        profile, "n_tokens", "n_docs", "total_tokens", "truncated_tokens"
    ) == Counter(
        (length, n, sum(lengths), count_retained_tokens(length))
        for length, n in Counter(lengths).items()
    )
    limits = [0, 1, 2, 50, 4095, 4096, 20_000, 10**9]
    assert to_row_multiset(
        token_counts.compute_truncation_totals(profile, limits)
    ) == Counter(
        (limit, sum(length > limit for length in lengths), count_retained_tokens(limit))
        for limit in limits
    )
    quantiles = [0.0, 0.25, 0.5, 0.99, 1.0]
    assert to_row_multiset(
        token_counts.compute_length_quantiles(profile, quantiles)
    ) == Counter(
        (q, lengths[max(math.ceil(q * len(lengths)), 1) - 1]) for q in quantiles
    )


def test_null_texts_have_length_zero(spark):
    docs = documents(spark, [(1, None), (1, None), (None, "")])
    assert to_row_multiset(
        token_counts.compute_length_histogram(docs, get_tokenizer_path(BYTE_BPE_FILE))
    ) == {(0, 3): 1}


def test_token_files_form_contiguous_stream_ordered_by_doc_id(
    spark, limits, tmp_path, by_words
):
    limits(group_rows=2)
    shuffled = random.Random(0).sample(ROWS, len(ROWS))
    write_token_files(
        documents(spark, shuffled), str(tmp_path), get_tokenizer_path(WORD_BPE_FILE), 2
    )
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    assert len(list(tmp_path.glob("tokens/*.orc"))) > 2
    assert [row.doc_id for row in rows] == [
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
        None,
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) for row in rows[:-1]),
    ]
    assert Counter((row.doc_id, row.n_tokens, *row.ids) for row in rows) == Counter(
        (doc_id, len(by_words(text)) + 1, *by_words(text), 2) for doc_id, text in ROWS
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            documents(spark, []), str(tmp_path), get_tokenizer_path(WORD_BPE_FILE), 2
        )


def test_indexes_and_bloom_filters_prune_orc_stripes(spark, tmp_path):
    docs = documents(spark, [(2 * n, generate_text(100, n)) for n in range(4000)])
    write_token_files(
        docs, str(tmp_path), get_tokenizer_path(WORD_BPE_FILE), 2, stripe_bytes=2**16
    )
    shards = [orc.ORCFile(path) for path in tmp_path.glob("tokens/*.orc")]
    assert sum(shard.nstripes for shard in shards) > len(shards)
    assert {shard.row_index_stride for shard in shards} == {1000}

    def count_scanned_rows(doc_id: int) -> int:
        lookup = spark.read.orc(str(tmp_path / "tokens")).filter(f"doc_id = {doc_id}")
        lookup.collect()
        scan = lookup._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(1000) <= 1000
    assert count_scanned_rows(1001) == 0


def test_empty_input(spark, tmp_path):
    docs = documents(spark, [])
    encoded = encode_documents(docs, get_tokenizer_path(BYTE_BPE_FILE), offsets=True)
    assert decode_tokens(encoded, get_tokenizer_path(BYTE_BPE_FILE)).count() == 0
    histogram = token_counts.compute_length_histogram(
        docs, get_tokenizer_path(BYTE_BPE_FILE)
    )
    assert token_counts.compute_length_profile(histogram).count() == 0
    write_token_files(docs, str(tmp_path), get_tokenizer_path(WORD_BPE_FILE), 2)
    assert read_token_files(spark, str(tmp_path)).count() == 0
