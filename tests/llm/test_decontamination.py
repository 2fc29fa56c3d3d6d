"""Tests that benchmark items are detected regardless of formatting and clean documents are retained."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelspark.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_benchmark_matches,
)
from panelspark.llm.passage_search import MatchConfig, PassageIndex
from panelspark.llm.simhash import HammingIndex, SlidingSimHash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_row_multiset,
    documents,
    replace_words,
    generate_text,
    table,
)

BENCHMARK_ITEMS = [(n, generate_text(n, n)) for n in (5, 14, 33, 90, 400)]
ITEM_TEXT_BY_ID = dict(BENCHMARK_ITEMS)


def benchmark(spark, rows):
    return table(spark, rows, "item_id long, text string")


@pytest.mark.parametrize("size", [1, 7, 85, 86, 300])
def test_sliding_simhash_matches_per_window_computation(size):
    rng = np.random.default_rng(size)
    hashes = rng.integers(2**64, size=700, dtype=np.uint64)
    weights = rng.choice(np.uint8([1, 3]), 700)
    hashes[100:500], weights[100:500] = hashes[0], 3
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1
    votes = weights[:, None] * (2 * bits.astype(int) - 1)
    expected = [
        sum(
            1 << int(bit)
            for bit in np.flatnonzero(votes[start : start + size].sum(axis=0) > 0)
        )
        for start in range(701 - size)
    ]
    assert SlidingSimHash(hashes, weights, size).fingerprints(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=50, dtype=np.uint64).repeat(2)
    noise = np.packbits(rng.random((4000, 64)) < rng.random((4000, 1)) / 5).view(
        np.uint64
    )
    queries = rng.choice(fingerprints, 4000) ^ noise
    distances = np.bitwise_count(queries[:, None] ^ fingerprints)
    expected = np.column_stack(
        [*np.nonzero(distances <= radius), distances[distances <= radius]]
    )
    assert len(expected) and np.array_equal(
        HammingIndex(fingerprints, radius).search(queries), expected
    )


@pytest.mark.parametrize("radius", [None, 7])
@pytest.mark.parametrize("size_step", [1, 1.25])
def test_recall_is_perfect_for_exact_copies_and_high_for_edited_copies(
    size_step, radius
):
    items = [generate_text(n, n) for n in range(70, 130)]
    search = PassageIndex(items, MatchConfig(radius=radius, size_step=size_step)).search

    def find_matches(passages: list[str]) -> set:
        texts = [
            f"{generate_text(500, -n)} {text} {generate_text(9, n)}"
            for n, text in enumerate(passages, 1000)
        ]
        return {match[:3] for match in search(pa.array(texts))}

    expected = {(i, i, 500) for i in range(len(items))}
    assert find_matches(items) == expected
    assert not [
        match
        for wordless_text in ("", "... !")
        for match in search(pa.array([wordless_text]))
    ]
    edited_matches = find_matches([replace_words(item, 30) for item in items])
    assert edited_matches <= expected and len(edited_matches) >= 0.9 * len(expected)


def find_best_window(text: str, item: str, width: int = 5) -> tuple[int, float]:
    """Return the start offset and weighted Jaccard similarity of the best window, by brute force."""

    def compute_shingle_weights(words: list[str]) -> Counter:
        shingle_counts = Counter(zip(*(words[shift:] for shift in range(width))))
        return Counter(
            {
                shingle: count * len("".join(shingle))
                for shingle, count in shingle_counts.items()
            }
        )

    words = text.split()
    size = len(item.split())
    item_weights = compute_shingle_weights(item.split())
    scores = [(0, 0.0)]
    for start in range(1 - size, len(words)):
        weights = compute_shingle_weights(words[max(start, 0) : start + size])
        scores.append(
            (
                max(start, 0),
                (weights & item_weights).total()
                / max((weights | item_weights).total(), 1),
            )
        )
    return max(scores, key=lambda window: window[1])


def test_finds_all_edited_copies_meeting_similarity_threshold():
    # The items and their corrupted copies are synthetic.
    items = [generate_text(n, n) for n in range(15, 60)]
    edited_copies = [
        (
            item_idx,
            f"{generate_text(3, 1000)} {replace_words(items[item_idx], *positions)} {generate_text(3, 1001)}",
        )
        for item_idx, n in enumerate(range(15, 60))
        for positions in (
            [0],
            [1],
            [n // 2],
            [n - 1],
            [0, 1],
            [0, n - 1],
            [0, 1, n - 2, n - 1],
        )
    ]
    best_matches = [
        (i, item_idx, *find_best_window(text, items[item_idx]))
        for i, (item_idx, text) in enumerate(edited_copies)
    ]
    expected = [match for match in best_matches if match[3] >= 0.8]
    actual = PassageIndex(items, MatchConfig()).search(
        pa.array([text for _, text in edited_copies])
    )
    assert 0 < len(expected) < len(edited_copies) and sorted(actual) == expected


@pytest.mark.parametrize(("width", "threshold"), [(1, 0.9), (2, 1), (3, 0.5), (5, 0.8)])
def test_search_matches_brute_force_on_repetitive_and_truncated_copies(
    monkeypatch, width, threshold
):
    monkeypatch.setattr("panelspark.llm.passage_search._WINDOWS_PER_STEP", 23)
    rng = random.Random(width)
    items, texts = (
        [
            " ".join(rng.choices(["a", "bbb"], [4, 1], k=rng.randrange(word_limit)))
            for _ in range(25)
        ]
        for word_limit in (16, 60)
    )
    best_matches = [
        (text_idx, item_idx, *find_best_window(text, item, width))
        for text_idx, text in enumerate(texts)
        for item_idx, item in enumerate(items)
    ]
    expected = [match for match in best_matches if match[3] >= threshold]
    actual = PassageIndex(items, MatchConfig(width, threshold)).search(pa.array(texts))
    assert expected and sorted(actual) == expected


@pytest.mark.parametrize("block_chars", [2**22, 500])
def test_detects_contamination_in_edge_case_rows(spark, block_chars):
    item_words = ITEM_TEXT_BY_ID[90].split()
    contaminated_rows = [
        (1, ITEM_TEXT_BY_ID[14]),
        (1, ITEM_TEXT_BY_ID[14]),
        (
            2,
            f"{generate_text(20_000, 1000)} ({ITEM_TEXT_BY_ID[33].upper().replace(' ', ',\n')})!",
        ),
        (
            3,
            f"{ITEM_TEXT_BY_ID[5]} and {replace_words(ITEM_TEXT_BY_ID[400], 200)} {ITEM_TEXT_BY_ID[5]}",
        ),
        (None, f"see {ITEM_TEXT_BY_ID[90]}"),
    ]
    clean_rows = [
        (1, generate_text(300, 1001)),
        (4, " ".join(item_words[:45])),
        (5, " ".join(item_words[45:])),
    ]
    clean_rows += [(6, " ".join(sorted(item_words))), *enumerate(EDGE_CASE_TEXTS, 10)]
    docs_df = documents(spark, contaminated_rows + clean_rows, parts=1)
    items_df = benchmark(
        spark,
        [
            *BENCHMARK_ITEMS,
            BENCHMARK_ITEMS[1],
            (None, ITEM_TEXT_BY_ID[90]),
            (7, None),
            (8, "one"),
        ],
    )
    matches_df = find_benchmark_matches(docs_df, items_df, block_chars=block_chars)

    assert to_row_multiset(matches_df, "doc_id", "item_id", "word_start") == Counter(
        [(1, 14, 0), (1, 14, 0), (2, 33, 20_000), (3, 5, 0), (3, 400, 6)]
        + [(None, 90, 1), (None, None, 1)]
    )
    assert to_row_multiset(build_contamination_report(docs_df, matches_df)) == Counter(
        [
            (doc_id, True, 1 if doc_id in (1, 2) else 2, 1.0)
            for doc_id, _ in contaminated_rows
        ]
        + [(doc_id, False, 0, 0.0) for doc_id, _ in clean_rows]
    )
    clean_df = drop_contaminated(docs_df, matches_df)
    assert clean_df.dtypes == docs_df.dtypes and to_row_multiset(
        clean_df, "doc_id", "text"
    ) == Counter(clean_rows)


def test_handles_empty_input(spark):
    docs_df = documents(spark, BENCHMARK_ITEMS)
    empty_df = documents(spark, [])
    assert drop_contaminated(
        docs_df, find_benchmark_matches(docs_df, benchmark(spark, []))
    ).count() == len(BENCHMARK_ITEMS)
    assert (
        build_contamination_report(
            empty_df,
            find_benchmark_matches(empty_df, benchmark(spark, BENCHMARK_ITEMS)),
        ).count()
        == 0
    )
