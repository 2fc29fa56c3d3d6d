"""Tests of lattice sums against brute-force segmentation and of scores against a reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelspark.llm.lattice import END, Lattice, PieceModel, PieceTrie
from panelspark.llm.lm_scoring import (
    _select_frequent_words,
    adapt_model,
    count_words,
    score_documents,
)
from panelspark.llm.tables import SENTENCEPIECE_MODEL_FILE, get_tokenizer_path
from tests.llm.corpus import (
    documents,
    generate_text,
    build_rows_with_edge_cases,
    split_words,
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.from_file(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


def enumerate_segmentations(
    data: bytes, piece_ids: dict[bytes, int]
) -> list[list[int]]:
    prefix_lengths = [end for end in range(1, len(data) + 1) if data[:end] in piece_ids]
    paths = [
        [piece_ids[data[:n]], *rest]
        for n in prefix_lengths
        for rest in enumerate_segmentations(data[n:], piece_ids)
    ]
    return paths if data else [[]]


@pytest.mark.parametrize(
    "copies", [1, 8, 32], ids=["edge by edge", "both ways", "in steps"]
)
def test_lattice_sums_over_all_segmentations(model, copies):
    assert np.exp(model.log_probabilities).sum() == pytest.approx(1)
    words = ["a", "inter", "nation", "été", "𝔘x", "\x00"] * copies
    counts = np.arange(1, len(words) + 1)
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(model.pieces)}
    log_likelihoods = []
    expected_counts = np.zeros(len(piece_ids))
    for word, count in zip(words, counts):
        paths = enumerate_segmentations(f" {word}".encode(), piece_ids)
        weights = np.exp([model.log_probabilities[path].sum() for path in paths])
        log_likelihoods.append(math.log(weights.sum()))
        for path, weight in zip(paths, weights):
            np.add.at(expected_counts, path, count * weight / weights.sum())

    lattice = Lattice(pa.array(words), PieceTrie(*model))
    assert np.allclose(lattice.log_likelihoods(), log_likelihoods)
    assert np.allclose(lattice.expected_pieces(counts), expected_counts)


def test_long_word_likelihood_matches_closed_form():
    """With one- and two-letter pieces of probability 1/2 each, n letters have likelihood (2 + (-1/2)^n) / 3."""
    trie = PieceTrie([b"", b" ", b"x", b"xx"], np.log([1, 1, 0.5, 0.5]))
    length = 500_000
    lattice = Lattice(pa.array(["x" * length, *["xxx"] * 40]), trie)
    assert np.allclose(np.exp(lattice.log_likelihoods()), [2 / 3, *[5 / 8] * 40])
    n_letters = lattice.expected_pieces(np.ones(41)) @ [0, 0, 1, 2]
    assert n_letters == pytest.approx(length + 3 * 40)


def test_frequent_long_word_is_broadcast_only_within_size_budget(spark):
    long_word = "=" * 200
    counts_df = spark.createDataFrame(
        [("the", 900), (long_word, 300), ("rare", 1)], "word string, n long"
    )
    words_by_limit = {
        limit: dict(_select_frequent_words(counts_df, limit).collect()).keys()
        for limit in (5, 6)
    }
    assert words_by_limit == {5: {"the"}, 6: {"the", long_word}}


@pytest.mark.parametrize("broadcast_words", [0, 100, 400_000])
def test_scores_are_independent_of_broadcast_limit(spark, model, broadcast_words):
    rows = build_rows_with_edge_cases(
        [generate_text(200, seed) for seed in range(8)]
        + [generate_text(20_000, 8), "KA ka Ka"]
    )
    train_rows = rows[4:12]
    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text), END]
    )
    total, trie = counts.total(), PieceTrie(*model)

    def compute_expected_row(doc_id: int, text: str | None) -> tuple:
        tokens = [*split_words(text), END]
        smoothed_total = total + 0.1 * (len(counts) + 1)
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        words_log_likelihood = (
            Lattice(pa.array(tokens[:-1], pa.string()), trie).log_likelihoods().sum()
        )
        score = (words_log_likelihood + model.log_probabilities[END]) / math.log(10)
        return (
            doc_id,
            len(tokens),
            sum(t in counts for t in tokens),
            total,
            base_score,
            score,
        )

    counts_df = count_words(documents(spark, train_rows))
    actual = score_documents(
        documents(spark, rows), model, counts_df, broadcast_words
    ).collect()
    for row, expected_row in zip(
        sorted(actual, key=lambda row: str(row[:2])),
        sorted(
            (compute_expected_row(*row) for row in rows), key=lambda row: str(row[:2])
        ),
        strict=True,
    ):
        assert row[:4] == expected_row[:4] and row[4:] == pytest.approx(
            expected_row[4:], rel=1e-9
        )


def test_adaptation_improves_held_out_score_and_ranks_scrambled_text_lower(
    spark, model
):
    counts_df = count_words(
        documents(spark, [(n, generate_text(300, n)) for n in range(30)])
    )
    adapted_model = adapt_model(model, counts_df)
    assert adapted_model.pieces == model.pieces
    assert np.exp(adapted_model.log_probabilities).sum() == pytest.approx(1)

    held_out_text = generate_text(300, 99)
    # The second text is scrambled on purpose.
    scrambled_text = "".join(random.Random(0).sample(held_out_text, len(held_out_text)))
    docs_df = documents(spark, [(1, held_out_text), (2, scrambled_text)])
    scores_before, scores_after = (
        dict(
            score_documents(docs_df, piece_model, counts_df)
            .select("doc_id", "score")
            .collect()
        )
        for piece_model in (model, adapted_model)
    )
    assert (
        scores_after[1] > 0.7 * scores_before[1]
        and scores_after[2] < 1.5 * scores_after[1]
    )


def test_handles_empty_input(spark, model):
    empty_df = documents(spark, [])
    counts_df = count_words(empty_df)
    assert np.allclose(
        adapt_model(model, counts_df).log_probabilities, model.log_probabilities
    )
    assert score_documents(empty_df, model, counts_df).count() == 0
    [scored_row] = score_documents(
        documents(spark, [(1, "a b")]), model, counts_df
    ).collect()
    assert scored_row[:5] == (1, 3, 0, 0, 0.0) and scored_row.score < 0
