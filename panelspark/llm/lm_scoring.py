"""Document likelihood scoring with a subword lattice model and a word-count baseline.

Texts are split on ASCII whitespace, with A-Z lowercased, and terminated with an end token. No piece
spans two words, so a text's probability summed over all segmentations is the product of its word
probabilities, and only one lattice is needed per distinct word.

Sums are computed in log space, so long texts do not underflow. Duplicate rows count in both
training and scoring, and null ids are passed through. Other columns are ignored. Empty input
produces no scores, and after training on empty input, every token is unknown.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    zeroifnull,
)

from panelspark.functions.columns import to_aliased_columns
from panelspark.llm.batches import (
    Batches,
    WorkerSingleton,
    Words,
    lengths_to_offsets,
    map_batches,
    split_batches_by_bytes,
)
from panelspark.llm.expressions import sanitized_text
from panelspark.llm.lattice import END, Lattice, PieceModel, PieceTrie
from panelspark.workspace import materialize

_SMOOTHING = 0.1
_LATTICE_BYTES = 2**18
_BYTES_PER_WORD = 48


def count_words(docs: DataFrame) -> DataFrame:
    """Materialize the count ``n`` of each ``word``. The empty word is the end token, one per row."""

    def count_partition(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches):
            words = Words.of_texts(batch["text"])
            yield pa.record_batch(
                {"word": words.vocabulary, "n": np.bincount(words.codes)}
            )
            yield pa.record_batch({"word": [""], "n": [len(batch)]})

    partial_counts = map_batches(
        docs.select(sanitized_text()), count_partition, "word string, n long"
    )
    return materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))


def _compute_expected_piece_counts(counts: DataFrame, model: PieceModel) -> np.ndarray:
    trie = WorkerSingleton(counts.sparkSession, PieceTrie, *model)
    n_pieces = len(model.pieces)

    def run_e_step(batches: Batches) -> Batches:
        expected = np.zeros(n_pieces)
        for batch in split_batches_by_bytes(batches, "word", _LATTICE_BYTES):
            expected += Lattice(batch["word"], trie.get()).expected_pieces(
                batch["n"].to_numpy()
            )
        piece_ids = np.flatnonzero(expected)
        yield pa.record_batch({"piece": piece_ids, "n": expected[piece_ids]})

    piece_counts = counts.where("word != ''").transform(
        map_batches, run_e_step, "piece long, n double"
    )
    end_counts = counts.where("word = ''").select(lit(END), "n")
    totals = (
        piece_counts.union(end_counts)
        .groupBy("piece")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(totals["piece"].to_numpy(), totals["n"].to_numpy(), n_pieces)


def adapt_model(
    model: PieceModel, counts: DataFrame, steps: int = 2, prior_pieces: float = 1000.0
) -> PieceModel:
    """Adapt the model's piece weights to a corpus by expectation maximisation.

    ``counts`` is the output of :func:`count_words`. The given weights serve as the initial values
    and as a prior worth ``prior_pieces`` observations, so no piece gets zero probability and an
    empty corpus changes nothing. Each step collects one value per piece to the driver.
    """
    prior = prior_pieces * np.exp(model.log_probabilities)
    for _ in range(steps):
        weights = prior + _compute_expected_piece_counts(counts, model)
        model = model._replace(log_probabilities=np.log(weights / weights.sum()))
    return model


def _select_frequent_words(counts: DataFrame, max_words: int) -> DataFrame:
    """Select up to ``max_words`` words, using a power-of-two cutoff from a histogram of counts.

    A long word counts as several, which also bounds the total size in bytes.
    """
    words = counts.where("word != ''").withColumn("bits", length(F.bin("n")))
    bucket_size = F.sum(ceil(octet_length("word") / _BYTES_PER_WORD))
    histogram = dict(words.groupBy("bits").agg(bucket_size).collect())
    top_buckets = [
        cutoff
        for cutoff in histogram
        if sum(n for bits, n in histogram.items() if bits >= cutoff) <= max_words
    ]
    return words.where(col("bits").isin(top_buckets)).drop("bits")


def _compute_log_likelihoods(words: pa.Array, trie: PieceTrie) -> np.ndarray:
    batches = split_batches_by_bytes(
        [pa.record_batch({"word": words})], "word", _LATTICE_BYTES
    )
    return np.concatenate(
        [[], *(Lattice(batch["word"], trie).log_likelihoods() for batch in batches)]
    )


class _Scorer:
    """Scores texts using the frequent-word counts, and returns their rare words for a later join."""

    def __init__(
        self,
        frequent_words: pa.Table,
        pieces: list[bytes],
        log_probabilities: np.ndarray,
    ):
        self._trie = PieceTrie(pieces, log_probabilities)
        self._listed = pd.Index(frequent_words["word"].to_numpy(), dtype=object)
        # The last entry is the default for words missing from the index (position -1).
        self._gains = np.append(
            np.log10(1 + frequent_words["n"].to_numpy() / _SMOOTHING), 0
        )
        self._likelihoods = np.append(frequent_words["likelihood"].to_numpy(), 0)

    def score(self, texts: pa.Array) -> dict:
        words = Words.of_texts(texts)
        indices = self._listed.get_indexer(
            words.vocabulary.to_numpy(zero_copy_only=False)
        )
        likelihoods = self._likelihoods[indices]
        likelihoods[indices < 0] = _compute_log_likelihoods(
            words.vocabulary.filter(indices < 0), self._trie
        )
        text_ids = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        text_likelihoods = np.bincount(text_ids, likelihoods[words.codes], len(texts))
        is_rare = (indices < 0)[words.codes]
        rare_words = words.vocabulary.take(words.codes[is_rare])
        gain = np.bincount(text_ids, self._gains[indices][words.codes], len(texts))
        return {
            "n_words": np.diff(words.bounds),
            "score": (text_likelihoods + self._trie.log_probabilities[END])
            / math.log(10),
            "gain": gain.astype(float),
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(is_rare)[words.bounds], rare_words
            ),
        }


def _score_with_frequent_words(
    docs: DataFrame, model: PieceModel, frequent_words: DataFrame
) -> DataFrame:
    trie = WorkerSingleton(docs.sparkSession, PieceTrie, *model)

    def add_likelihood(batches: Batches) -> Batches:
        for batch in batches:
            likelihoods = pa.array(_compute_log_likelihoods(batch["word"], trie.get()))
            yield batch.append_column("likelihood", likelihoods)

    word_lookup = map_batches(
        frequent_words, add_likelihood, "word string, n long, likelihood double"
    )
    scorer = WorkerSingleton(docs.sparkSession, _Scorer, word_lookup.toArrow(), *model)

    def score_partition(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **scorer.get().score(batch["text"])}
            )

    schema = "doc_id long, n_words long, score double, gain double, rare array<string>"
    return map_batches(
        docs.select(col("doc_id").cast("long"), sanitized_text()),
        score_partition,
        schema,
    )


def score_documents(
    docs: DataFrame,
    model: PieceModel,
    counts: DataFrame,
    broadcast_words: int = 400_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and log likelihood under two models.

    ``score`` is the text's log10 probability under ``model``. ``base_score`` is the same under the
    whole-token training ``counts``, with additive smoothing of 0.1 and an extra entry for unknown
    tokens. ``n_known`` is the number of tokens found in the counts, and ``train_tokens`` is the sum
    of the counts. A null or blank text consists of the end token only.

    The counts of at most ``broadcast_words`` frequent words are broadcast. The remaining words are
    looked up with a shuffle join, which therefore excludes the hot keys.
    """
    [(train_tokens, vocab_size, n_end_tokens)] = counts.selectExpr(
        "coalesce(sum(n), 0)",
        "count(*)",
        "coalesce(sum(n) FILTER (WHERE word = ''), 0)",
    ).collect()
    scored = _score_with_frequent_words(
        docs, model, _select_frequent_words(counts, broadcast_words)
    )
    indexed = materialize(scored.withColumn("row", monotonically_increasing_id()))
    # A token's gain is its log probability minus that of an unknown token.
    rare_word_stats = (
        indexed.select("row", explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(
            *to_aliased_columns(
                n_rare_known="count(*)", rare_gain=f"sum(log10(1 + n / {_SMOOTHING}D))"
            )
        )
    )
    unknown_log_prob = math.log10(
        _SMOOTHING / (train_tokens + _SMOOTHING * (vocab_size + 1))
    )
    gain = (
        col("gain")
        + zeroifnull("rare_gain")
        + math.log10(1 + n_end_tokens / _SMOOTHING)
    )
    n_tokens = col("n_words") + 1
    n_known = (
        col("n_words")
        - size("rare")
        + zeroifnull("n_rare_known")
        + int(n_end_tokens > 0)
    )
    return indexed.join(rare_word_stats, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (n_tokens * unknown_log_prob + gain).alias("base_score"),
        "score",
    )
