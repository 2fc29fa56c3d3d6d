"""Document quality rules with thresholds calibrated on labelled data, implemented in Spark SQL.

Two fixed base rules reject documents with fewer than 50 words and those in which more than half of
the words are repeated. The other rules are upper limits on the ratios in :data:`RULES`, which
:func:`calibrate_cutoffs` sets per stratum to bound the false rejection rate. Words are delimited by
ASCII whitespace.

Texts are never truncated. Every row is evaluated, including duplicates and rows with a null id.
Extra input columns cannot cause name collisions, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from panelspark.llm.expressions import bind_once, pack_input_row, sanitized_text
from panelspark.llm.risk_control import (
    certify_cutoffs,
    exceeds_cutoffs,
    propose_cutoffs,
)
from panelspark.operators.skew import join_lookup
from panelspark.workspace import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Each calibrated rule limits a ratio, given as its (numerator, denominator) count columns.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}


def _filter_repeated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Items must sort by their key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return bind_once(sort_array(items), filter_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a word trigram that occurs more than once.

    Trigrams are first sorted as 64-bit keys, with the hash in the high bits and the position in the
    low bits. Only those with a duplicate hash are then compared word by word.
    """

    def encode_trigram(third_word: Column, pos: Column) -> Column:
        trigram_hash = F.hash(get(words, pos), get(words, pos + 1), third_word)
        return shiftleft(trigram_hash.cast("long"), 32) + pos

    def decode_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(2**31 - 1).cast("int")
        trigram = array(*(get(words, pos + offset) for offset in range(3)))
        return struct(trigram.alias("words"), pos.alias("at"))

    keys = transform(F.slice(words, 3, size(words)), encode_trigram)
    candidates = _filter_repeated_items(keys, lambda key: shiftright(key, 32))
    repeated = _filter_repeated_items(
        transform(candidates, decode_trigram), lambda trigram: trigram.words
    )
    covered_positions = transform(
        repeated, lambda trigram: sequence(trigram.at, trigram.at + 2)
    )
    return size(array_distinct(flatten(covered_positions)))


def _build_counts_struct(text: Column, words: Column, lines: Column) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_digits": regexp_count(text, lit("[0-9]")),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _compute_quality_signals(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its count columns, ``base_failed`` and the per-rule ``signals``."""
    text = col("text")
    all_words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    counts = bind_once(
        all_words,
        lambda words: bind_once(
            all_lines, lambda lines: _build_counts_struct(text, words, lines)
        ),
    )
    ratios = (
        expr(f"{numerator} / greatest({denominator}, 1)")
        for numerator, denominator in RULES.values()
    )
    # Use a generator because, unlike a projection, it is not inlined into downstream filters.
    counts_df = df.select("*", inline(array(counts))).drop("text")
    return counts_df.withColumns(
        {"base_failed": expr(_BASE_FAILURE_CONDITION), "signals": array(*ratios)}
    )


def _stratum_column(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit("")).alias("stratum")


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate the ``cutoffs`` of :data:`RULES` per stratum and return them with test statistics.

    With probability ``confidence``, the cutoffs reject at most ``max_rejection`` of the good
    documents that pass the base rules, in all strata simultaneously. A quarter of the labelled texts
    is used to propose cutoffs and the rest is the holdout that certifies them. A stratum with too
    few good labels for the guarantee (it needs about 100 at the defaults) gets no cutoffs.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good). Labels with a null in either are ignored.
    Texts are deduplicated within each stratum and count as good if any duplicate is labelled good.
    A null stratum is treated as an empty string.
    """
    doc_labels = labels.filter("quality IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg(bool_or(col("quality") == 1).alias("good"))
    texts = docs.select("doc_id", _stratum_column(stratum), sanitized_text())
    labelled_df = join_lookup(texts, doc_labels, ["doc_id"], "inner").withColumn(
        "hash", xxhash64("text")
    )
    examples = materialize(
        _compute_quality_signals(labelled_df)
        .filter("NOT base_failed")
        .groupBy("stratum", "hash", "signals")
        .agg(bool_or("good").alias("good"))
    )
    is_train = pmod("hash", lit(4)) == 0
    proposed_cutoffs = propose_cutoffs(
        examples.filter(is_train), len(RULES), 1 / max_rejection
    )
    return certify_cutoffs(
        examples.filter(~is_train), proposed_cutoffs, max_rejection, confidence
    )


def _apply_cutoffs(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    joined_df = join_lookup(
        _compute_quality_signals(df), cutoffs.select("stratum", "cutoffs"), ["stratum"]
    )
    exceeded = exceeds_cutoffs(col("signals"), col("cutoffs"))
    failed_rules = F.filter(lit(list(RULES)), lambda _, i: get(exceeded, i))
    passes_rules = ~col("base_failed") & (size(failed_rules) == 0)
    evaluated_df = joined_df.withColumns(
        {"kept": passes_rules, "failed_rules": array_join(failed_rules, ",")}
    )
    return evaluated_df.drop("stratum", "signals", "cutoffs")


def evaluate_quality(
    docs: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed``, ``kept`` and ``failed_rules``.

    ``failed_rules`` is comma-separated. A null or empty text has all-zero counts and fails the base
    rules. A ratio equal to its cutoff passes. In a stratum without cutoffs only the base rules apply.
    """
    return _apply_cutoffs(
        docs.select("doc_id", _stratum_column(stratum), sanitized_text()), cutoffs
    )


def drop_low_quality_documents(
    docs: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, with all their columns."""
    evaluated_df = _apply_cutoffs(
        pack_input_row(docs, _stratum_column(stratum), sanitized_text()), cutoffs
    )
    return evaluated_df.filter("kept").select("row.*")
