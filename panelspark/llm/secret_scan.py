"""Credential detection and masking, implemented in Spark SQL.

Each rule's regex runs only on the candidate documents returned by a trigram index. A rule with no
required trigrams, such as a run of hex digits, runs on every document.

Texts are never truncated, and each row is scanned independently, even if the row or its id is
duplicated. Extra input columns cannot cause name collisions, and empty input produces empty output.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat,
    decode,
    encode,
    explode,
    floor,
    get,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from panelspark.llm.expressions import bind_once, pack_input_row
from panelspark.llm.trigram_index import (
    build_index,
    posting_block_id,
    bitmap_contains,
    search_index,
)
from panelspark.llm.trigram_queries import MATCH_ALL, build_trigram_query
from panelspark.operators.skew import join_lookup


class SecretRule(NamedTuple):
    """A ``kind`` of secret and its Java regex ``pattern``, which must not match the empty string.

    Matches are leftmost and non-overlapping. A match is dropped if its capture ``group`` has fewer
    than ``min_length`` characters; otherwise the full match is reported.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Generic patterns for secrets in source code, configuration and logs.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Published key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)
RULES = BASE_RULES + FORMAT_RULES

_SPANS_SCHEMA = "array<struct<start: int, rule: int, kind: string, end: int>>"


def _cumulative_sum(values: Column) -> Column:
    """Return the prefix sums of a non-empty array that is already bound with ``bind_once``.

    Summing in blocks avoids quadratic cost on long arrays.
    """
    block_size = ceil(sqrt(size(values))).cast("int")

    def range_sum(array: Column, first: Column, last: Column) -> Column:
        return aggregate(
            sequence(first, last),
            lit(0),
            lambda acc, i: acc + zeroifnull(get(array, i)),
        )

    def prefix_sum(i: Column, block_sums: Column) -> Column:
        previous_blocks_sum = range_sum(
            block_sums, lit(-1), floor(i / block_size).cast("int") - 1
        )
        return previous_blocks_sum + range_sum(values, i - i % block_size, i)

    block_starts = sequence(lit(0), size(values) - 1, block_size)
    block_sums = transform(
        block_starts, lambda start: range_sum(values, start, start + block_size - 1)
    )
    return bind_once(
        block_sums, lambda sums: transform(values, lambda _, i: prefix_sum(i, sums))
    )


def _find_rule_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's spans, or null if its pattern does not match.

    Offsets are derived from the lengths of the matches and the gaps between them.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        findings = arrays_zip(
            matches.alias("match"),
            regexp_extract_all(text, lit(rule.pattern), rule.group).alias("secret"),
            bind_once(offset_deltas, _cumulative_sum).alias("end"),
        ).cast("array<struct<match: string, secret: string, end: int>>")
        return transform(
            F.filter(
                findings, lambda finding: length(finding.secret) >= rule.min_length
            ),
            lambda finding: struct(
                finding.end - length(finding.match),
                lit(rule_index),
                lit(rule.kind),
                finding.end,
            ),
        ).cast(_SPANS_SCHEMA)

    all_matches = regexp_extract_all(text, lit(rule.pattern), 0)
    return bind_once(
        all_matches, lambda matches: when(size(matches) > 0, build_spans(matches))
    )


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each input ``row`` with the ``spans`` of its secrets."""
    queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
    indexed_rules = [rule for rule in rules if queries[rule] != MATCH_ALL]
    if index is None:
        index = build_index(
            docs, set().union(*(query.trigrams() for query in queries.values()))
        )
    candidates = search_index(index, [queries[rule] for rule in indexed_rules])

    doc_id = col("row.doc_id")
    text = col("row.text")
    empty_spans = F.array().cast(_SPANS_SCHEMA)
    spans_by_rule = [empty_spans]
    for rule_index, rule in enumerate(rules):
        spans = _find_rule_spans(text, rule, rule_index)
        if rule in indexed_rules:
            is_candidate = bitmap_contains(
                doc_id, get("candidates", indexed_rules.index(rule))
            )
            spans = when(is_candidate | doc_id.isNull(), spans)
        spans_by_rule.append(coalesce(spans, empty_spans))

    joined_df = join_lookup(
        pack_input_row(docs, posting_block_id(col("doc_id"))), candidates, ["block"]
    )
    # Use a generator because, unlike a projection, it is not inlined into downstream expressions.
    return joined_df.select(
        "row", explode(F.array(sort_array(concat(*spans_by_rule)))).alias("spans")
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` as ``(start, rule, kind, end)`` structs.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by ``start`` and then by
    ``rule``, the position in ``rules``; spans from different rules may overlap. A null text has no
    spans. Rows with a null id cannot be looked up in the index, so every rule runs on them.

    ``index`` is the stored output of :func:`~panelspark.llm.trigram_index.build_index` for these
    documents. If omitted, the postings that the rules need are built on the fly.
    """
    return _scan_documents(docs.select("doc_id", "text"), rules, index).select(
        "row.doc_id", "spans"
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each range of the text covered by ``spans`` with ``mask``.

    With starts and ends sorted independently, unmasked text lies between each end and the next start.
    """
    gap_starts = array_prepend(sort_array(spans.end), 0)
    gap_ends = array_append(spans.start, length(text))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: struct(start.alias("at"), (end - start).alias("n")),
    )
    valid_gaps = F.filter(gaps, lambda gap: gap.n >= 0)

    def extract_gap(code_points: Column, gap: Column) -> Column:
        # Prepend a byte order mark so that a leading U+FEFF in the gap is not consumed as one.
        gap_bytes = substring(code_points, 4 * gap.at + 1, 4 * gap.n)
        return decode(concat(lit(b"\x00\x00\xfe\xff"), gap_bytes), "UTF-32")

    # UTF-32 uses four bytes per code point, so slicing does not have to scan from the start.
    utf32_text = encode(make_valid_utf8(text), "UTF-32")
    parts = bind_once(
        utf32_text,
        lambda encoded: transform(valid_gaps, lambda gap: extract_gap(encoded, gap)),
    )
    return array_join(parts, mask)


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Mask the spans from :func:`find_secrets` in ``text``, preserving all rows and columns.

    Overlapping spans are merged into one mask. Null texts and texts without secrets are unchanged.
    """
    text, spans = col("row.text"), col("spans")
    masked_text = when(size(spans) > 0, _mask_spans(text, spans, mask)).otherwise(text)
    masked_df = _scan_documents(docs, rules, index).select(
        col("row").withField("text", masked_text).alias("row")
    )
    return masked_df.select("row.*")
