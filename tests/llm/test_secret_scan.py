"""The indexed scan matches a brute-force scan of every rule over every text. All secrets are fake."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm.secret_scan import RULES, SecretRule, find_secrets, mask_secrets
from panelspark.llm.trigram_index import build_index, search_index
from panelspark.llm.trigram_queries import MATCH_ALL, TrigramQuery, build_trigram_query
from tests.llm.corpus import (
    to_row_multiset,
    documents,
    generate_text,
    build_rows_with_edge_cases,
)

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP0123456789"
FRAGMENTS = [
    *(
        "token",
        "PassWd",
        "api_key",
        "APIKEY",
        "ſecret",
        "to\u212aen",
        "=",
        ":",
        " ",
        '"',
        "'",
    ),
    *("abcde", "abcdef", HEX, HEX[:23], ACCESS, ACCESS[:19], "𝔘é", "\n", "\ufeff"),
    *("ghp_" + "x" * 36, "xoxb-" + "1" * 10, "https://user:madeup@host.test"),
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "eyJtYWRlIjoxfQ.eyJ1cCI6Mn0w.c2ln",
]
_draw = random.Random(0)
ROWS = build_rows_with_edge_cases(
    [
        f'token = "{HEX}"',
        f"𝔘 {ACCESS}",
        "token:token:abcdefg secret=abcdef",
        f"{HEX}é " * 3000,
    ]
    + ["".join(_draw.choices(FRAGMENTS, k=25)) for _ in range(300)]
)


def find_expected_spans(text: str | None, rules=RULES) -> tuple:
    spans = (
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return tuple(sorted(spans))


def holds(query: TrigramQuery | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return {"all": all, "any": any}[query.needs](
        holds(term, text) for term in query.terms
    )


@pytest.mark.parametrize(
    "pattern",
    [rule.pattern for rule in RULES[:2]]
    + [
        r"ab(c|de)?f+g",
        r"(abc)*x(yz){2,}",
        r"\bk[ae]y[^a]s(ec|.)ret",
        r"[a-c][d-f][g-i]jkl|mnop",
    ],
)
@settings(deadline=None, database=None, derandomize=True, max_examples=40)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    query = build_trigram_query(pattern)
    assert query != MATCH_ALL and not holds(query, generate_text(50, 0))
    matching_texts = st.from_regex(
        re.compile(pattern, re.ASCII), alphabet=st.characters(codec="ascii")
    )
    assert holds(query, data.draw(matching_texts))


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{24,}", "abc|d", "(abc)?", r"\p{L}abc", "[a&&[b]]bc"]
)
def test_patterns_without_mandatory_trigrams_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_index_search_returns_only_documents_satisfying_query(spark):
    docs = documents(
        spark, [(1, "a TOKEN"), (2, "tok ken"), (63, "tok oke ken"), (-1, "akia")]
    )
    queries = [build_trigram_query("token"), build_trigram_query("AKIA")]
    assert to_row_multiset(search_index(build_index(docs), queries)) == {
        (0, (2 - 2**63, 0)): 1,
        (-1, (0, -(2**63))): 1,
    }


@pytest.mark.parametrize("stored_index", [False, True])
def test_spans_match_brute_force_scan(spark, stored_index):
    docs = documents(spark, ROWS)
    actual = find_secrets(docs, index=build_index(docs) if stored_index else None)
    assert to_row_multiset(actual) == Counter(
        (doc_id, find_expected_spans(text)) for doc_id, text in ROWS
    )
    assert not re.search("Python|Arrow|Pandas", actual._jdf.queryExecution().toString())


def test_finds_spans_when_all_rules_require_full_scan(spark):
    rules = [SecretRule("digits", r"\d{4,}")]
    actual = find_secrets(documents(spark, ROWS[:3]), rules)
    assert to_row_multiset(actual) == Counter(
        (doc_id, find_expected_spans(text, rules)) for doc_id, text in ROWS[:3]
    )


def test_masking_redacts_only_secret_spans(spark):
    def mask_text(text: str | None) -> str | None:
        parts, cursor = [], 0
        for start, _, _, end in find_expected_spans(text):
            parts += [text[cursor:start]] * (start >= cursor)
            cursor = max(cursor, end)
        return text and "[REDACTED]".join([*parts, text[cursor:]])

    docs = documents(spark, ROWS)
    result = mask_secrets(docs)
    assert result.dtypes == docs.dtypes
    assert to_row_multiset(result, "doc_id", "text", "spans") == Counter(
        (doc_id, mask_text(text), "extra") for doc_id, text in ROWS
    )
    assert mask_secrets(documents(spark, [])).count() == 0
