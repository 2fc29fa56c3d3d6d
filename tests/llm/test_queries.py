"""End-to-end tests for the predefined queries and the corpus pipeline."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from panelspark.llm import queries, queries_sql
from panelspark.llm.byte_bpe import decode_tokens
from panelspark.llm.tables import (
    BYTE_BPE_FILE,
    SCHEMAS,
    WORD_BPE_FILE,
    get_tokenizer_path,
)
from tests.builders import collect_by_key
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_row_multiset,
    replace_words,
    generate_text,
    table,
)


@pytest.fixture(scope="module")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def load_texts(data_dir: str, table_name: str = "documents") -> dict[int, str]:
    columns = pq.read_table(f"{data_dir}/{table_name}.parquet").columns[:2]
    return dict(sorted(zip(*(column.to_pylist() for column in columns))))


def tokenize_texts(tokenizer_file: str, texts: dict[int, str]) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_file)))
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_classes, queries.warc_round_trip]
)
def test_query_matches_sql(spark, study_dir, query):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{study_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(
            getattr(queries_sql, query.__name__.upper())
        ).to_arrow_table()
    assert_same_rows(query(spark, study_dir), expected)


def test_byte_bpe_digests_and_token_total_match_reference_tokenizer(spark, corpus_dir):
    texts = load_texts(corpus_dir)
    token_ids_by_doc = tokenize_texts(BYTE_BPE_FILE, texts)
    assert to_row_multiset(queries.byte_bpe_round_trip(spark, corpus_dir)) == Counter(
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in token_ids_by_doc.items()
    )
    max_quantile_df = queries.token_length_profile(spark, corpus_dir).where(
        "quantile = 1"
    )
    assert max_quantile_df.first().truncated_tokens == sum(
        map(len, token_ids_by_doc.values())
    )


def test_token_file_checksums_match_reference_tokenizer(spark, corpus_dir):
    expected, offset = Counter(), 0
    for doc_id, ids in tokenize_texts(WORD_BPE_FILE, load_texts(corpus_dir)).items():
        packed = b"".join(token_id.to_bytes(4, "little") for token_id in [*ids, 2])
        expected[doc_id, offset, len(ids) + 1, zlib.crc32(packed)] += 1
        offset += len(ids) + 1
    assert to_row_multiset(queries.token_file_round_trip(spark, corpus_dir)) == expected


def test_every_verbatim_benchmark_passage_is_flagged(spark, study_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(item) for item in load_texts(study_dir, "benchmark").values()]
    texts = {doc_id: normalize(text) for doc_id, text in load_texts(study_dir).items()}
    expected = {
        doc_id: (any(item in text for item in items),) for doc_id, text in texts.items()
    }
    actual = collect_by_key(
        queries.benchmark_contamination(spark, study_dir), "doc_id", "contaminated"
    )
    assert actual == expected and (True,) in actual.values()


def test_quality_verdicts_agree_with_labels(spark, study_dir):
    labels = pq.read_table(f"{study_dir}/labels.parquet").to_pandas()
    labeled_verdicts = (
        queries.quality_verdicts(spark, study_dir).toPandas().merge(labels)
    )
    retention_rate = (
        labeled_verdicts[~labeled_verdicts.base_failed].groupby("quality").kept.mean()
    )
    assert retention_rate[1] >= 0.95 and retention_rate[0] < 0.6


def test_held_out_documents_are_excluded_from_training(spark, corpus_dir):
    scores = queries.language_model_scores(spark, corpus_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in scores.doc_id
    ]
    training = scores[~scores.held_out]
    held_out = scores[scores.held_out]
    assert (
        set(scores.train_tokens)
        == {training.n_tokens.sum()}
        == {training.n_known.sum()}
    )
    assert held_out.n_known.sum() < held_out.n_tokens.sum() and (scores.score < 0).all()


def test_every_page_is_allowed_or_blocked(spark, corpus_dir):
    verdicts = collect_by_key(
        queries.url_verdicts(spark, corpus_dir), "page_id", "verdict"
    )
    assert verdicts.keys() == load_texts(corpus_dir, "pages").keys()
    assert set(verdicts.values()) == {("allow",), ("block",)}


# The token below is a fake credential.
TEXT_WITH_SECRET = f"token={'0f' * 12} {generate_text(80, 3)}"
RETAINED_DOCS = [
    (1, generate_text(200, 1)),
    (2, generate_text(9000, 2)),
    (2, generate_text(70, 7)),
    (None, generate_text(70, 8)),
]
DROPPED_DOCS = [
    RETAINED_DOCS[0],
    (4, replace_words(RETAINED_DOCS[0][1], 50)),
    (5, f"{generate_text(60, 5)} {generate_text(20, 6)}"),
    (6, "again and again " * 30),
    *enumerate(EDGE_CASE_TEXTS, 10),
]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    rows_by_table = {
        "documents": [*RETAINED_DOCS, (3, TEXT_WITH_SECRET), *DROPPED_DOCS],
        "labels": [(1, 1), (None, None)],
        "benchmark": [(1, generate_text(20, 6)), (None, None)],
    }
    for name, rows in rows_by_table.items():
        table(spark, rows, SCHEMAS[name]).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_secret_findings_report_spans_and_digests(spark, odd_dir):
    spans = "assign:0:30,hex:6:30"
    actual = to_row_multiset(
        queries.secret_findings(spark, odd_dir).where("doc_id IN (3, 10)")
    )
    assert actual == {
        (3, 1, 0, 1, sha256(spans), spans): 1,
        (10, 0, 0, 0, sha256(""), ""): 1,
    }


def test_pipeline_applies_every_stage(spark, odd_dir, tmp_path):
    tokens_df = corpus_pipeline.run(spark, odd_dir, str(tmp_path))
    expected_rows = [*RETAINED_DOCS, (3, f"[REDACTED] {generate_text(80, 3)}")]
    decoded_df = decode_tokens(tokens_df, get_tokenizer_path(BYTE_BPE_FILE))
    assert to_row_multiset(decoded_df, "doc_id", "text") == Counter(expected_rows)

    stage_outputs = [
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES
    ]
    assert [len(output) for output in stage_outputs] == [8, 6, 5, 5, 5]
    for output in stage_outputs[:-1]:
        assert output.column_names == ["doc_id", "text", "lang", "source", "n_chars"]
    assert all(
        row["n_chars"] == len(row["text"]) for row in stage_outputs[-2].to_pylist()
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_handle_empty_input(spark, odd_dir, stage):
    assert stage(spark, table(spark, [], SCHEMAS["documents"]), odd_dir).count() == 0
