"""Detect benchmark items in training documents, ignoring case, punctuation and whitespace.

Every document shingle is looked up in an index of the items, built so that any match produces a
hit. The windows around each hit are then verified exactly (see :class:`MatchConfig`). Document text
is not shuffled: items are broadcast in size-limited blocks, with one document scan per block.

Each row is searched on its own full text, even if its id is null or duplicated. Null or empty text
is never contaminated. If an item has several exact matches, the first is reported. Extra columns
have no effect, regardless of their names, and there are no matches if either input is empty.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from panelspark.functions.columns import to_aliased_columns
from panelspark.llm.batches import (
    Batches,
    WorkerSingleton,
    map_batches,
    split_batches_by_bytes,
)
from panelspark.llm.expressions import pack_input_row, row_key, sanitized_text
from panelspark.llm.passage_search import MatchConfig, PassageIndex
from panelspark.operators.skew import join_lookup


def _iter_item_blocks(items: DataFrame, block_chars: int) -> Iterator[list[Row]]:
    """Yield the distinct non-empty items in one or more blocks. The last block may be empty."""
    block, char_count = [], 0
    distinct_items = items.select(
        col("item_id").cast("long"), sanitized_text()
    ).distinct()
    for item in distinct_items.filter("text != ''").toLocalIterator(
        prefetchPartitions=True
    ):
        block.append(item)
        char_count += len(item.text)
        if char_count >= block_chars:
            yield block
            block, char_count = [], 0
    yield block


def _search_block(
    texts: DataFrame, block: list[Row], matching: MatchConfig
) -> DataFrame:
    item_ids = pa.array([item.item_id for item in block], pa.int64())
    build_index = partial(PassageIndex, matching=matching)
    index = WorkerSingleton(
        texts.sparkSession, build_index, [item.text for item in block]
    )

    def search_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches):
            if matches := list(index.get().search(batch["text"])):
                row_indices, item_indices, word_starts, similarities = map(
                    list, zip(*matches)
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(row_indices),
                        "item_id": item_ids.take(item_indices),
                        "word_start": word_starts,
                        "similarity": similarities,
                    }
                )

    schema = texts.select("key").schema.add("item_id", "long").add("word_start", "long")
    return map_batches(texts, search_batches, schema.add("similarity", "double"))


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_chars: int = 2**22,
) -> DataFrame:
    """Return the best match for each benchmark item in each document row.

    ``items`` must have ``item_id`` and ``text`` columns. Items are deduplicated, and null, empty or
    very short items never match. The result has ``doc_id``, ``item_id``, a zero-based
    ``word_start``, ``similarity`` and a ``key`` that distinguishes rows with the same id.
    """
    texts = docs.select(row_key(), sanitized_text())
    block_matches = (
        _search_block(texts, block, matching)
        for block in _iter_item_blocks(items, block_chars)
    )
    return reduce(DataFrame.union, block_matches).select("key.doc_id", "*")


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items`` matched and max ``similarity``.

    ``matches`` is the output of :func:`find_benchmark_matches`. Both metrics are 0 for rows with no
    matches.
    """
    match_stats = matches.groupBy("key").agg(
        *to_aliased_columns(
            n_items="count(DISTINCT struct(item_id))", similarity="max(similarity)"
        )
    )
    return join_lookup(docs.select(row_key()), match_stats, ["key"]).select(
        "key.doc_id",
        *to_aliased_columns(
            contaminated="n_items IS NOT NULL",
            n_items="coalesce(n_items, 0)",
            similarity="coalesce(similarity, 0)",
        ),
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` matched by :func:`find_benchmark_matches`, keeping all columns."""
    contaminated_keys = matches.select("key").distinct()
    return join_lookup(
        pack_input_row(docs, row_key()), contaminated_keys, ["key"], "left_anti"
    ).select("row.*")
