"""An inverted trigram index over documents with Boolean queries, implemented in pure Spark SQL.

Postings are bitmaps over blocks of 64 consecutive ids, so row and group sizes stay bounded even for
very frequent trigrams. Postings are intersected by bitwise AND within each block.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_get,
    col,
    collect_list,
    exists,
    explode,
    expr,
    lit,
    lower,
    map_from_entries,
    pmod,
    regexp_extract_all,
    shiftright,
    struct,
    try_element_at,
    zeroifnull,
)

from panelspark.llm.trigram_queries import TrigramQuery


def posting_block_id(doc_id: Column) -> Column:
    """Return the id of the posting ``block`` that contains the document."""
    return shiftright(doc_id.cast("long"), 6).alias("block")


def bitmap_contains(doc_id: Column, bitmap: Column) -> Column:
    """Return whether the document's bit is set in a bitmap for its block."""
    return bit_get(bitmap, pmod(doc_id, lit(64)).cast("int")) == 1


def _build_trigram_pattern(trigrams: Collection[str] | None) -> str:
    """Build a regex that captures all overlapping trigrams that could be in ``trigrams``."""
    if not trigrams:
        return r"(?=([\x20-\x7E]{3}))"
    char_classes = (
        sorted({rf"\x{ord(trigram[i]):02x}" for trigram in trigrams}) for i in range(3)
    )
    return "(?i)(?=([{}][{}][{}]))".format(*map("".join, char_classes))


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build postings ``(trigram, block, members)`` for lowercased printable ASCII trigrams.

    The full index can be stored and reused for any query. Passing ``trigrams`` builds only their
    postings, which is much cheaper for a single scan. Rows with a null id are dropped, and postings
    of rows with the same id are merged.
    """
    matches = regexp_extract_all("text", lit(_build_trigram_pattern(trigrams)), 1)
    postings = (
        docs.filter("doc_id IS NOT NULL")
        .select("doc_id", explode(array_distinct(matches)).alias("found"))
        .select("doc_id", lower("found").alias("trigram"))
    )
    if trigrams is not None:
        postings = postings.filter(col("trigram").isin(sorted(trigrams)))
    bitmap = expr("bit_or(shiftleft(1L, int(pmod(doc_id, 64))))").alias("members")
    return postings.groupBy("trigram", posting_block_id(col("doc_id"))).agg(bitmap)


def _build_query_bitmap(query: TrigramQuery | str, postings: Column) -> Column:
    if isinstance(query, str):
        return zeroifnull(try_element_at(postings, lit(query)))
    term_bitmaps = [_build_query_bitmap(term, postings) for term in query.terms]
    if query.needs == "all":
        return reduce(Column.bitwiseAND, term_bitmaps, lit(-1).cast("long"))
    return reduce(Column.bitwiseOR, term_bitmaps)


def search_index(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return the blocks that match any query, with one bitmap per query in ``candidates``.

    Every query must contain at least one trigram.
    """
    trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = map_from_entries(collect_list(struct("trigram", "members")))
    candidates = array(
        *(_build_query_bitmap(query, col("postings")) for query in queries)
    )
    return (
        index.filter(col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(postings.alias("postings"))
        .select("block", candidates.cast("array<long>").alias("candidates"))
        .filter(exists("candidates", lambda bitmap: bitmap != 0))
    )
