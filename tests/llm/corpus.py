"""Builders for small test corpora. All texts, hosts and credentials are synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row key size count leads ids n words spans block stratum signals kept cutoffs score host"
    " payload sha1 shard _salt _salts"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Ünïcödé İstanbul ΣΑΣ 𝔘𝔫𝔦 👩‍👩‍👧 日本語のテキスト e\u0301",
    "no\u00a0break\u2003em\u0085next\x1cfile \u3000 wide\x00nul\ufeff",
    "  two  spaces\r\n\r\nand it's  \n lines \n",
    "<|endoftext|> spelled<|endoftext|>out",
    "x" * 30_000,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = True) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWER) if lower else text
    )


def generate_text(n_words: int, seed: int) -> str:
    """Generate random words. Texts with different seeds are unlikely to share a word 5-gram."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu pe ra si to vu we é ch".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Return the text with the words at ``positions`` replaced by placeholders."""
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def build_rows_with_edge_cases(texts: Iterable[str]) -> list[tuple]:
    """Build ``(id, text)`` rows, adding edge-case texts, a duplicate row, and duplicate, negative and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], start=1))
    return [
        *rows,
        rows[0],
        (2, generate_text(60, -1)),
        (-70, rows[1][1]),
        (None, rows[2][1]),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, parts: int = 3
) -> DataFrame:
    """Create a DataFrame with ``parts`` partitions and the extra :data:`CONFLICTING_COLUMN_NAMES` columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    df = spark.createDataFrame(arrow_table, schema).repartition(parts)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: Iterable[tuple], parts: int = 3) -> DataFrame:
    return table(spark, rows, "doc_id long, text string, lang string", parts)


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "page_id long, url string, html string")


def to_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset, converting lists to tuples."""
    rows = df.select(*columns or df.columns).collect()
    return Counter(
        tuple(tuple(c) if isinstance(c, list) else c for c in row) for row in rows
    )
