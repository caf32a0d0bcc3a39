"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from votetrail.llm.tokenizer import get_tokenizer_path

SYLLABLES = "ka lo mi ren tor sa vi nel du par es om".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row ids words word pos part size group node digest text_hash serial length piece start offset
    rank score label kept shard slot norm floor block n n_tokens n_words failures perplexity _salt
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  two \n\n three\u00a0\u00a0 four\u2003 \u3000five \x1c\x85 six  ",
    "it's we'll 'tis don't.'s e.g., 3.14, 1,000... end.\n",
    "a <|endoftext|> b  <|endoftext|>\n<|startoftext|>x.<|ENDOFTEXT|> <s> </s> <unk> ▁",
    "Ünï çöde e\u0301 \u0301x ΟΔΟΣ. İ ǅ 漢字 かな 🙂👩‍👩‍👧 \x00 \ufffd × ÷ ² ½",
    "x" * 3_000,
]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def generate_edge_case_rows(
    n_regular_docs: int = 30, long_doc_words: int = 30_000
) -> list[tuple[int | None, str | None]]:
    """Generate ``(doc_id, text)`` rows with nulls, a very long text, and duplicate texts, rows and ids."""
    rng = random.Random(1)
    regular_texts = [
        generate_text(rng, rng.randrange(1, 200)) for _ in range(n_regular_docs)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *regular_texts,
                regular_texts[0],
                generate_text(rng, long_doc_words),
            ],
            -3,
        )
    )
    return [
        *rows,
        rows[12],
        (rows[13][0], "same id other text"),
        (None, "no id"),
        (None, None),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and optional ``lang``, plus ``CONFLICTING_COLUMNS``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return add_conflicting_columns(spark.createDataFrame(table).coalesce(3))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))


def read_table_rows(
    data_dir: str, table_name: str = "documents", *columns: str
) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=[*(columns or ("doc_id", "text"))]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def token_ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
