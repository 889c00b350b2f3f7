"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()})

_SYLLABLES = "ba do fi ku le mo na pe ri su ta vo".split()
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "st")
]

# The operators' output and intermediate column names, plus two that need special care in Spark.
_CONFLICTING_COLUMNS = (
    "score SIZE ids decoded passages label kept row key node chunk shard slot group words position"
    " log_weight sort_key noise failures n_words start length offset payload original rank width"
    " _bucket _key _shard col a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text in which earlier vocabulary words are more frequent."""
    weights = [1 / (rank + 10) for rank in range(len(_VOCABULARY))]
    return " ".join(random.Random(seed).choices(_VOCABULARY, weights, k=num_words))


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "word"),
    (5, generate_text(1, 80)),
    (5, generate_text(1, 80)),
    (5, generate_text(2, 80)),
    (6, generate_text(1, 80).upper()),
    (None, generate_text(1, 80)),
    (None, generate_text(3, 60)),
    (None, None),
    (
        -7,
        "Ünï cödé İ K J̌ ΟΔΟΣ. 世界 🙂 it's \x00\x1c  \u0085 <|endoftext|> A1b,  x \n",
    ),
    (2**62, generate_text(4, 60_000)),
    (8, "ab" * 20_000),
]


def table(rows: list[tuple], schema: pa.Schema = DOCUMENTS) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENTS
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema)).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in _CONFLICTING_COLUMNS})


def read_stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{name}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
