"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_test_data_dir, make_df

Row = tuple[int | None, str | None]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "row",
    "text_hash",
    "spans",
    "start",
    "end",
    "count",
    "key",
    "node",
    "size",
    "data",
    "score",
    "group",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "Ünïcödé    text  \r\n\twith 🎲🎲 and 漢字, \x00 and \x1c too.\u0085\n",
    "it's <|endoftext|> they'll  say 'S ..., a,b.c 12,345.6   ",
]


def make_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a multi-partition documents DataFrame with a null language and extra columns to catch name collisions."""
    docs = make_df(spark, "doc_id long, text string", rows).withColumn(
        "lang", F.lit(None).cast("string")
    )
    return docs.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    ).repartition(3, "doc_id")


def make_edge_case_rows(first_id: int = 9000) -> list[Row]:
    """Return rows covering the edge-case texts, null ids, duplicate ids and exact duplicates."""
    id_edge_cases = [
        (None, "no id here"),
        (None, None),
        (-5, "one id"),
        (-5, "two texts"),
        (-6, "twice"),
        (-6, "twice"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS, first_id), *id_edge_cases]


def read_document_rows(scale_factor: str) -> list[Row]:
    table = pq.read_table(
        f"{get_test_data_dir(scale_factor)}/documents.parquet"
    ).to_pydict()
    return list(zip(table["doc_id"], table["text"]))


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9)))
        for _ in range(count)
    ]
