"""Small synthetic corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lanewise.llm.corpus import TABLES
from tests.support import data_folder, frame

SYLLABLES = "ba ko ri tu me sa lo ni fe du ga pi é ß".split()


def make_random_text(seed: int, num_words: int) -> str:
    """Generate lines of random words. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        + rng.choice([" "] * 12 + [". ", ".\n"])
        for _ in range(num_words)
    ).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, a duplicate row, a duplicate id and null ids."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\x0b "),
        (904, make_random_text(904, 40_000)),
        (905, make_random_text(905, 80)),
        (905, make_random_text(905, 80)),
        (906, make_random_text(906, 70)),
        (906, make_random_text(907, 90)),
        (None, make_random_text(908, 60)),
        (None, None),
        (-7, "😀 𝒳 naïve\x00"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *colliding_columns: str
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus columns whose names collide with the operator's own."""
    docs = frame(spark, rows, "doc_id bigint, text string").repartition(3)
    return docs.withColumns(
        {name: lit("in the way") for name in (*colliding_columns, "with.a dot")}
    )


def write_corpus(
    spark: SparkSession, data_dir, table_name: str, rows: Iterable[Sequence]
) -> str:
    frame(spark, rows, TABLES[table_name]).write.parquet(
        f"{data_dir}/{table_name}.parquet"
    )
    return str(data_dir)


def stored_rows(table_name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{data_folder(scale)}/{table_name}.parquet").to_pylist()
