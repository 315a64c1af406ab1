"""Preprocess raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized to shared storage, so losing an
executor recomputes at most part of one stage. The first stage drops null and empty texts, and the second removes
duplicate rows. Each stage also handles such rows on its own, as documented by its operator, and returns an empty
result for empty input. All stages except the last preserve the input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from lanewise.llm import packing, quality, repeats, secret_scan, simhash
from lanewise.llm.corpus import read_corpus
from lanewise.plans.workspace import materialize
from lanewise.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail any rule in the current quality policy."""
    return quality.filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate with SimHash (3-word shingles, Hamming distance <= 2), keeping the smallest ID per cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 200 bytes and drop documents left empty.

    If a secret's identifying context is removed, the secret is removed too, since the next stage could not detect it.
    """
    return repeats.remove_repeats(docs, sensitive=secret_scan.Scanner().stretches)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 4,096-token sequences, one per row."""
    return packing.pack_sequences(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the packed sequences."""
    docs = read_corpus(spark, data_dir)
    previous_result = None
    for _, stage in STAGES:
        stage_result = materialize(stage(spark, docs, data_dir))
        if previous_result is not None:
            previous_result.discard()
        docs = stage_result.frame
        previous_result = stage_result
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
