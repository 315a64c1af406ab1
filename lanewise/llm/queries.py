"""Queries that run the text operators on the full tables of a data directory. Large values are returned as digests."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    sha2,
    struct,
    try_sum,
)

from lanewise.llm import (
    bpe,
    fingerprints,
    language,
    lexical_search,
    neighbours,
    packing,
    quality,
    repeats,
    simhash,
    vector_codes,
    warc,
)
from lanewise.llm.corpus import read_corpus, shuffles_freed
from lanewise.plans.joins import join_lookup
from lanewise.plans.workspace import materialize, new_folder, scratch_folder


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's languages with a model trained without the ``held_out`` quarter of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus(spark, data_dir).withColumn(
        "held_out", coalesce(held_out, lit(False))
    )
    model = language.fit(docs.where("NOT held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "mixture"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and index the records read back. Corrupt ranges are logged, with a warning."""
    archive_dir = scratch_folder(spark)
    gap_log = new_folder(spark, "archive-gaps")
    warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir.path)
    index = warc.build_payload_index(
        warc.read_archives(spark, archive_dir.path), gap_log
    )
    archive_dir.discard()
    if n_gaps := spark.read.parquet(gap_log).count():
        warnings.warn(
            f"pages are missing: {n_gaps} damaged stretches of the archives are logged in {gap_log}"
        )
    return index


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Compute the fingerprint similarity of each ``text`` to its ``edited`` version and to the text of ``next_id``."""
    fingerprinted_df = fingerprints.with_fingerprint(
        fingerprints.with_fingerprint(docs), "edited", "edited_fingerprint"
    )
    summary_df = fingerprinted_df.select(
        "doc_id",
        "next_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        fingerprints.to_hex(col("fingerprint")).alias("fingerprint"),
        fingerprints.to_hex(col("edited_fingerprint")).alias("edited_fingerprint"),
        fingerprints.fingerprint_similarity(
            col("fingerprint"), col("edited_fingerprint")
        ).alias("near_edited"),
    )
    with shuffles_freed(docs.sparkSession):
        materialized_df = materialize(summary_df).frame
    next_docs = materialized_df.selectExpr(
        "doc_id AS next_id", "fingerprint AS following"
    )
    pairs_df = materialized_df.join(next_docs, "next_id", "left").withColumns(
        {
            "own": fingerprints.from_hex(col("fingerprint")),
            "other": fingerprints.from_hex(col("following")),
        }
    )
    next_similarity = fingerprints.fingerprint_similarity(
        col("own"), col("other")
    ).alias("near_next")
    return pairs_df.select(*materialized_df.drop("next_id").columns, next_similarity)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 200-byte substrings, and a digest of the remainder."""
    return repeats.find_repeats(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality metrics table and return each document's main metrics and its result under two policies.

    For a document rejected by exactly one rule, ``deciding_rule`` names that rule and ``n_decided`` counts the
    documents that it alone rejects.
    """
    metrics_df = quality.write_quality_metrics(
        read_corpus(spark, data_dir), new_folder(spark, "quality-ledger")
    )
    rule_counts = quality.compute_rule_ablations(metrics_df).selectExpr(
        "rule AS deciding_rule", "n_decided"
    )
    evaluated_df = metrics_df.withColumn("deciding_rule", quality.deciding_rule())
    return evaluated_df.join(broadcast(rule_counts), "deciding_rule", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.passes_policy(quality.BASE_POLICY)).alias("base_failed"),
        quality.passes_policy().alias("kept"),
        "failed_rules",
        "deciding_rule",
        "n_decided",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 4,096-token sequences, with a checksum of its token ids."""
    pieces = packing.split_into_pieces(read_corpus(spark, data_dir))
    checksummed_df = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_sequences(checksummed_df)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its connected component at Hamming distance <= 2."""
    groups = simhash.near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.select(
        "doc_id",
        simhash.simhash_to_hex(col("simhash")).alias("fingerprint"),
        "component_id",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    return bpe.round_trip(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 16-byte code and quantization error, its label's total error, and a codebook digest."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    codebooks = vector_codes.fit(embeddings)
    # Wrap the label in a struct to make the join key null-safe.
    encoded_df = vector_codes.encode(embeddings, codebooks).select(
        "vec_id", "code", "error", struct("label").alias("group")
    )
    codes = materialize(encoded_df).frame
    label_errors = materialize(
        codes.groupBy("group").agg(try_sum("error").alias("label_error"))
    )
    return join_lookup(codes, label_errors, ["group"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every embedding whose id is a multiple of 20."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return neighbours.build_index(embeddings, k=20).search(
        embeddings.where("vec_id % 20 = 0")
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-matching documents for each benchmark item, to detect benchmark contamination."""
    return lexical_search.rank_documents(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
