"""Test that every corpus pipeline stage takes effect and handles edge-case rows. All credentials are fake."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from lanewise.llm import bpe
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_text,
    write_corpus,
)
from tests.support import assert_rows


def test_each_stage_affects_packed_output(spark, tmp_path):
    shared_passage = make_random_text(9, 60)
    texts = {
        1: make_random_text(1, 100),
        2: "too short",
        3: make_random_text(1, 100).replace(" ", "  "),
        4: f"{make_random_text(4, 90)};{shared_passage}",
        5: f"{shared_passage}:{make_random_text(5, 90)}",
        6: f"{make_random_text(6, 90)} password=hunter2hunter2",
    }
    expected = {
        1: texts[1],
        4: f"{make_random_text(4, 90)};",
        5: f":{make_random_text(5, 90)}",
        6: f"{make_random_text(6, 90)} password=[REDACTED]",
    }
    data_dir = write_corpus(
        spark,
        tmp_path,
        "documents",
        [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()],
    )
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer_path())
    packed = {}
    for row in corpus_pipeline.run(spark, data_dir).collect():
        pieces = np.split(
            np.frombuffer(row.ids, bpe.ID_TYPE), np.cumsum(row.lengths)[:-1]
        )
        packed |= {doc_id: piece.tolist() for doc_id, piece in zip(row.doc_ids, pieces)}
    assert packed == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in expected.items()
    }


def test_secrets_following_repeated_boilerplate_do_not_leak(spark):
    secrets = [
        "password=hunter2hunter2",
        "password=zebra9cross",
        "Bearer q7Zr2LmX9vKp4TnB",
        "Bearer Hd3Fs6Jg1Na5Ue0V",
    ]
    texts = [
        f"{make_random_text(9, 60)} {secret} {make_random_text(n, 60)} token=own{n}own{n}"
        for n, secret in enumerate(secrets)
    ]
    docs = documents(spark, enumerate(texts))
    for _, stage in corpus_pipeline.STAGES[2:4]:
        docs = stage(spark, docs, "")
    assert_rows(
        docs.select("doc_id", "text"),
        [(n, f" {make_random_text(n, 60)} token=[REDACTED]") for n in range(4)],
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_and_clean_documents(spark, name, stage):
    helper_columns = (
        "_high",
        "_LOW",
        "_copy",
        "_ranges",
        "_rest",
        "_redacted",
        "_described",
    )
    docs = documents(
        spark, make_edge_case_rows(), "lang", "spans", "kept", *helper_columns
    )
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    result_df = stage(spark, docs, "")
    assert result_df.dtypes == docs.dtypes
    rows = result_df.collect()
    assert {docs.where("doc_id = 904").first()} <= set(rows)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, "documents", [])
    ).isEmpty()
