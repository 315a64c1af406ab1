"""Test language mixture inference: held-out accuracy, recovery of known proportions and edge-case rows."""

from __future__ import annotations

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lanewise.llm import language, queries
from lanewise.llm.corpus import read_corpus
from tests.llm.support import documents, make_edge_case_rows, stored_rows
from tests.support import assert_rows, data_folder


@pytest.fixture(scope="module")
def model(spark):
    return language.fit(read_corpus(spark, data_folder("sf0.001")))


def held_out_text(lang: str, max_bytes: int) -> str:
    rows = stored_rows("documents", "sf0.01")[500:]
    return (
        " ".join(row["text"][:200] for row in rows if row["lang"] == lang)
        .encode()[:max_bytes]
        .decode(errors="ignore")
    )


def test_expectation_maximisation_finds_known_proportions():
    weights, log_likelihood = language.estimate_mixture_weights(
        np.array([[1.0, 0, 0]] * 3 + [[0, 1.0, 0]])
    )
    assert weights.tolist() == pytest.approx([0.75, 0.25, 0])
    assert log_likelihood == pytest.approx(3 * np.log(0.75) + np.log(0.25))


@pytest.mark.parametrize(
    "planted",
    [{"en": 1.0}, {"de": 0.7, "fr": 0.3}, {"es": 0.5, "en": 0.35, "de": 0.15}],
)
def test_recovers_weights_of_synthetic_mixtures(model, planted):
    text = " ".join(
        held_out_text(lang, int(4000 * weight)) for lang, weight in planted.items()
    )
    assert dict(language.infer_mixture(text, model)) == pytest.approx(planted, abs=0.05)


@pytest.mark.parametrize("seed", range(8))
def test_selected_languages_match_exhaustive_search(model, seed):
    rng = random.Random(seed)
    sampled_langs = rng.sample(["de", "en", "es", "fr"], rng.randint(1, 4))
    text = " ".join(
        held_out_text(lang, rng.choice([30, 300, 1500])) for lang in sampled_langs
    )
    likelihoods = np.exp(language._segment_scores(text, model)) + language._LEAST_RATIO
    penalty = language.LANGUAGE_PENALTY + np.log(len(likelihoods)) / 2
    columns = range(len(model.languages))
    subsets = [
        list(subset) for size in columns for subset in combinations(columns, size + 1)
    ]
    best_subset = max(
        subsets,
        key=lambda subset: language.estimate_mixture_weights(likelihoods[:, subset])[1]
        - penalty * len(subset),
    )
    assert set(dict(language.infer_mixture(text, model))) == {
        model.languages[column] for column in best_subset
    }


def test_higher_penalty_drops_minority_language(model):
    text = f"{held_out_text('de', 3000)} {held_out_text('fr', 200)}"
    assert [
        [lang for lang, _ in language.infer_mixture(text, model, penalty)]
        for penalty in (6, 500)
    ] == [["de", "fr"], ["de"]]


def test_held_out_accuracy(spark):
    labels = {row["doc_id"]: row["lang"] for row in stored_rows("documents", "sf0.01")}
    results = queries.document_languages(spark, data_folder("sf0.01")).collect()
    assert len(results) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in results
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in results if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_edge_case_rows_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(), (1, "123 ?! ½"), (2, "字")]
    result_df = language.identify_languages(
        documents(spark, rows, "score", "lang", "mixture"), model
    )
    assert result_df.count() == len(rows)
    undetermined_df = result_df.where("lang_pred = 'und'").select(
        "doc_id", "score", F.size("mixture")
    )
    assert_rows(
        undetermined_df, [(doc_id, 0.0, 0) for doc_id in (901, 902, 903, None, 1)]
    )


def test_predicts_undetermined_when_labelled_texts_have_no_letters(spark):
    docs = documents(spark, [(1, "word"), (2, "42")]).withColumn(
        "lang", when(col("doc_id") == 2, "en")
    )
    assert_rows(
        language.identify_languages(docs, language.fit(docs)).select(
            "lang_pred", "score"
        ),
        [("und", 0.0)] * 2,
    )
    assert language.identify_languages(
        docs.limit(0), language.fit(docs.limit(0))
    ).isEmpty()
