"""Tests for language identification on held-out documents and ``LanguageFilter`` in isolation."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from motionlake.llm import language_id, queries
from motionlake.llm.language_id import (
    LanguageFilter,
    fit_cutoffs,
    fit_languages,
    identify_languages,
    filter_by_language_score,
)
from motionlake.llm.tables import read_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    assign_doc_ids,
    make_dirty_documents,
)


def make_language_sample(language_seed: int, text_seed: int, n_words: int) -> str:
    """Generate text in a synthetic language whose syllables are determined by ``language_seed``."""
    language_rng = random.Random(language_seed)
    syllables = [
        "".join(language_rng.choices("abcdefghijklmnopqrstuvwxyzäéñ", k=3))
        for _ in range(15)
    ]
    text_rng = random.Random(text_seed)
    return " ".join("".join(text_rng.choices(syllables, k=2)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark) -> LanguageFilter:
    texts = {
        doc_id: make_language_sample(doc_id % 11, doc_id, 80) for doc_id in range(330)
    }
    labels = {doc_id: f"l{doc_id % 11}" for doc_id in range(320)}
    docs_df = make_dirty_documents(
        spark, texts | {900: None, 901: "123"}, lang=labels | {900: "x", 901: "y"}
    )
    return fit_languages(docs_df, sample_per_language=20)


def test_held_out_accuracy(spark, data_dir, sample_rows):
    predictions = collect_by_id(
        queries.predicted_languages(spark, data_dir), "held_out", "lang_pred", "score"
    )
    assert len(predictions) == len(sample_rows)
    for doc_id, (held_out, _, score) in predictions.items():
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2) and 0 <= score <= 1
        )
    held_out = [row for row in sample_rows if predictions[row["doc_id"]][0]]
    assert (
        np.mean([predictions[row["doc_id"]][1] == row["lang"] for row in held_out])
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs_df = read_documents(spark, data_dir)
    relabelled_df = docs_df.withColumn(
        "lang", when(is_held_out, "other").otherwise(col("lang"))
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    before_df, after_df = (
        queries.predicted_languages(spark, str(path)) for path in (data_dir, tmp_path)
    )
    assert collect_by_id(before_df, "lang_pred", "score") == collect_by_id(
        after_df, "lang_pred", "score"
    )


def test_handles_more_than_eight_languages_and_edge_case_texts(spark, model):
    assert set(model.languages) == {f"l{i}" for i in range(11)}
    monolingual_texts = {
        i: make_language_sample(i, 1_000 + i, 12).upper() for i in range(11)
    }
    mixed_language_text = (
        f"{make_language_sample(2, 0, 15_000)} {make_language_sample(9, 0, 25_000)}"
    )
    edge_cases = assign_doc_ids(EDGE_CASE_TEXTS)
    docs_df = make_dirty_documents(
        spark, monolingual_texts | edge_cases | {99: mixed_language_text}
    )
    predictions = collect_by_id(
        identify_languages(docs_df, model), "lang_pred", "score"
    )
    assert all(
        predictions[i][0] == f"l{i}" and predictions[i][1] > 0.8
        for i in monolingual_texts
    )
    assert predictions[99][0] == "l9"
    for doc_id, text in edge_cases.items():
        if any(char.isalpha() for char in text or ""):
            assert predictions[doc_id][0] in model.languages
        else:
            assert predictions[doc_id] == ("und", 0.0)


def test_filter_and_cutoffs_are_fitted_on_all_labelled_texts(spark, monkeypatch):
    rows = [
        (doc_id, make_language_sample(0, doc_id, 8), "made-up")
        for doc_id in range(9_000)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    row_counts = []
    original_map_chunks = language_id.map_chunks

    def map_chunks_spy(examples_df, *args):
        row_counts.append(examples_df.count())
        return original_map_chunks(examples_df, *args)

    monkeypatch.setattr(language_id, "map_chunks", map_chunks_spy)
    assert (
        fit_languages(docs_df).languages == tuple(fit_cutoffs(docs_df)) == ("made-up",)
    )
    n_filter_train, n_cutoff_train, n_cutoff_scored = row_counts
    assert n_filter_train == n_cutoff_train + n_cutoff_scored == len(rows)


def test_count_thresholds_keep_top_k_ngrams_including_ties(spark):
    rows = [("tied", n) for n in (9, 5, 5, 5, 1)] + [("few", 4), ("few", 2)]
    rows += [("exact", n) for n in (8, 7, 7, 6)]
    thresholds_df = language_id._count_thresholds(
        spark.createDataFrame(rows, "lang string, n long"), 3
    )
    assert dict(thresholds_df.collect()) == {"tied": 5, "few": 2, "exact": 7}


def test_batch_scores_match_individual_scores(model):
    texts = [make_language_sample(3, 5, 4), "", make_language_sample(4, 5, 20_000), "x"]
    _, batch_scores = model.predict(texts)
    assert batch_scores.tolist() == [model.predict([text])[1][0] for text in texts]


def test_scores_are_corrected_for_false_positive_rate():
    rng = np.random.default_rng(0)
    model = LanguageFilter.build({"noise": rng.integers(-(2**63), 2**63 - 1, 5_400)})
    _, scores = model.predict(
        [" ".join(make_language_sample(i, 0, 50) for i in range(300))]
    )
    assert model.false_positive_rates[0] > 0.01 and scores[0] < 0.004


def test_rejects_unknown_scripts_and_non_alphabetic_texts(spark, model):
    texts = {
        1: make_language_sample(1, 7, 30),
        2: "Совсем другой язык",
        3: "12 34",
        4: None,
    }
    docs_df = make_dirty_documents(spark, texts)
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns and set(
        collect_by_id(filtered_df)
    ) == {1}

    unlabelled_model = fit_languages(docs_df)
    assert set(collect_by_id(filter_by_language_score(docs_df, unlabelled_model))) == {
        1,
        2,
    }
    assert set(
        collect_by_id(
            identify_languages(docs_df, unlabelled_model), "lang_pred"
        ).values()
    ) == {("und",)}
