"""Tests for quality signals and the false rejection bound of the calibrated cutoffs."""

import math
import random

import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from motionlake.llm import queries
from motionlake.llm.quality import (
    LEVEL_RATIO,
    STRICTEST_CUTOFFS,
    binomial_cdf,
    calibrate,
    evaluate_quality,
    quality_signals,
)
from motionlake.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    assign_doc_ids,
    get_executed_plan,
    make_text,
    table,
    make_dirty_documents,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_counts_match_brute_force_without_python_udfs_or_shuffle(spark):
    rng = random.Random(0)
    fragment_pools = [*"ab#<🙂", "É", "a b"], [" ", " ", "\n", "\n\n", "\t", "\r\n"]
    random_texts = [
        "".join(
            rng.choice(pool)
            for _ in range(rng.randint(1, 120))
            for pool in fragment_pools
        )
        for _ in range(100)
    ]
    half_repeated = f"{make_text(1, 13)} {make_text(2, 26)} {make_text(1, 13)}"
    boundary_texts = [
        make_text(3, 49),
        make_text(3, 50),
        half_repeated,
        half_repeated.replace(" ", "-", 15),
    ]
    long_texts = [
        make_text(4, 150_000),
        "a " * 150_000,
        f"{make_text(5, 40_000)}\n" * 2,
    ]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *random_texts,
            *boundary_texts,
            *long_texts,
            "a a a",
            "a a a a",
        ]
    )
    signals_df = quality_signals(make_dirty_documents(spark, texts))
    assert collect_by_id(signals_df, *COUNT_COLUMNS) == {
        doc_id: brute_force.quality_counts(text) for doc_id, text in texts.items()
    }
    assert not any(
        node in get_executed_plan(signals_df)
        for node in ("Python", "InArrow", "Exchange")
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 59), (3, 200), (10, 10), (1_400, 30_000)]
    df = spark.createDataFrame(cases, "k long, n long")
    for k, n, actual in df.withColumn("p", binomial_cdf(df.k, df.n, 0.05)).collect():
        assert actual == pytest.approx(
            sum(math.comb(n, i) * 19 ** (k - i) for i in range(k + 1))
            * 19 ** (n - k)
            / 20**n
        )


def test_calibrates_cutoffs_per_stratum(spark):
    def make_plain_text(seed: int) -> str:
        return make_text(seed, 60)

    def make_symbol_text(seed: int) -> str:
        return make_plain_text(seed).replace(" ", "# ")

    cases = [
        *[(None, make_plain_text, 1)] * 120,
        *[(None, make_symbol_text, 0)] * 20,
        *[("code", make_symbol_text, 1)] * 120,
        *[("rare", make_plain_text, 1)] * 30,
        *[("rare", make_symbol_text, 0)] * 5,
        (None, make_symbol_text, None),
    ]
    texts = {
        doc_id: text_factory(doc_id)
        for doc_id, (_, text_factory, _) in enumerate(cases)
    }
    docs_df = make_dirty_documents(
        spark, texts, lang={doc_id: case[0] for doc_id, case in enumerate(cases)}
    )
    labels = [
        {"doc_id": doc_id, "quality": case[2]} for doc_id, case in enumerate(cases)
    ]
    result_df = evaluate_quality(
        docs_df, table(spark, "labels", [*labels, *labels, {"quality": 1}])
    )
    actual = collect_by_id(result_df, "kept", "failed_rules")
    for doc_id, (lang, text_factory, _) in enumerate(cases):
        should_reject = lang is None and text_factory is make_symbol_text
        assert (
            actual[doc_id][0] != should_reject
            and ("symbol_share" in actual[doc_id][1]) == should_reject
        )


def test_no_stratum_exceeds_max_false_rejection_rate(spark):
    """The limit holds even when a stricter cutoff would reject more low-quality documents.

    Good documents have a symbol share uniform on [0, 1), so the false rejection rate is 1 - cutoff.
    """
    is_good = col("id") % 3 == 0
    uniform_share = pmod(xxhash64("id"), lit(10**6)) / 10**6
    labeled_df = spark.range(600_000).select(
        "id",
        col("id").alias("doc_id"),
        (col("id") % 200).alias("stratum"),
        is_good.cast("int").alias("quality"),
        lit(False).alias("base_failed"),
        *[lit(0.0).alias(rule) for rule in STRICTEST_CUTOFFS],
    )
    signals_df = labeled_df.withColumn(
        "symbol_share", when(is_good, uniform_share).otherwise(0.5 + uniform_share / 2)
    )
    cutoff_levels = calibrate(
        signals_df, labeled_df, max_false_rejection=0.22
    ).collect()
    false_rejection_rates = [
        1 - STRICTEST_CUTOFFS["symbol_share"] * LEVEL_RATIO**row.rung
        for row in cutoff_levels
    ]
    assert len(cutoff_levels) == 200 and max(false_rejection_rates) <= 0.22
    assert sum(rate > 0.15 for rate in false_rejection_rates) > 100


def test_query_on_sample_data(spark, data_dir, sample_texts):
    actual = collect_by_id(
        queries.quality_verdicts(spark, data_dir), *COUNT_COLUMNS, "kept"
    )
    assert {doc_id: row[:-1] for doc_id, row in actual.items()} == {
        doc_id: brute_force.quality_counts(text)
        for doc_id, text in sample_texts.items()
    }
    assert not any(base_failed and kept for *_, base_failed, kept in actual.values())
    labels = collect_by_id(read_table(spark, data_dir, "labels"), "quality")
    rejected_labels = [
        labels[doc_id][0] for doc_id in labels if actual[doc_id][-2:] == (False, False)
    ]
    assert rejected_labels.count(0) >= 10 and rejected_labels.count(1) <= 2
