"""Tests for per-source mixing targets and the pivotal sampling used to meet them."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, format_string, lit, repeat

from motionlake.common import joins
from motionlake.llm import queries
from motionlake.llm.mixing import (
    SizedCorpus,
    apply_mix,
    capped_targets,
    pivotal_sample,
    plan_mix,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    assign_doc_ids,
    make_dirty_documents,
)


def collect_targets(sources_df, weights, budget) -> dict:
    return dict(
        capped_targets(sources_df, weights, budget, 2)
        .select("source", "target")
        .collect()
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = [("a", 10), ("b", 70), ("c", 320), (None, 0)]
    sources_df = spark.createDataFrame(sizes, "source string, source_size long")
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    assert collect_targets(sources_df, weights, 1.5) == {
        "a": 20,
        "b": 140,
        "c": 440,
        None: 0,
    }
    assert collect_targets(sources_df, weights, 0.5) == {
        "a": 20,
        "b": 120,
        "c": 60,
        None: 0,
    }
    assert collect_targets(sources_df, {"a": 1, "b": 0}, 1) == {
        "a": 20,
        "b": 0,
        "c": 0,
        None: 0,
    }


def test_targets_with_high_cardinality_sources(spark):
    n_sources = 150_000
    docs_df = spark.range(n_sources).select(
        col("id").alias("doc_id"),
        repeat(lit("w "), (col("id") % 23).cast("int")).alias("text"),
        format_string("host%06d", "id").alias("source"),
    )
    corpus = SizedCorpus(docs_df)
    actual = collect_targets(corpus.sources, corpus.repeating_weights([5, 2, 1]), 1.5)

    caps = 2.0 * (np.arange(n_sources) % 23)
    weights = np.resize([5, 2, 1], n_sources)
    expected = np.zeros(n_sources)
    while (excess := 0.75 * caps.sum() - expected.sum()) > 1e-3:
        uncapped_weights = weights * (expected < caps)
        expected = np.minimum(
            expected + excess * uncapped_weights / uncapped_weights.sum(), caps
        )
    assert np.allclose([actual[source] for source in sorted(actual)], expected)


def test_pivotal_sampling_preserves_total_size_and_inclusion_probabilities():
    rng = random.Random(0)
    sizes = [50, 7, 7, 6, 1, 300, 20, 9]
    probabilities = [0.1, 0.5, 0.5, 0.5, 0.9, 0.3, 0.0, 1.0]
    samples = np.array(
        [
            pivotal_sample(sizes, probabilities, [rng.random() for _ in sizes])
            for _ in range(20_000)
        ]
    )
    assert samples @ sizes == pytest.approx(np.dot(probabilities, sizes))
    assert ((0 < samples) & (samples < 1)).sum(axis=1).max() == 1
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.015)


def test_multilevel_sampling_meets_targets_and_is_deterministic(spark, monkeypatch):
    rng = random.Random(0)
    synthetic_texts = ["w " * rng.randint(1, 40) for _ in range(1_500)]
    texts = assign_doc_ids([*synthetic_texts, *EDGE_CASE_TEXTS])
    sources = {
        doc_id: rng.choices(["hot", "Zed", "é", None], [8, 1, 1, 6])[0]
        for doc_id in texts
    }
    texts, sources = texts | {1: "", 2: "w " * 200_000}, sources | {
        1: "wordless",
        2: "long",
    }
    docs_df = make_dirty_documents(spark, texts, source=sources)
    corpus = SizedCorpus(docs_df)
    assigned_weights = dict(corpus.repeating_weights([1, 2, 3, 4]).collect())
    assert assigned_weights == {
        "Zed": 1,
        "hot": 2,
        "long": 3,
        "wordless": 4,
        "é": 1,
        None: 2,
    }

    settings = {
        "weights": {"hot": 3, "Zed": 9, "é": 0.1, None: 1, "wordless": 1},
        "budget": 0.15,
    }
    plan_df = plan_mix(corpus, **settings, fan_in=8)
    actual = collect_by_id(
        plan_df, "source", "size", "source_size", "target", "n_copies"
    )
    assert plan_df.count() == len(actual) == len(texts)
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc_id, (source, size, _, _, n_copies) in actual.items():
        assert size == len(brute_force.split(texts[doc_id])) and 0 <= n_copies <= 2 * (
            size > 0
        )
        source_sizes[source] += size
        sampled_sizes[source] += size * n_copies
    for source, _, source_size, target, _ in actual.values():
        assert (
            source_size == source_sizes[source]
            and abs(sampled_sizes[source] - target) <= 20
        )

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rerun_df = plan_mix(SizedCorpus(docs_df.repartition(5)), **settings, fan_in=8)
    assert collect_by_id(rerun_df, "n_copies") == collect_by_id(plan_df, "n_copies")
    mixed_rows = apply_mix(docs_df, plan_df).select("doc_id", "copy").collect()
    assert sorted(mixed_rows) == sorted(
        (doc_id, n + 1) for doc_id, row in actual.items() for n in range(row[-1])
    )


def test_query_on_sample_data(spark, data_dir, sample_rows):
    result_pdf = queries.source_mix(spark, data_dir).toPandas()
    assert (
        len(result_pdf) == len(sample_rows)
        and (result_pdf.taken <= 2 * result_pdf["size"]).all()
    )
    sources_pdf = result_pdf.groupby("source").agg(
        {"size": "sum", "target": "first", "taken": "sum"}
    )
    assert sources_pdf.target.sum() == pytest.approx(1.5 * sources_pdf["size"].sum())
    assert sources_pdf.taken.tolist() == pytest.approx(
        sources_pdf.target.tolist(), rel=0.05
    )

    target_per_weight = sources_pdf.target / np.resize([5, 2, 1], len(sources_pdf))
    is_capped = sources_pdf.target == 2 * sources_pdf["size"]
    assert is_capped.any() and (sources_pdf.target <= 2 * sources_pdf["size"]).all()
    assert target_per_weight[~is_capped].to_numpy() == pytest.approx(
        target_per_weight.max()
    )
