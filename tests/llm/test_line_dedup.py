"""Tests for line deduplication and its sorted-run index."""

import random

import pytest

from motionlake.llm.line_dedup import dedup_batch, dedup_lines
from motionlake.llm.sorted_runs import KEY, SortedRuns
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_doc_ids,
    get_executed_plan,
    make_text,
    make_dirty_documents,
)

RESULT_COLUMNS = "n_lines", "n_dropped", "text"
LINES = [
    *["ten chars!", "nine char", "  TEN Chars!\r", "ten  chars!", "", "\t"],
    *["éééééééééé", "ÉÉÉÉÉÉÉÉÉÉ", "ééééééééé", "🙂" * 9, "🙂" * 10, "ten chars! "],
    *[make_text(seed, 6) for seed in range(150)],
]


def made_up(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    bodies = ["\n".join(rng.choices(LINES, k=rng.randint(1, 6))) for _ in range(count)]
    return [f"{body}\na footer on every page" for body in bodies]


@pytest.mark.parametrize("n_batches", [1, 5])
def test_matches_brute_force(spark, n_batches):
    long_text = "\n".join(f"line number {i % 9_000}" for i in range(30_000))
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *made_up(150, 1),
            long_text,
            long_text[::-1],
            long_text[:5_000],
        ]
    )
    result_df = dedup_lines(make_dirty_documents(spark, texts), n_batches=n_batches)
    assert collect_by_id(result_df, *RESULT_COLUMNS) == brute_force.dedup_lines(texts)


def test_keeps_duplicates_in_first_document_and_passes_columns_through(spark):
    texts = {
        2: "Shared line\nshort\nshared line",
        1: " shared line \nshort\nSHARED LINE",
    }
    result_df = dedup_lines(
        documents(spark, texts, lang={1: "en"}), n_batches=2, carry=["lang"]
    )
    assert collect_by_id(result_df, *RESULT_COLUMNS, "lang") == {
        1: (3, 0, texts[1], "en"),
        2: (3, 2, "short", None),
    }


def test_incremental_dedup_handles_compaction_restarts_and_retries(spark, tmp_path):
    batches = [assign_doc_ids(made_up(12, i), i) for i in range(5)]
    actual = {}
    index = SortedRuns(spark, str(tmp_path), n_buckets=2, fan_in=2)
    for batch_id, texts in enumerate(batches):
        if batch_id == 3:
            index = SortedRuns(spark, str(tmp_path), n_buckets=7, fan_in=2)
        actual |= collect_by_id(
            dedup_batch(documents(spark, texts), index, batch_id), *RESULT_COLUMNS
        )

    all_texts = {
        doc_id: text for texts in batches for doc_id, text in sorted(texts.items())
    }
    assert actual == brute_force.dedup_lines(all_texts, order=list(all_texts))
    assert index.runs() == [(0, 3, 2, 2), (4, 4, 0, 2)]
    retried = collect_by_id(
        dedup_batch(documents(spark, batches[1]), index, 1), *RESULT_COLUMNS
    )
    assert retried == {doc_id: actual[doc_id] for doc_id in batches[1]}
    with pytest.raises(ValueError, match="does not follow"):
        dedup_batch(documents(spark, {}), index, 6)
    assert not spark.catalog.listTables(pattern="sorted_run*")

    join_plan = get_executed_plan(
        index.entries(4).join(index.entries(0).hint("merge"), KEY, "anti")
    )
    assert "SortMergeJoin" in join_plan and "Exchange" not in join_plan


def test_sorts_only_new_batch(spark, tmp_path, monkeypatch):
    index = SortedRuns(spark, str(tmp_path), n_buckets=2)
    plans = []
    hashes_df = spark.range(50).selectExpr("id % 7", "-id", "id").toDF(*KEY, "doc_id")
    index.add(hashes_df.filter("doc_id < 20"), 0)
    index.add(hashes_df.filter("doc_id < 40"), 1)
    assert sorted(row.doc_id for row in index.entries(1).collect()) == list(
        range(20, 40)
    )

    monkeypatch.setattr(
        index, "_write", lambda df, _: plans.append(get_executed_plan(df))
    )
    index.add(hashes_df, 2)
    assert [(plan.count("SortMergeJoin"), plan.count("Sort [")) for plan in plans] == [
        (2, 1)
    ]
