"""Tests for removing repeated byte strings and grouping their occurrences."""

import random
from collections import defaultdict
from itertools import combinations
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from motionlake.llm import queries, suffix_dedup
from motionlake.llm.suffix_array import find_anchors, maximal_repeats
from motionlake.llm.suffix_dedup import remove_repeats, repeat_groups
from motionlake.llm.tables import read_documents
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    assign_doc_ids,
    make_text,
    make_dirty_documents,
)

COUNT_COLUMNS = "n_bytes", "n_removed", "n_spans"
SHORT_STRINGS = st.text("ab", max_size=5).map(str.encode)


def make_texts_with_common_passage(count: int) -> list[str]:
    return [
        f"{make_text(i, 20)} {make_text('common', 90)} {make_text(f'end {i}', 20)}"
        for i in range(count)
    ]


@pytest.mark.parametrize(("width", "bucket_size"), [(400, 1_000), (400, 3), (12, 4)])
def test_matches_brute_force(spark, width, bucket_size):
    rng = random.Random(width)
    long_text = make_text("long", 11_000)
    boundary_texts = [
        "".join(rng.choices("abcdefgh", k=width + delta)) for delta in (-1, 0, 1)
    ]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *[
                long_text,
                apply_random_edits(long_text[55_000:], 30, rng),
                *make_texts_with_common_passage(40),
            ],
            *[apply_random_edits(make_text("near", 250), 2, rng) for _ in range(25)],
            *[
                f"{delimiter}{text}{delimiter}"
                for text in boundary_texts
                for delimiter in "12"
            ],
            *["".join(rng.choices("ab", k=60)) for _ in range(30)],
            *[
                "x" * 70_000,
                "y" * width,
                "z" * (width + 1),
                "語🙂é" * 200,
                make_text(5, 45) * 4,
            ],
            *[
                f"é{make_text(6, 80)}é",
                f"ĩ{make_text(6, 80)}è",
                f"{make_text(7, 80)} and {make_text(7, 80)}",
            ],
        ]
    )
    result_df = remove_repeats(make_dirty_documents(spark, texts), width, bucket_size)
    assert collect_by_id(
        result_df, *COUNT_COLUMNS, "kept"
    ) == brute_force.remove_repeats(texts, width)


def test_query_on_smallest_sample(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = {
        doc_id: text
        for doc_id, (text,) in collect_by_id(
            read_documents(spark, data_dir), "text"
        ).items()
    }
    actual = collect_by_id(queries.deduplicated_bytes(spark, data_dir), *COUNT_COLUMNS)
    assert actual == {
        doc_id: row[:3]
        for doc_id, row in brute_force.remove_repeats(texts, 400).items()
    }


def test_group_contains_full_repeat_and_all_occurrences(spark):
    long_text = make_text(1, 600)
    short_text = make_text(2, 70)
    texts = {
        1: f"1{long_text}1",
        2: f"22{long_text}2{short_text}2",
        3: f"{short_text}3{long_text}",
        4: f"{short_text}4{short_text}",
    }
    groups = defaultdict(set)
    for row in repeat_groups(make_dirty_documents(spark, texts)).collect():
        groups[row.repeat_id, row.n_bytes].add((row.doc_id, row.start))
    long_size = len(long_text.encode())
    short_size = len(short_text.encode())
    assert sorted(
        (size, sorted(occurrences)) for (_, size), occurrences in groups.items()
    ) == [
        (short_size, [(2, long_size + 3), (3, 0), (4, 0), (4, short_size + 1)]),
        (long_size, [(1, 1), (2, 2), (3, short_size + 1)]),
    ]


def test_splits_oversized_buckets(spark):
    contexts_df = suffix_dedup._bucketed_contexts(
        documents(spark, assign_doc_ids(make_texts_with_common_passage(300))), 400, 20
    )
    bucket_sizes_df = contexts_df.groupBy("bucket").agg(
        count_distinct("context_id").alias("n")
    )
    assert bucket_sizes_df.agg(F.max("n")).first()[0] <= 20


def test_anchors_stay_sparse_in_periodic_text():
    for text in (b"a" * 10**6, b"abc" * 10**5, make_text(0, 50_000).encode()):
        assert (
            sum(chunk.shape[1] for chunk in find_anchors(text, 400)) < len(text) / 100
        )


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(SHORT_STRINGS, SHORT_STRINGS), max_size=9), st.integers(1, 6))
def test_maximal_repeats_match_brute_force(contexts, min_length):
    contexts = sorted(contexts)
    expected = set()
    for pair in combinations(contexts, 2):
        right, left = map(commonprefix, zip(*pair))
        match_mask = [
            right_context.startswith(right) and left_context.startswith(left)
            for right_context, left_context in contexts
        ]
        if len(left) + len(right) >= min_length:
            expected.add(
                (
                    len(left),
                    len(right),
                    tuple(i for i, is_match in enumerate(match_mask) if is_match),
                )
            )
    actual = maximal_repeats(
        [right_context for right_context, _ in contexts],
        [left_context for _, left_context in contexts],
        min_length,
    )
    assert sorted(
        (left_len, right_len, tuple(sorted(indices)))
        for left_len, right_len, indices in actual
    ) == sorted(expected)
