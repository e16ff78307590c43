"""Tests for the exact Jaccard similarity join, candidate prefilter and connected components."""

import random
from collections import defaultdict

import pytest

from motionlake.llm import queries
from motionlake.llm.components import connected_components
from motionlake.llm.corpus import select_texts as text_rows
from motionlake.llm.exchange import Exchange
from motionlake.llm.jaccard_join import near_duplicate_groups, similar_pairs
from motionlake.llm.segment_index import (
    SimilarityConfig,
    plan_probes,
    prefilter_candidates,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    assign_doc_ids,
    make_text,
    make_dirty_documents,
    words,
)

RESULT_COLUMNS = "n_shingles", "component_id"


def make_threshold_texts(seed: int) -> list[str]:
    """Build texts of many sizes with prefixes that just meet or just miss the Jaccard threshold."""
    texts = []
    for size in [*range(1, 70), 100, 333, 1_000]:
        for shortfall in (0, 1):
            tokens = words(f"{seed} {size} {shortfall}", size + 4)
            texts += [
                " ".join(tokens),
                " ".join(tokens[: -(-size * 4 // 5) + 4 - shortfall]),
            ]
    return texts


def make_overlapping_texts(seed: int) -> list[str]:
    """Build exact duplicates, near duplicates, a similarity chain and boilerplate-heavy texts."""
    rng = random.Random(seed)
    chain_words = words("chain", 400)
    return [
        *[make_text("copied", 40)] * 50,
        *[
            apply_random_edits(make_text("near", 100), rng.randint(1, 6), rng)
            for _ in range(200)
        ],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)],
        *[
            f"{make_text('common', 60)} {make_text(x, rng.randint(3, 20))}"
            for x in range(120)
        ],
        *[" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(80)],
    ]


@pytest.mark.parametrize(
    ("scheme", "chunk_bytes", "block_shingles"),
    [(SimilarityConfig(), 60_000, 2_000), (SimilarityConfig(55, 2), 2**22, 2**14)],
)
def test_near_duplicate_groups_match_brute_force(
    spark, scheme, chunk_bytes, block_shingles
):
    long_text = make_text("long", 30_000)
    long_texts = [
        long_text,
        apply_random_edits(long_text, 600, random.Random(0)),
        long_text[:100_000],
    ]
    short_texts = [
        "a b",
        "A\tB\n",
        "a b c",
        "b a",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *long_texts,
            *short_texts,
            *make_threshold_texts(0),
            *make_overlapping_texts(0),
        ]
    )
    groups_df = near_duplicate_groups(
        make_dirty_documents(spark, texts), scheme, chunk_bytes, block_shingles
    )
    expected = brute_force.near_duplicate_groups(
        texts, scheme.percent, scheme.shingle_words
    )
    assert collect_by_id(groups_df, *RESULT_COLUMNS) == expected


def test_returns_each_similar_pair_of_distinct_texts_once(spark):
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *make_threshold_texts(2), *make_overlapping_texts(2)]
    )
    members_df, edges_df = similar_pairs(
        make_dirty_documents(spark, texts), chunk_bytes=60_000, block_shingles=6_000
    )
    shingles = {doc_id: brute_force.shingle_set(text) for doc_id, text in texts.items()}
    min_id_by_text = {texts[doc_id]: doc_id for doc_id in sorted(texts, reverse=True)}
    assert collect_by_id(members_df, "original_id") == {
        x: (min_id_by_text[texts[x]] if shingles[x] else x,) for x in texts
    }
    expected_pairs = brute_force.similar_pairs(
        {doc_id: text for text, doc_id in min_id_by_text.items()}
    )
    assert sorted(edges_df.collect()) == sorted(
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in expected_pairs
    )


def test_empty_input_returns_no_pairs(spark):
    assert [df.collect() for df in similar_pairs(documents(spark, {}))] == [[], []]


def test_prefilter_keeps_all_similar_pairs_and_prunes_unrelated_texts(spark):
    unrelated_texts = {i: make_text(f"own {i}", 30 + i) for i in range(200)}
    texts = (
        assign_doc_ids([*make_threshold_texts(1), *make_overlapping_texts(1)])
        | unrelated_texts
    )
    texts_df = text_rows(documents(spark, texts))
    exchange = Exchange(texts_df, 50_000)
    candidates_df = prefilter_candidates(texts_df, SimilarityConfig(), exchange).filter(
        "open_seats > 0"
    )
    list_ids = defaultdict(set)
    for doc_id, list_id, is_probe in plan_probes(
        candidates_df, SimilarityConfig(), exchange
    ).collect():
        list_ids[doc_id, is_probe].add(list_id)
    assert not any(doc_id in unrelated_texts for doc_id, _ in list_ids)
    for a, b in brute_force.similar_pairs(texts):
        assert (
            list_ids[a, True] & list_ids[b, False]
            and list_ids[b, True] & list_ids[a, False]
        )


def test_near_duplicates_matches_brute_force_on_sample_data(
    spark, data_dir, sample_texts
):
    actual = collect_by_id(queries.near_duplicates(spark, data_dir), *RESULT_COLUMNS)
    assert actual == brute_force.near_duplicate_groups(sample_texts)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(10_000), 700)
    edges = [
        *zip(nodes[:60], nodes[1:60]),
        *[(nodes[100], node) for node in nodes[100:400]],
        *[tuple(rng.choices(nodes[400:], k=2)) for _ in range(150)] * 2,
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    expected = brute_force.components(nodes, edges).items()
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in expected if pair[0] != pair[1]
    )
