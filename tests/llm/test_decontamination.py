"""Tests for benchmark contamination detection, using synthetic items and edits."""

import random
from itertools import combinations, product

import pytest

from motionlake.common import joins
from motionlake.llm import decontamination, queries
from motionlake.llm.decontamination import (
    RADIUS,
    find_contamination,
    join_within_radius,
)
from motionlake.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    assign_doc_ids,
    make_text,
    table,
    make_dirty_documents,
)

BENCHMARK_ITEMS = {
    size: make_text(f"item {size}", size) for size in (5, 6, 14, 30, 31, 60, 200)
}


def benchmark(spark, items):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items.items()]
    return table(
        spark, "benchmark", [*rows, *rows[:2], {"text": make_text("nameless", 20)}]
    )


def collect_similarities(df) -> dict[tuple[int, int], float]:
    rows = df.collect()
    similarities = {(row.doc_id, row.item_id): row.similarity for row in rows}
    assert len(similarities) == len(rows)
    return similarities


def test_detects_copies_regardless_of_position_and_formatting(spark):
    texts = {
        1: BENCHMARK_ITEMS[5],
        2: f"{make_text(1, 100_000)} {BENCHMARK_ITEMS[30]}",
        3: f"{BENCHMARK_ITEMS[6]} {make_text(2, 7)} {BENCHMARK_ITEMS[200]} {make_text(3, 50)} {BENCHMARK_ITEMS[6]}",
        4: "Q: ("
        + BENCHMARK_ITEMS[14].replace(" ", ",\n ").replace("a", "A").replace("é", "É")
        + ")",
        5: " ".join(BENCHMARK_ITEMS[60].split()[:52]),
        6: " ".join(BENCHMARK_ITEMS[60].split()[:20]),
        7: " ".join(reversed(BENCHMARK_ITEMS[31].split())),
        8: f"too short to match {make_text('nameless', 20)}",
        9: "la " * 5_000,
    }
    items = BENCHMARK_ITEMS | {1: None, 2: "", 3: "too short to match", 4: "la " * 12}
    result_df = find_contamination(
        make_dirty_documents(spark, texts | assign_doc_ids(EDGE_CASE_TEXTS)),
        benchmark(spark, items),
    )
    actual = sorted(
        (x.doc_id, x.item_id, x.start, x.similarity == 1) for x in result_df.collect()
    )
    assert actual == [
        (1, 5, 0, True),
        (2, 30, 100_000, True),
        (3, 6, 0, True),
        (3, 200, 13, True),
        (4, 14, 1, True),
        (5, 60, 0, False),
        (6, 60, 0, False),
        (9, 4, 0, True),
    ]


def test_flags_13_gram_overlap_but_not_12_gram_overlap(spark):
    item_words = BENCHMARK_ITEMS[60].split()
    starts = range(48)
    texts = {
        100 * n
        + i: f"{make_text(i, i % 9)} {' '.join(item_words[i : i + n])} {make_text(1, i % 2)}"
        for n in (12, 13)
        for i in starts
    }
    actual = collect_similarities(
        find_contamination(documents(spark, texts), benchmark(spark, BENCHMARK_ITEMS))
    )
    assert actual.keys() == {(1300 + i, 60) for i in starts}


def test_detects_short_items_with_one_or_two_edits(spark):
    items = {size: make_text(f"short {size}", size) for size in (10, 15, 22)}
    texts = {}
    expected = set()
    for size, n_edits in ((10, 1), (15, 1), (15, 2), (22, 2)):
        edit_combinations = product(["", "other", "other {}"], repeat=n_edits)
        for positions, templates in product(
            combinations(range(size), n_edits), edit_combinations
        ):
            edited_words = items[size].split()
            for pos, template in zip(positions, templates):
                edited_words[pos] = template.format(edited_words[pos])
            doc_id = len(texts)
            texts[doc_id] = (
                f"{make_text(1, doc_id % 4)} {' '.join(edited_words)} {make_text(2, doc_id % 5)}"
            )
            expected.add((doc_id, size))
    actual = collect_similarities(
        find_contamination(documents(spark, texts), benchmark(spark, items))
    )
    assert actual.keys() == expected


def test_flags_substantial_overlap_but_not_short_phrases_or_reordered_words(spark):
    item = make_text("item", 15).split()
    short_item = make_text("brief", 8).split()
    excerpts = {1: item[:10], 2: item[:8], 3: item[:5] + item[:4:-1], 4: short_item[:5]}
    texts = {
        x: f"{make_text(x, 20)} {' '.join(excerpt)} {make_text(9, 20)}"
        for x, excerpt in excerpts.items()
    }
    items_df = benchmark(spark, {15: " ".join(item), 8: " ".join(short_item)})
    assert collect_similarities(
        find_contamination(documents(spark, texts), items_df)
    ).keys() == {(1, 15)}


def test_edited_copies_match_brute_force(spark, monkeypatch):
    rng = random.Random(0)
    copies = [
        apply_random_edits(
            BENCHMARK_ITEMS[rng.choice([30, 31, 60])], rng.randint(0, 5), rng
        )
        for _ in range(120)
    ]
    texts = assign_doc_ids(
        f"{make_text(i, i % 40)} {text} {make_text(-i, i % 7)}"
        for i, text in enumerate(copies)
    )
    docs_df = documents(spark, texts)
    items_df = benchmark(spark, BENCHMARK_ITEMS)
    expected = brute_force.contamination(texts, BENCHMARK_ITEMS, 0.6)
    actual = collect_similarities(find_contamination(docs_df, items_df))
    assert actual.keys() <= expected.keys() and len(actual) >= 0.95 * len(expected) > 60

    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SHINGLES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert collect_similarities(
        find_contamination(docs_df, items_df, radius=63)
    ) == pytest.approx(expected)


def test_join_finds_all_fingerprints_within_hamming_radius(spark):
    rng = random.Random(0)
    item_fingerprints = [rng.getrandbits(63) for _ in range(20)]
    window_fingerprints = [
        fingerprint ^ sum(1 << bit for bit in rng.sample(range(63), distance))
        for fingerprint in item_fingerprints
        for distance in [0, RADIUS - 1, *[RADIUS, RADIUS + 1] * 20]
    ]
    evenly_spaced_mask = sum(1 << bit for bit in range(0, 3 * RADIUS, 3))
    window_fingerprints += [
        fingerprint ^ evenly_spaced_mask for fingerprint in item_fingerprints
    ]
    pairs_df = join_within_radius(
        spark.createDataFrame(
            [(1, x) for x in window_fingerprints], "size int, fingerprint long"
        ),
        spark.createDataFrame(
            [(1, x) for x in item_fingerprints], "size int, item_fingerprint long"
        ),
        RADIUS,
    )
    assert {(row.fingerprint, row.item_fingerprint) for row in pairs_df.collect()} == {
        (a, b)
        for a in window_fingerprints
        for b in item_fingerprints
        if (a ^ b).bit_count() <= RADIUS
    }


def test_benchmark_leaks_matches_brute_force_on_sample_data(
    spark, data_dir, sample_texts
):
    items = dict(read_table(spark, data_dir, "benchmark").collect())
    expected = brute_force.contamination(sample_texts, items, 0.6)
    actual = collect_similarities(queries.benchmark_leaks(spark, data_dir))
    assert expected and actual == pytest.approx(expected)
