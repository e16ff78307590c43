"""Tests for substring deduplication and its compacted graph."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from motionlake.llm import substring_dedup
from motionlake.llm.substring_dedup import remove_repeated_spans, repeated_paths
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

RESULT_COLUMNS = "n_words", "n_removed", "text"


@pytest.mark.parametrize(("width", "chunk_bytes"), [(13, 20_000), (3, 2**22)])
def test_matches_brute_force(spark, width, chunk_bytes):
    rng = random.Random(width)
    long_text = make_text("long", 9_000)
    common_passage = make_text("common", 30)
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *[
                long_text,
                apply_random_edits(long_text, 40, rng),
                long_text.replace(" ", "\n\t")[20_000:],
            ],
            *[
                f"{make_text(i, i % 9)} {common_passage} {make_text(-i, 5)}"
                for i in range(90)
            ],
            *[apply_random_edits(make_text("near", 120), 4, rng) for _ in range(40)],
            *[" ".join(rng.choices("ab", k=rng.randint(1, 70))) for _ in range(60)],
            *[make_text(size, size) for size in (12, 13, 14)] * 2,
            *[
                "x " * 3_000,
                "x " * 13,
                f"{make_text('own', 20)} " * 5,
                common_passage.upper(),
            ],
        ]
    )
    result_df = remove_repeated_spans(
        make_dirty_documents(spark, texts), width, chunk_bytes
    )
    assert collect_by_id(
        result_df, *RESULT_COLUMNS
    ) == brute_force.remove_repeated_spans(texts, width)


def test_paths_end_at_graph_branches(spark):
    source_words = words(1, 100)
    texts = {
        1: " ".join(source_words),
        2: " ".join(["new", *source_words[10:80]]),
        3: " ".join(source_words[40:]),
    }
    paths = repeated_paths(documents(spark, texts)).collect()
    assert sorted(map(tuple, paths)) == [
        (2, 1, 30, 1, 10),
        (2, 31, 28, 1, 40),
        (3, 0, 28, 1, 40),
        (3, 28, 20, 1, 68),
    ]


def test_edge_hash_collisions_cause_no_false_matches(spark, monkeypatch):
    original_window_hashes = substring_dedup.window_hashes
    monkeypatch.setattr(
        substring_dedup,
        "window_hashes",
        lambda *args: original_window_hashes(*args) % 50,
    )
    texts = {doc_id: make_text(doc_id, 60) for doc_id in range(20)}
    assert repeated_paths(documents(spark, texts)).isEmpty()


def test_common_passage_does_not_cause_key_skew():
    class StubPacker:
        def pack(self, keys: np.ndarray, *_) -> list[int]:
            return keys.tolist()

    key_counts = Counter()
    for start_id in range(0, 10_000, 100):
        chunk = {
            "doc_id": range(start_id, start_id + 100),
            "text": [make_text(0, 13)] * 100,
        }
        key_counts.update(
            substring_dedup._pack_edges(StubPacker(), 13, pa.record_batch(chunk))
        )
    assert max(key_counts.values()) == 100
