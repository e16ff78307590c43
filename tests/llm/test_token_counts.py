"""Tests that token counts match the reference tokenizer run on the full text."""

import base64
import random
from pathlib import Path

import pytest
import sentencepiece
import tiktoken
import tokenizers

from motionlake.llm import queries
from motionlake.llm.corpus import balanced_slices
from motionlake.llm.token_counts import RANK_FILE_PATTERN, count_tokens, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_doc_ids,
    make_text,
    table,
    make_dirty_documents,
)

TOKENIZER_FILES = [
    "piece_bpe_32k.model",
    "byte_bpe_50k.json",
    "word_bpe_49k.json",
    "byte_bpe_50k.tiktoken",
]
FRAGMENTS = [*" \n\t\r▁'語🙂é́ ;1", "  ", "\r\n", "the", "'s", "<s>", "<|endoftext|>"]


def load_reference_encoder(path: str):
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    if path.endswith(".json"):
        tokenizer = tokenizers.Tokenizer.from_file(path)
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunking_and_repartitioning_preserve_counts(spark, name):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 400))) for _ in range(150)
    ]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *random_texts,
            make_text(1, 20_000),
            "x" * 3_000,
            " " * 3_000,
        ]
    )
    encode = load_reference_encoder(path := tokenizer_path(name))
    size_options = {"piece_chars": 3, "batch_bytes": 500, "spread_bytes": 600}
    counts_df = count_tokens(make_dirty_documents(spark, texts), path, **size_options)
    assert collect_by_id(counts_df, "n_bytes", "n_tokens") == {
        doc_id: (len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in texts.items()
    }


def test_returns_one_result_per_row_for_long_and_short_texts(spark):
    texts = ["one two six " * 50] * 3 + ["x.y z,w 1-2 " * 50]
    docs_df = table(spark, "documents", [{"doc_id": 1, "text": text} for text in texts])
    encode = load_reference_encoder(path := tokenizer_path(queries.TOKENIZER))
    expected = sorted((1, len(text), len(encode(text))) for text in texts)
    for spread_bytes in (100, 1_000):
        assert (
            sorted(count_tokens(docs_df, path, spread_bytes=spread_bytes).collect())
            == expected
        )


def test_skips_chunking_when_tokenizer_merges_across_words(spark, tmp_path):
    vocabulary = {"x": 0, " ": 1, "x ": 2, "x x": 3}
    model = tokenizers.models.BPE(vocabulary, [("x", " "), ("x ", "x")])
    tokenizers.Tokenizer(model).save(path := str(tmp_path / "phrases.json"))
    counts_df = count_tokens(documents(spark, {1: "x x x x"}), path, piece_chars=1)
    assert collect_by_id(counts_df, "n_tokens") == {1: (3,)}


def test_query_on_sample_data(spark, data_dir, sample_texts):
    encode = load_reference_encoder(tokenizer_path(queries.TOKENIZER))
    expected_counts = {
        doc_id: len(encode(text)) for doc_id, text in sample_texts.items()
    }
    actual = collect_by_id(
        queries.token_counts(spark, data_dir), "n_tokens", "over_limit"
    )
    assert actual == {
        doc_id: (n_tokens, n_tokens > 4096)
        for doc_id, n_tokens in expected_counts.items()
    }


def test_batches_are_balanced_by_bytes():
    sizes = [9] * 1_000 + [5_000] + [99] * 100
    batches = [sizes[batch_slice] for batch_slice in balanced_slices(sizes, 1_000)]
    assert sum(batches, []) == sizes
    assert (
        all(sum(batch[1:]) <= 1_000 for batch in batches)
        and len(batches) <= sum(sizes) / 1_000
    )


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="none of"):
        count_tokens(documents(spark, {}), "vocabulary.txt")
