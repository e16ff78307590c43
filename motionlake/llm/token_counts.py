"""Compute exact token counts per document without sending token ids back to Spark."""

import base64
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    explode,
    lit,
    octet_length,
    posexplode,
    xxhash64,
)

from motionlake.llm.corpus import balanced_slices, text_slices, select_texts

# Pre-tokenization pattern for tiktoken rank files, which don't include one.
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A safe boundary ends a word before a space or line feed. SentencePiece reads "▁" as a space.
_BOUNDARY = re.compile(r"(?<=[^\s▁])[ \n]")
# Prepended to continuation pieces so that they aren't encoded as the start of a text.
_DUMMY_PREFIX = "a"
# Splitting is disabled unless this text has the same token count whole and split at every boundary.
_PROBE_TEXT = (
    "It's one of the  best,\n\nin the end.\n 12 345 (naïve) 語 \n\tx = {\n};\n"
)

TokenCountFn = Callable[[list[str]], list[int]]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    piece_chars: int = 2_048,
    batch_bytes: int = 2**18,
    spread_bytes: int = 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document, without added special tokens.

    ``tokenizer_file`` is a SentencePiece ``.model``, a tokenizers ``.json`` or a ``.tiktoken`` rank
    file. It is read on the driver and broadcast.

    Texts are split at safe boundaries into pieces of about ``piece_chars``, which are encoded in
    batches of about ``batch_bytes``. A span without a boundary is never split. Only texts above
    ``spread_bytes`` are shuffled, to distribute their parts across tasks. None of the three sizes
    affects the counts. Null and empty texts have zero bytes and zero tokens. Duplicate input rows
    each produce an output row.
    """
    path = Path(tokenizer_file)
    if path.suffix not in _LOADERS:
        raise ValueError(f"{path.name} is none of {', '.join(_LOADERS)}")
    load_tokenizer = _LOADERS[path.suffix]
    vocabulary = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    @arrow_udf("long")
    def count_part_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        counter = _TokenCounter(*load_tokenizer(vocabulary.value))
        for parts, part_indices in batches:
            for rows in text_slices(parts):
                is_continuation = part_indices[rows].to_numpy() > 0
                yield pa.array(
                    counter.count(
                        parts[rows], is_continuation, piece_chars, batch_bytes
                    )
                )

    @arrow_udf("array<string>")
    def split_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counter = _TokenCounter(*load_tokenizer(vocabulary.value))
            parts = [counter.cut(text, spread_bytes // 4) for text in batch.to_pylist()]
            yield pa.array(parts, pa.list_(pa.string()))

    texts = select_texts(docs).withColumn("n_bytes", octet_length("text").cast("long"))
    is_long = col("n_bytes") > spread_bytes
    short_doc_counts = texts.filter(~is_long).select(
        "doc_id", "n_bytes", count_part_tokens("text", lit(0)).alias("n_tokens")
    )
    doc_key = "doc_id", "n_bytes", "wording"
    exploded_counts = explode(array_repeat("n_tokens", col("n_copies").cast("int")))
    long_doc_counts = (
        texts.filter(is_long)
        .withColumn("wording", xxhash64("text"))
        .select(*doc_key, posexplode(split_text("text")).alias("number", "part"))
        .groupBy(*doc_key, "number", "part")
        .agg(F.count("*").alias("n_copies"))
        .select(
            *doc_key, "n_copies", count_part_tokens("part", "number").alias("n_tokens")
        )
        .groupBy(*doc_key, "n_copies")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select("doc_id", "n_bytes", exploded_counts.alias("n_tokens"))
    )
    return short_doc_counts.unionByName(long_doc_counts)


class _TokenCounter:
    """Tokenizer wrapper that counts tokens, splitting texts only if the tokenizer allows it."""

    def __init__(self, count_fn: TokenCountFn, can_split: bool):
        self._lengths = count_fn
        self._may_cut = can_split
        self._lead_in, unsplit_count = count_fn([_DUMMY_PREFIX, _PROBE_TEXT])
        self._may_cut &= (
            self.count(pa.array([_PROBE_TEXT]), np.zeros(1, bool), 1, 2**10)[0]
            == unsplit_count
        )

    def cut(self, text: str, min_chars: int) -> list[str]:
        """Split text into pieces ending at the first safe boundary after ``min_chars`` characters."""
        pieces, start = [], 0
        while self._may_cut and (
            boundary := _BOUNDARY.search(text, start + max(min_chars, 1))
        ):
            pieces.append(text[start : boundary.start()])
            start = boundary.start()
        return [*pieces, text[start:]]

    def count(
        self,
        parts: pa.Array,
        is_continuation: np.ndarray,
        piece_chars: int,
        batch_bytes: int,
    ) -> np.ndarray:
        """Count tokens per part. ``is_continuation`` marks parts resuming at a safe boundary."""
        counts = np.zeros(len(parts), np.int64)
        pieces, row_indices = [], []
        for row, part in enumerate(parts):
            first, *rest = self.cut(part.as_py(), piece_chars)
            pieces.append(_DUMMY_PREFIX + first if is_continuation[row] else first)
            pieces += [_DUMMY_PREFIX + piece for piece in rest]
            row_indices += [row] * (len(rest) + 1)
            counts[row] = -self._lead_in * (len(rest) + is_continuation[row])
        for batch in balanced_slices(
            [len(piece.encode()) for piece in pieces], batch_bytes
        ):
            np.add.at(counts, row_indices[batch], self._lengths(pieces[batch]))
        return counts


def _load_sentencepiece(content: bytes) -> tuple[TokenCountFn, bool]:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = "\t".join(model.id_to_piece(list(range(model.vocab_size()))))
    spans_words = _BOUNDARY.search(pieces.replace("▁", " "))
    return (
        lambda batch: [len(ids) for ids in model.encode(batch, num_threads=1)],
        not spans_words,
    )


def _load_tokenizers(content: bytes) -> tuple[TokenCountFn, bool]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = tokenizers.Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()

    def count_batch_tokens(batch: list[str]) -> list[int]:
        return [
            len(tokens)
            for tokens in model.encode_batch_fast(batch, add_special_tokens=False)
        ]

    pre_tokenizer = model.pre_tokenizer
    return (
        count_batch_tokens,
        pre_tokenizer is not None and len(pre_tokenizer.pre_tokenize_str("of the")) > 1,
    )


def _load_ranks(content: bytes) -> tuple[TokenCountFn, bool]:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    model = tiktoken.Encoding(
        "ranks", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda batch: [len(model.encode_ordinary(text)) for text in batch], True


_LOADERS = {
    ".model": _load_sentencepiece,
    ".json": _load_tokenizers,
    ".tiktoken": _load_ranks,
}
