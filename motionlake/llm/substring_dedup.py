"""Remove passages that also occur in an earlier document, using De Bruijn graph compaction.

Every k-word window is an edge from its first k - 1 words to its last k - 1 words, and a document
is a walk through that graph. Deduplication has four steps:

1. Shuffle edges by hash. An edge shared by several documents is identified by its *source
   coordinates*: its position in an earlier document.
2. Merge a document's consecutive duplicate edges into a *walk* while they follow the same source.
3. Find the branch nodes, where a walk enters or leaves a source. Joining the walks with those nodes
   compacts the edges between them into nonbranching paths. A source has at most one path per word,
   regardless of how many documents copy it.
4. Verify each path occurrence against the words at its source coordinates, so that an edge hash
   collision cannot remove text.
"""

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    size,
    sort_array,
)

from motionlake.common.workspace import freeing_scratch
from motionlake.llm.arrays import (
    coverage_mask,
    offsets,
    ranges,
    find_duplicate_rows,
    run_start_indices,
    run_starts,
)
from motionlake.llm.corpus import select_canonical_texts, map_chunks, stage, utf8_bytes
from motionlake.llm.exchange import Exchange, chunk_salt
from motionlake.llm.hashing import window_hashes, word_hashes

WINDOW_WORDS = 13
CHUNK_BYTES = 5 * 2**20
# Paths are also split at multiples of this source offset, which bounds the branch nodes per walk.
MAX_PATH_EDGES = 1_024
_PATH_COLUMNS = ["start", "n_edges", "source_id", "source_start"]
_PATH_SCHEMA = (
    "doc_id long, start long, n_edges long, source_id long, source_start long"
)


def remove_repeated_spans(
    docs: DataFrame, window_words: int = WINDOW_WORDS, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated, space-joined ``text``.

    A word is removed if it is in a window that also occurs in a document with a smaller ``doc_id``.
    Windows are matched on the original input. Repeats within a single document are ignored, and a
    text shorter than one window keeps all its words.
    """

    def deduplicate_chunk(chunk: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text, paths in _iter_docs_with_paths(chunk):
            kept_words = words = text.split()
            if paths:
                kept_words = list(
                    compress(
                        words,
                        (~_repeated_word_mask(text, paths, window_words)).tolist(),
                    )
                )
            yield doc_id, len(words), len(words) - len(kept_words), b" ".join(
                kept_words
            )

    paths = repeated_paths(docs, window_words, chunk_bytes)
    docs_with_paths = select_canonical_texts(docs).join(
        _group_paths_by_document(paths, ["start", "n_edges"]), "doc_id", "left"
    )
    schema = "doc_id long, n_words long, n_removed long, text string"
    return map_chunks(
        docs_with_paths, lambda chunk: zip(*deduplicate_chunk(chunk)), schema
    )


@freeing_scratch()
def repeated_paths(
    docs: DataFrame, window_words: int = WINDOW_WORDS, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Find occurrences of nonbranching paths also present in a document with a smaller ``doc_id``.

    The ``n_edges`` windows from word ``start`` of ``doc_id`` equal those from word ``source_start``
    of ``source_id``. If a window repeats within a document, only its first occurrence is returned.
    """
    texts = select_canonical_texts(docs)
    exchange = Exchange(texts, chunk_bytes)
    edges = exchange.scatter(texts, partial(_pack_edges, exchange, window_words))
    steps = exchange.gather(edges, partial(_resolve_edge_sources, exchange))
    candidates = _compact(
        stage(exchange.gather(steps, _merge_into_paths, _PATH_SCHEMA), "walks")
    )
    return stage(
        _verify_paths(candidates, texts, window_words), "repeated-paths", lasting=True
    )


def _pack_edges(exchange: Exchange, window_words: int, chunk: pa.RecordBatch) -> list:
    """Pack each document's distinct edges for the shuffle.

    Duplicates within a chunk are grouped under a salted key, and only the first occurrence is also
    sent under the global key. This prevents bucket skew from very common passages.
    """
    doc_ids = chunk["doc_id"].to_numpy()
    hashed_words, n_words = word_hashes(utf8_bytes(chunk["text"]))
    n_edges = np.maximum(n_words - window_words + 1, 0)
    edge = window_hashes(hashed_words, window_words)[ranges(n_edges, offsets(n_words))]
    doc_id = np.repeat(doc_ids, n_edges)
    start = ranges(n_edges)

    duplicates = find_duplicate_rows(edge)
    is_first = run_starts(edge[duplicates])
    is_new_document = run_starts(edge[duplicates], doc_id[duplicates])
    global_rows = np.delete(np.arange(len(edge)), duplicates[~is_first])
    local_rows = duplicates[is_new_document]
    rows = np.concatenate([global_rows, local_rows])
    keys = np.concatenate([edge[global_rows], edge[local_rows] ^ chunk_salt(doc_ids)])
    return exchange.pack(keys, keys, doc_id[rows], start[rows])


def _resolve_edge_sources(
    exchange: Exchange, edge: np.ndarray, doc_id: np.ndarray, start: np.ndarray
) -> list:
    """Pack the edges repeated in later documents with their source coordinates, keyed by document."""
    duplicates = find_duplicate_rows(edge, doc_id, start)
    sources = duplicates[run_start_indices(run_starts(edge[duplicates]))]
    is_later = doc_id[duplicates] > doc_id[sources]
    duplicates = duplicates[is_later]
    sources = sources[is_later]
    return exchange.pack(
        doc_id[duplicates],
        doc_id[duplicates],
        start[duplicates],
        doc_id[sources],
        start[sources],
    )


def _merge_into_paths(*steps: np.ndarray) -> list[np.ndarray]:
    order = np.lexsort((steps[1], steps[0]))
    doc_id, start, source_id, source_start = (column[order] for column in steps)
    row = np.arange(len(order))
    first_rows = np.flatnonzero(
        run_starts(
            doc_id,
            start - row,
            source_id,
            source_start - row,
            source_start // MAX_PATH_EDGES,
        )
    )
    n_edges = np.diff(first_rows, append=len(order))
    return [
        doc_id[first_rows],
        start[first_rows],
        n_edges,
        source_id[first_rows],
        source_start[first_rows],
    ]


def _compact(walks: DataFrame) -> DataFrame:
    """Split walks at branch nodes into nonbranching paths."""
    walks = walks.withColumn("stretch", expr(f"source_start div {MAX_PATH_EDGES}"))
    entry_node = col("source_start")
    exit_node = col("source_start") + col("n_edges")
    branch_nodes = (
        walks.select(
            "source_id", "stretch", explode(array(entry_node, exit_node)).alias("node")
        )
        .groupBy("source_id", "stretch")
        .agg(sort_array(collect_set("node")).alias("nodes"))
    )
    walks_with_nodes = walks.join(
        stage(branch_nodes, "branch-nodes"), ["source_id", "stretch"]
    ).withColumn(
        "nodes", F.filter("nodes", lambda node: node.between(entry_node, exit_node))
    )
    starts, ends = (
        F.slice("nodes", offset + 1, size("nodes") - 1) for offset in (0, 1)
    )
    return walks_with_nodes.select(
        "*", inline(arrays_zip(starts, ends)).alias("first", "last")
    ).select(
        "doc_id",
        (col("start") + col("first") - entry_node).alias("start"),
        (col("last") - col("first")).alias("n_edges"),
        "source_id",
        col("first").alias("source_start"),
    )


def _verify_paths(
    candidates: DataFrame, texts: DataFrame, window_words: int
) -> DataFrame:
    """Keep the candidate paths whose words have the same 128-bit digest as their source."""

    def compute_digests(chunk: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text, paths in _iter_docs_with_paths(chunk):
            words = text.split()
            for start, n_edges, *source in paths:
                passage = b" ".join(words[start : start + n_edges + window_words - 1])
                yield doc_id, start, n_edges, *source, xxhash.xxh3_128_digest(passage)

    source_paths = candidates.withColumns(
        {"doc_id": col("source_id"), "start": col("source_start")}
    )
    docs_with_paths = texts.join(
        _group_paths_by_document(
            candidates.union(source_paths.distinct()), _PATH_COLUMNS
        ),
        "doc_id",
    )
    schema = f"{_PATH_SCHEMA}, digest binary"
    digests = stage(
        map_chunks(docs_with_paths, lambda chunk: zip(*compute_digests(chunk)), schema),
        "path-digests",
    )
    is_source = col("doc_id") == col("source_id")
    verified = digests.filter(~is_source).join(
        digests.filter(is_source), ["source_id", "digest"], "semi"
    )
    return verified.select("doc_id", *_PATH_COLUMNS)


def _group_paths_by_document(paths: DataFrame, columns: list[str]) -> DataFrame:
    return paths.groupBy("doc_id").agg(collect_list(array(*columns)).alias("paths"))


def _iter_docs_with_paths(
    chunk: pa.RecordBatch,
) -> Iterator[tuple[int, bytes, list | None]]:
    return zip(
        chunk["doc_id"].to_pylist(),
        utf8_bytes(chunk["text"]),
        chunk["paths"].to_pylist(),
    )


def _repeated_word_mask(
    text: bytes, paths: list[list[int]], window_words: int
) -> np.ndarray:
    """Return a mask of the words covered by any occurrence of the paths' edges in the document."""
    hashed_words, _ = word_hashes([text])
    edges = window_hashes(hashed_words, window_words)
    starts, n_edges = np.array(paths).T
    starts = np.flatnonzero(
        np.isin(edges, edges[coverage_mask(starts, starts + n_edges, len(edges))])
    )
    return coverage_mask(starts, starts + window_words, len(hashed_words))
