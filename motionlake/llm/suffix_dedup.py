"""Find and remove long repeated byte strings with a sparse, enhanced suffix array.

Sorting every suffix would take many times the size of the corpus, so only the suffixes at *anchors*
are sorted. There is about one anchor per ``min_bytes / 3`` bytes, chosen so that all occurrences of
a repeat are anchored at the same relative offset. Each anchor carries enough context on both sides
to cover its windows. Spark buckets the suffixes by prefix and sorts them. A stack-based scan of
each bucket then traverses the LCP interval tree and reports the maximal repeats with all their
occurrences. Hashes only select candidates; matching compares the actual bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    min_by,
    sequence,
    sha1,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from motionlake.common.joins import KeyedAggregate
from motionlake.common.workspace import freeing_scratch
from motionlake.functions.columns import any_of, let
from motionlake.llm.arrays import coverage_mask, run_starts
from motionlake.llm.corpus import (
    select_canonical_texts,
    arrow_schema,
    as_batch,
    map_chunks,
    stage,
    utf8_bytes,
)
from motionlake.llm.suffix_array import find_anchors, maximal_repeats, seed_bytes

MIN_BYTES = 400
# A bucket with more distinct suffixes than this is split before it is scanned.
BUCKET_SIZE = 1_024
_SPLIT_FACTOR = 7
_ROWS_PER_BATCH = 2**14
_ANCHOR_COLUMNS = ["start", "size", "offset", "n_copies", "bucket"]


class _Suffix(NamedTuple):
    bucket: int
    context_id: bytes
    is_shared: bool
    before: bytes
    after: bytes


Repeats = Iterator[tuple[int, int, list[int]]]


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` bytes.

    A byte is removed if it is in a substring of ``min_bytes`` that also occurs elsewhere, in the
    same document or another, so no occurrence is retained. ``n_spans`` counts the contiguous removed
    spans. ``kept`` is binary because a span boundary may fall inside a multibyte character.
    """

    def deduplicate_chunk(chunk: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text, spans in zip(
            chunk["doc_id"], utf8_bytes(chunk["text"]), chunk["spans"]
        ):
            kept_bytes, n_spans = text, 0
            if spans.is_valid:
                is_removed = coverage_mask(
                    *map(np.asarray, spans.values.flatten()), len(text)
                )
                kept_bytes = np.frombuffer(text, np.uint8)[~is_removed].tobytes()
                n_spans = np.count_nonzero(is_removed & run_starts(is_removed))
            yield doc_id.as_py(), len(text), len(text) - len(
                kept_bytes
            ), n_spans, kept_bytes

    spans = repeated_ranges(docs, min_bytes, bucket_size).groupBy("doc_id")
    spans = spans.agg(collect_list(struct("start", "end")).alias("spans"))
    docs_with_spans = select_canonical_texts(docs).join(spans, "doc_id", "left")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return map_chunks(
        docs_with_spans, lambda chunk: zip(*deduplicate_chunk(chunk)), schema
    )


@freeing_scratch()
def repeated_ranges(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` of overlapping byte ranges covering all repeats."""

    def get_max_extents(suffixes: list[_Suffix], repeats: Repeats) -> Iterator[tuple]:
        max_extents = {}
        for left_len, right_len, suffix_indices in repeats:
            for row in suffix_indices:
                current = max_extents.get(suffixes[row].context_id, (0, 0))
                max_extents[suffixes[row].context_id] = max(current[0], left_len), max(
                    current[1], right_len
                )
        return ((context_id, *extent) for context_id, extent in max_extents.items())

    contexts = _bucketed_contexts(docs, min_bytes, bucket_size)
    schema = "context_id binary, left long, right long"
    extents = stage(
        _scan(contexts, min_bytes, get_max_extents, schema), "repeat-reaches"
    )
    anchor = col("start") + col("offset")
    last_anchor = anchor + (col("n_copies") - 1) * col("period")
    bounds = {"start": anchor - col("left"), "end": last_anchor + col("right")}
    ranges = (
        contexts.join(extents, "context_id")
        .withColumns(bounds)
        .select("doc_id", *bounds)
    )
    return stage(ranges, "repeated-ranges", lasting=True)


@freeing_scratch()
def repeat_groups(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return ``repeat_id``, ``n_bytes``, ``doc_id`` and ``start`` per maximal repeat occurrence.

    A repeat longer than one context is merged from pieces with the same occurrences. As a result,
    if a long substring of it has additional occurrences, the repeat is reported as that substring
    and the overlapping parts around it.
    """

    def extract_pieces(suffixes: list[_Suffix], repeats: Repeats) -> Iterator[tuple]:
        for left_len, right_len, suffix_indices in repeats:
            *_, before, after = suffixes[suffix_indices[0]]
            digest = xxhash.xxh3_128_hexdigest(
                before[len(before) - left_len :] + after[:right_len]
            )
            yield from {
                (suffixes[row].context_id, left_len, digest, left_len + right_len)
                for row in suffix_indices
            }

    contexts = _bucketed_contexts(docs, min_bytes, bucket_size)
    schema = "context_id binary, left long, repeat_id string, n_bytes long"
    matches = stage(_scan(contexts, min_bytes, extract_pieces, schema), "repeat-pieces")
    first_start = col("start") + col("offset") - col("left")
    starts = sequence(
        first_start, first_start + (col("n_copies") - 1) * col("period"), "period"
    )
    pieces = contexts.join(matches, "context_id").select(
        "repeat_id", "n_bytes", "doc_id", explode(starts).alias("start")
    )
    return stage(
        _merge_overlapping_pieces(stage(pieces.distinct(), "occurrences")),
        "repeat-groups",
        lasting=True,
    )


def _bucketed_contexts(docs: DataFrame, min_bytes: int, bucket_size: int) -> DataFrame:
    """Return the context of each anchor in a non-singleton bucket, splitting oversized buckets."""
    texts = select_canonical_texts(docs)
    anchors = stage(_compute_anchors(texts, min_bytes), "anchors")
    shared_buckets = (
        anchors.groupBy("bucket").agg(F.sum("n_copies").alias("n")).filter("n > 1")
    )
    candidates = anchors.join(
        stage(shared_buckets.select("bucket"), "shared-buckets"), "bucket", "semi"
    )
    contexts = _extract_contexts(texts, candidates, min_bytes)
    bounded_contexts = []
    n_windows = min_bytes - seed_bytes(min_bytes) + 1
    while True:
        digest = sha1(
            concat(col("offset").cast("string").cast("binary"), lit(b":"), "text")
        )
        contexts = stage(contexts.withColumn("context_id", unhex(digest)), "contexts")
        sizes = contexts.groupBy("bucket").agg(count_distinct("context_id").alias("n"))
        oversized = KeyedAggregate(
            sizes.filter(col("n") > bucket_size).drop("n"), ["bucket"]
        )
        if not oversized.size or n_windows == 1:
            return reduce(DataFrame.unionByName, bounded_contexts, contexts)
        bounded_contexts.append(oversized.join_to(contexts, col("doc_id"), "anti"))
        n_windows = -(-n_windows // _SPLIT_FACTOR)
        contexts = _split_contexts(
            oversized.join_to(contexts, col("doc_id"), "semi"), min_bytes, n_windows
        )


def _compute_anchors(texts: DataFrame, min_bytes: int) -> DataFrame:
    def find_chunk_anchors(chunk: pa.RecordBatch) -> list[np.ndarray]:
        doc_anchors = [
            (doc_id, anchors)
            for doc_id, text in zip(
                chunk["doc_id"].to_pylist(), utf8_bytes(chunk["text"])
            )
            for anchors in find_anchors(text, min_bytes)
        ]
        if not doc_anchors:
            return []
        doc_ids, anchor_arrays = zip(*doc_anchors)
        return [
            np.repeat(doc_ids, [anchors.shape[1] for anchors in anchor_arrays]),
            *np.hstack(anchor_arrays),
        ]

    return map_chunks(
        texts,
        find_chunk_anchors,
        ", ".join(f"{name} long" for name in ["doc_id", *_ANCHOR_COLUMNS]),
    )


def _extract_contexts(
    texts: DataFrame, anchors: DataFrame, min_bytes: int
) -> DataFrame:
    def attach_context(text: Column, anchor: Column) -> Column:
        return anchor.withField(
            "text", substring(text, anchor["start"] + 1, anchor["size"])
        )

    def build_contexts(text: Column) -> Column:
        return transform("anchors", partial(attach_context, text))

    anchors_by_doc = anchors.groupBy("doc_id").agg(
        collect_list(struct(*_ANCHOR_COLUMNS)).alias("anchors")
    )
    return (
        texts.join(anchors_by_doc, "doc_id")
        .select("doc_id", inline(let(col("text").cast("binary"), build_contexts)))
        .withColumn("period", col("size") - min_bytes + 1)
        .drop("size")
    )


def _split_contexts(contexts: DataFrame, min_bytes: int, n_windows: int) -> DataFrame:
    """Split contexts into parts of ``n_windows`` windows, bucketed by the windows' shared bytes.

    A passage that occurs in many documents skews the buckets at both of its ends. After splitting,
    parts inside the passage are identical and count once, while parts extending past it spread
    across buckets. Single-window parts share a bucket only with their duplicates, so splitting
    always terminates.
    """
    max_offset = col("offset")
    min_offset = max_offset - (length("text") - min_bytes)
    lower_bounds = sequence(
        min_offset - min_offset % n_windows, max_offset, lit(n_windows).cast("long")
    )
    low = col("low")
    part_min = greatest(low, min_offset)
    part_max = least(low + n_windows - 1, max_offset)
    shared_bytes = substring("text", max_offset - low + 1, min_bytes - n_windows + 1)
    part_columns = {
        "bucket": xxhash64("bucket", low, shared_bytes),
        "start": col("start") + max_offset - part_max,
        "offset": part_max,
        "text": substring(
            "text", max_offset - part_max + 1, part_max - part_min + min_bytes
        ),
    }
    return (
        contexts.withColumn("low", explode(lower_bounds))
        .withColumns(part_columns)
        .drop("low")
    )


def _scan(
    contexts: DataFrame,
    min_bytes: int,
    emit_rows: Callable[[list[_Suffix], Repeats], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Sort the distinct suffixes and pass each bucket's maximal repeats to ``emit_rows``."""
    output_schema = arrow_schema(schema)

    def scan_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, bucket in groupby(
            map(_Suffix._make, rows), lambda suffix: suffix.bucket
        ):
            # Two copies of a duplicated context are enough to represent all its occurrences.
            suffixes = [
                suffix for suffix in bucket for _ in range(1 + suffix.is_shared)
            ]
            right_contexts = [x.after for x in suffixes]
            left_contexts = [x.before[::-1] for x in suffixes]
            yield from emit_rows(
                suffixes, maximal_repeats(right_contexts, left_contexts, min_bytes)
            )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = scan_buckets(batches)
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield as_batch(zip(*rows), output_schema)

    location_differs = [F.min(name) != F.max(name) for name in ("doc_id", "start")]
    is_shared = any_of([*location_differs, F.max("n_copies") > 1])
    suffixes = (
        contexts.groupBy("bucket", "context_id", "offset", "text")
        .agg(is_shared.alias("is_shared"))
        .withColumn("before", substring("text", 1, col("offset")))
        .withColumn("after", substring("text", col("offset") + 1, min_bytes))
        .select(*_Suffix._fields)
    )
    sorted_suffixes = suffixes.repartition("bucket").sortWithinPartitions(
        "bucket", "after"
    )
    return sorted_suffixes.mapInArrow(scan_partition, schema)


def _merge_overlapping_pieces(pieces: DataFrame) -> DataFrame:
    """Merge pieces that overlap at the same relative offset in all their occurrences."""
    first_starts = pieces.groupBy("repeat_id").agg(F.min("start").alias("first"))
    layouts = (
        pieces.join(stage(first_starts, "first-starts"), "repeat_id")
        .groupBy("repeat_id", "first", (col("first") + col("n_bytes")).alias("end"))
        .agg(bit_xor(xxhash64("doc_id", col("start") - col("first"))).alias("layout"))
    )
    layout_window = Window.partitionBy("layout").orderBy("first", "end")
    prev_max_end = F.max("end").over(
        layout_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    repeats = (
        layouts.withColumn("is_apart", col("first") > prev_max_end)
        .withColumn("number", count_if("is_apart").over(layout_window))
        .groupBy("layout", "number")
        .agg(
            min_by("repeat_id", struct("first", "end")).alias("repeat_id"),
            (F.max("end") - F.min("first")).alias("n_bytes"),
        )
    )
    return stage(repeats, "repeats").join(pieces.drop("n_bytes"), "repeat_id")
