"""Detect benchmark items in documents, even when they are reformatted or slightly edited.

Texts are split into five-word shingles, lowercased and stripped of punctuation. Shingles are
weighted by length, since long words are rarer and more informative. Each item is compared with
sliding windows of the same number of shingles in three steps:

1. The window's SimHash fingerprint is updated incrementally with running sums.
2. Item fingerprints are indexed by blocks of bits. Within the Hamming radius, some block differs in
   at most ``radius // N_BLOCKS`` bits, and each block is indexed under all such bit flips. The lookup
   thus finds every fingerprint within the radius (Norouzi, Punjani and Fleet, 2012).
3. Candidates are verified with the exact weighted Jaccard similarity of their shingles.

Text spans are pruned if too few of their shingles occur in any item of that size for a window to
pass verification. Pruning adds no false negatives and limits clean text to one lookup per word.

A partial item can be at any distance from the full item's fingerprint, as can a short item with one
edit, which changes five shingles. So every shared shingle is also used to align its item with the
text for a word-by-word comparison. Such an *aligned* window matches if it contains a long run of
the item's words, or most of them in order. Everything runs in the JVM.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_min,
    array_repeat,
    array_union,
    arrays_zip,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from motionlake.common.frames import compute_once
from motionlake.common.joins import broadcast_if_small
from motionlake.common.workspace import freeing_scratch
from motionlake.functions.columns import sum_columns
from motionlake.llm.corpus import drop_null_ids, stage, select_texts

SHINGLE_WORDS = 5
N_BLOCKS = 7
BLOCK_BITS = 9
# At the minimum similarity, fingerprints differ in about 15 +/- 3 of their 63 bits.
MIN_SIMILARITY = 0.6
RADIUS = 20
# This many consecutive words of an item count as contamination, regardless of the item's length.
RUN_WORDS = 13
# So does this fraction of its words in order, unless they are few enough to be a common phrase.
MIN_CONTAINMENT = 0.6
MIN_CONTAINED_WORDS = 2 * SHINGLE_WORDS - 1
# Broadcast threshold for the benchmark's shingle hashes. Larger benchmarks use a shuffle join.
MAX_BROADCAST_SHINGLES = 4_000_000
_TEXT_KEY = ["doc_id", "wording"]
_ITEM_KEY = ["item_id", "item_wording"]
_SPAN_KEY = [*_TEXT_KEY, "size", "first"]
_EPSILON = 1e-9
_JoinHint = Callable[[DataFrame], DataFrame]


@freeing_scratch()
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = RADIUS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``start`` and ``similarity`` per matching document and item.

    A window matches if it is within the radius and reaches ``min_similarity``, if it contains
    ``RUN_WORDS`` consecutive item words, or if it is aligned and contains ``min_containment`` of
    the item's words in order (at least ``MIN_CONTAINED_WORDS``). The defaults thus tolerate one word
    substitution, insertion or deletion in items of 10 or more words, and two in items of 15 or more.

    ``similarity`` is always measured against the whole item, so it can be below ``min_similarity``.
    ``start`` is the word offset of the most similar matching window, or the earliest in a
    tie. Windows may extend past either end of a text, which detects truncated items. Only
    ``item_id`` and ``text`` are read from the benchmark. Items with a null id or fewer words than a
    shingle never match, and duplicate items or documents count once. A ``doc_id`` with several
    texts gets the matches from all of them.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    items = stage(_prepare_items(benchmark), "benchmark-items")
    rows = select_texts(docs).withColumn("wording", xxhash64("text"))
    can_broadcast = (items.agg(F.sum("size")).first()[0] or 0) <= MAX_BROADCAST_SHINGLES
    join_hint = broadcast if can_broadcast else lambda df: df
    hits = stage(_shared_shingles(rows, items, join_hint), "shared-shingles")

    spans = _candidate_spans(rows, hits, items, min_similarity, join_hint)
    spans = stage(spans, "stretches")
    fingerprints = items.select("item_id", "size", "item_fingerprint")
    candidates = join_within_radius(_window_fingerprints(spans), fingerprints, radius)
    matches = _verify_candidates(candidates, spans, items).filter(
        col("similarity") >= min_similarity
    )

    aligned = _aligned_windows(rows, hits, items, join_hint)
    matches = matches.unionByName(_verify_aligned(aligned, min_containment))
    best_matches = matches.groupBy("doc_id", "item_id").agg(
        min_by("start", struct(-col("similarity"), "start")).alias("start"),
        F.max("similarity").alias("similarity"),
    )
    return stage(best_matches, "contamination", lasting=True)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **kwargs: float
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    contaminated_ids = find_contamination(docs, benchmark, **kwargs).select("doc_id")
    return drop_null_ids(docs).join(
        broadcast_if_small(contaminated_ids), "doc_id", "anti"
    )


def join_within_radius(windows: DataFrame, items: DataFrame, radius: int) -> DataFrame:
    """Join on ``size`` where ``fingerprint`` is within the Hamming radius of ``item_fingerprint``.

    A pair is returned once per matching block.
    """

    def explode_blocks(fingerprint: str) -> Column:
        shifted = [
            shiftright(fingerprint, block * BLOCK_BITS) for block in range(N_BLOCKS)
        ]
        values = array(*[bits.bitwiseAND(2**BLOCK_BITS - 1) for bits in shifted])
        return posexplode(values).alias("block", "bits")

    flip_masks = [
        mask for mask in range(2**BLOCK_BITS) if mask.bit_count() <= radius // N_BLOCKS
    ]
    index = items.select("*", explode_blocks("item_fingerprint"))
    index = index.withColumn("flip", explode(lit(flip_masks)))
    index = index.withColumn("bits", col("bits").bitwiseXOR(col("flip"))).drop("flip")
    hamming_distance = bit_count(col("fingerprint").bitwiseXOR(col("item_fingerprint")))
    return (
        windows.select("*", explode_blocks("fingerprint"))
        .join(broadcast_if_small(index), ["size", "block", "bits"])
        .filter(hamming_distance <= radius)
        .drop("block", "bits")
    )


def _prepare_items(benchmark: DataFrame) -> DataFrame:
    """Compute each item's shingle count, fingerprint, ``item_words`` and distinct ``shingles``."""
    rows = benchmark.filter(col("item_id").isNotNull()).select(
        "item_id", _tokenize().alias("words")
    )
    tokenized = rows.distinct().withColumn("item_wording", xxhash64("words"))
    rows = tokenized.select(*_ITEM_KEY, explode(_shingles(col("words"))).alias("parts"))
    rows = rows.withColumn("shingle", _shingle_text(col("parts")))
    rows = rows.withColumns(
        {"hash": xxhash64("shingle"), "weight": _weight(col("shingle"))}
    )
    items = rows.groupBy(*_ITEM_KEY).agg(
        F.count("*").cast("int").alias("size"),
        _simhash(lambda bit: F.sum(_simhash_vote("hash", "weight", bit))).alias(
            "item_fingerprint"
        ),
        collect_set("shingle").alias("shingles"),
    )
    return items.join(tokenized.withColumnRenamed("words", "item_words"), _ITEM_KEY)


def _shared_shingles(
    rows: DataFrame, items: DataFrame, join_hint: _JoinHint
) -> DataFrame:
    """Return the ``position`` and ``hash`` of each document shingle that also occurs in an item."""
    item_hashes = (
        _shingle_hashes(items, _ITEM_KEY, "item_words").select("hash").distinct()
    )
    doc_hashes = _shingle_hashes(
        rows.select(*_TEXT_KEY, _tokenize().alias("words")), _TEXT_KEY, "words"
    )
    return doc_hashes.join(join_hint(item_hashes), "hash", "semi")


def _shingle_hashes(rows: DataFrame, keys: list[str], words: str) -> DataFrame:
    rows = rows.select(
        *keys, posexplode(_shingles(col(words))).alias("position", "parts")
    )
    return rows.select(*keys, "position", xxhash64("parts").alias("hash"))


def _candidate_spans(
    rows: DataFrame,
    hits: DataFrame,
    items: DataFrame,
    min_similarity: float,
    join_hint: _JoinHint,
) -> DataFrame:
    """Return the ``shingles`` of each span (``size`` windows from word ``first``) that could match.

    The fraction of an item's weight that a window contains is an upper bound on their similarity.
    """
    weights = items.select(
        "size", _total_weight(col("shingles")).alias("total"), "shingles"
    )
    weights = weights.withColumn("shingle", explode("shingles"))
    weights = weights.groupBy("size", xxhash64(split("shingle", " ")).alias("hash"))
    weights = weights.agg(F.max(_weight(col("shingle")) / col("total")).alias("share"))

    span_start = col("position") - col("position") % col("size")
    candidates = (
        hits.join(join_hint(weights), "hash")
        .withColumn("first", explode(array(span_start, span_start - col("size"))))
        .groupBy(*_SPAN_KEY)
        .agg(F.sum("share").alias("share"))
        .filter(col("share") >= min_similarity - _EPSILON)
        .groupBy(*_TEXT_KEY)
        .agg(collect_list(struct("size", "first")).alias("stretches"))
    )

    def shingle_at(position: Column) -> Column:
        parts = [get("words", position + offset) for offset in range(SHINGLE_WORDS)]
        return when(
            parts[0].isNotNull() & parts[-1].isNotNull(), concat_ws(" ", *parts)
        )

    def with_shingles(span: Column) -> Column:
        positions = sequence(span["first"], span["first"] + 2 * span["size"] - 2)
        return span.withField("shingles", transform(positions, shingle_at))

    candidate_docs = _with_words(stage(candidates, "promising-stretches"), rows)
    return candidate_docs.select(
        *_TEXT_KEY, inline(transform("stretches", with_shingles))
    )


def _with_words(candidates: DataFrame, rows: DataFrame) -> DataFrame:
    """Add the tokenized text as ``words``, keeping one row per candidate."""
    # If the candidate ids are small enough to broadcast, all other texts avoid the shuffle.
    candidate_docs = rows.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "semi"
    )
    candidate_docs = candidate_docs.join(candidates, _TEXT_KEY).dropDuplicates(
        _TEXT_KEY
    )
    return compute_once(candidate_docs, words=_tokenize())


def _window_fingerprints(spans: DataFrame) -> DataFrame:
    """Compute the ``fingerprint`` of each window, where ``skip`` is its shingle offset in the span."""

    def slide_window(entering: Column, i: Column) -> Column:
        leaving = get("shingles", i - col("size"))
        return struct(
            (i - col("size") + 1).alias("skip"),
            xxhash64(entering).alias("new_hash"),
            _weight(entering).alias("new_weight"),
            xxhash64(leaving).alias("old_hash"),
            _weight(leaving).alias("old_weight"),
        )

    def sum_votes(bit: int) -> Column:
        delta = _simhash_vote("new_hash", "new_weight", bit) - _simhash_vote(
            "old_hash", "old_weight", bit
        )
        return F.sum(delta).over(running_frame)

    running_frame = (
        Window.partitionBy(*_SPAN_KEY)
        .orderBy("skip")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.repartition(*_SPAN_KEY)
        .select(*_SPAN_KEY, inline(transform("shingles", slide_window)))
        .select(*_SPAN_KEY, "skip", _simhash(sum_votes).alias("fingerprint"))
        .filter(col("skip") >= 0)
    )


def _verify_candidates(
    candidates: DataFrame, spans: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute the weighted Jaccard similarity between each candidate window and its item."""

    def score_window(offset: Column) -> Column:
        window = F.slice("shingles", offset + 1, "size")
        intersection = array_intersect(window, "wanted")
        union = array_union(window, "wanted")
        start = greatest(col("first") + offset, lit(0)).cast("long")
        similarity = _total_weight(intersection) / _total_weight(union)
        return struct(start.alias("start"), similarity.alias("similarity"))

    item_keys = ["item_id", "item_fingerprint"]
    return (
        candidates.groupBy(*_SPAN_KEY, *item_keys)
        .agg(collect_set("skip").alias("skips"))
        .join(spans, _SPAN_KEY)
        .join(items.withColumnRenamed("shingles", "wanted"), [*item_keys, "size"])
        .select("doc_id", "item_id", inline(transform("skips", score_window)))
    )


def _aligned_windows(
    rows: DataFrame, hits: DataFrame, items: DataFrame, join_hint: _JoinHint
) -> DataFrame:
    """Align items on shared shingles and return each ``window`` of words, starting at ``first``.

    If the item starts before the text does, the window is left-padded with nulls.
    """
    sized_items = items.withColumn("n_words", size("item_words"))
    item_hashes = _shingle_hashes(sized_items, [*_ITEM_KEY, "n_words"], "item_words")
    item_hashes = item_hashes.withColumnRenamed("position", "offset")
    alignment = struct(
        *_ITEM_KEY, "n_words", (col("position") - col("offset")).alias("first")
    )
    alignments = hits.join(join_hint(item_hashes), "hash").groupBy(*_TEXT_KEY)
    alignments = stage(
        alignments.agg(collect_set(alignment).alias("places")), "alignments"
    )

    n_padding = greatest(-col("first"), lit(0))
    overlap = F.slice("words", col("first") + n_padding + 1, col("n_words") - n_padding)
    window = concat(array_repeat(lit(None).cast("string"), n_padding), overlap)
    return (
        _with_words(alignments, rows)
        .select("doc_id", "words", inline("places"))
        .select("doc_id", *_ITEM_KEY, "first", window.alias("window"))
        .join(items, _ITEM_KEY)
    )


def _verify_aligned(aligned: DataFrame, min_containment: float) -> DataFrame:
    """Return the matching aligned windows with their weighted Jaccard similarity to the item."""
    match_flags = zip_with(
        "window", "item_words", lambda a, b: when(a == b, "=").otherwise("x")
    )
    has_run = array_join(match_flags, "").contains("=" * RUN_WORDS)
    n_words = size("item_words")
    min_words = greatest(n_words * min_containment - _EPSILON, lit(MIN_CONTAINED_WORDS))
    upper_bound = n_words - size(array_except("item_words", "window"))
    lcs_length = when(
        upper_bound >= min_words, _lcs_length(col("window"), col("item_words"))
    )
    matches = aligned.filter(has_run | (lcs_length >= min_words))

    doc_shingles = transform(_shingles(array_compact("window")), _shingle_text)
    intersection = array_intersect(doc_shingles, "shingles")
    union = array_union(doc_shingles, "shingles")
    return matches.select(
        "doc_id",
        "item_id",
        greatest("first", lit(0)).cast("long").alias("start"),
        (_total_weight(intersection) / _total_weight(union)).alias("similarity"),
    )


def _lcs_length(window: Column, item_words: Column) -> Column:
    """Return the length of the longest common subsequence (Hunt and Szymanski, 1977).

    ``ends[n]`` is the length of the shortest window prefix that contains ``n`` item words in order.
    """

    def find_positions(word: Column) -> Column:
        return array_compact(transform(window, lambda x, i: when(x == word, i + 1)))

    def update_ends(ends: Column, positions: Column) -> Column:
        def next_end(end: Column, n: Column) -> Column:
            return least(
                get(ends, n + 1), array_min(F.filter(positions, lambda pos: pos > end))
            )

        return concat(array(lit(0)), array_compact(transform(ends, next_end)))

    initial_ends = array(lit(0)).cast("array<int>")
    return (
        size(
            aggregate(transform(item_words, find_positions), initial_ends, update_ends)
        )
        - 1
    )


def _tokenize() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[a-z\p{L}\p{M}\p{N}]+"), 0)


def _shingles(words: Column) -> Column:
    """Return each word n-gram as a struct, which hashes the same as an array of those words."""
    count = greatest(size(words) - (SHINGLE_WORDS - 1), lit(0))
    return arrays_zip(
        *[F.slice(words, offset + 1, count) for offset in range(SHINGLE_WORDS)]
    )


def _shingle_text(parts: Column) -> Column:
    return concat_ws(" ", *[parts[str(i)] for i in range(SHINGLE_WORDS)])


def _weight(shingle: Column) -> Column:
    return coalesce(length(shingle), lit(0))


def _total_weight(shingles: Column) -> Column:
    return aggregate(shingles, lit(0).cast("long"), lambda total, x: total + _weight(x))


def _simhash_vote(hash_column: str, weight_column: str, bit: int) -> Column:
    return expr(f"(2 * getbit({hash_column}, {bit}) - 1) * {weight_column}")


def _simhash(sum_votes: Callable[[int], Column]) -> Column:
    bits = range(N_BLOCKS * BLOCK_BITS)
    return sum_columns(
        [shiftleft((sum_votes(bit) > 0).cast("long"), bit) for bit in bits]
    )
