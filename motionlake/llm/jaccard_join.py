"""Group near-duplicate documents with an exact Jaccard self-join on their word shingles.

Exact duplicates are collapsed before the join. ``segment_index`` then finds, for each remaining
shingle set, the posting lists that contain all its matches. Candidate pairs are never materialized,
because one near-duplicate group may be a third of the corpus. Instead, they are verified in *tiles*
of at most two blocks of documents, in two passes:

1. Each set is assigned a leader, the most typical set in its posting lists. Sets are compared with
   their leader and with the rest of their block. This links nearly everything at linear cost.
2. If a posting list still pairs sets that are neither linked nor compared, their blocks are compared.

Grouping only needs enough links to connect each component. ``similar_pairs`` verifies every tile
and returns all links.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from motionlake.common.joins import KeyedAggregate
from motionlake.common.workspace import freeing_scratch
from motionlake.llm.arrays import offsets
from motionlake.llm.components import connected_components, relabel
from motionlake.llm.corpus import (
    select_canonical_texts,
    deduplicate_by_id,
    stage,
    utf8_bytes,
)
from motionlake.llm.exchange import Exchange
from motionlake.llm.segment_index import (
    SimilarityConfig,
    plan_probes,
    prefilter_candidates,
)

CHUNK_BYTES = 4 * 2**20
BLOCK_SHINGLES = 2**17
# Every set counts as at least this many shingles, which also bounds the documents per block.
_MIN_SET_WEIGHT = 2**7
_LINKS_SCHEMA = "doc_id long, other_id long, similarity double"


class SimilarPairs(NamedTuple):
    """Full join result, with exact duplicates represented by their first occurrence.

    ``members`` maps each ``doc_id`` to the ``original_id`` of that occurrence. ``links`` has one row
    per similar pair of originals: ``doc_id``, a greater ``other_id`` and their ``similarity``.
    """

    members: DataFrame
    links: DataFrame


@freeing_scratch()
def near_duplicate_groups(
    docs: DataFrame,
    scheme: SimilarityConfig = SimilarityConfig(),
    chunk_bytes: int = CHUNK_BYTES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the group's smallest ``doc_id``.

    A document's set is its distinct shingles after ASCII lowercasing, or a single shingle of all its
    words if there are too few. A text without words has an empty set and matches nothing, not even
    its exact duplicates. ``chunk_bytes`` and ``block_shingles`` bound per-task memory and don't
    affect the result.
    """
    digests, originals, shingle_sets = _distinct_sets(docs, scheme, chunk_bytes)
    labels = originals.join(shingle_sets.select("doc_id", "n_shingles"), "doc_id")
    labels = labels.select("digest", "n_shingles", col("doc_id").alias("label"))
    candidates = shingle_sets.filter(col("open_seats") > 0)
    for components in _find_components(candidates, scheme, chunk_bytes, block_shingles):
        labels = relabel(labels, "label", components)

    component_id = when(col("n_shingles") > 0, col("label")).otherwise(col("doc_id"))
    groups = digests.join(stage(labels, "labels"), "digest")
    groups = groups.select("doc_id", "n_shingles", component_id.alias("component_id"))
    return stage(groups, "near-duplicates", lasting=True)


def drop_near_duplicates(
    docs: DataFrame, scheme: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all columns, for the smallest ``doc_id`` in each near-duplicate group."""
    groups = near_duplicate_groups(docs, scheme)
    representatives = groups.filter(col("doc_id") == col("component_id"))
    return deduplicate_by_id(docs).join(representatives, "doc_id", "semi")


@freeing_scratch()
def similar_pairs(
    docs: DataFrame,
    scheme: SimilarityConfig = SimilarityConfig(),
    chunk_bytes: int = CHUNK_BYTES,
    block_shingles: int = BLOCK_SHINGLES,
) -> SimilarPairs:
    """Return every link underlying ``near_duplicate_groups``, with its exact Jaccard similarity.

    Exact duplicates add no links, but n distinct, mutually similar texts produce n (n - 1) / 2, so
    use ``near_duplicate_groups`` to deduplicate. A text without words is its own original.
    """
    digests, originals, shingle_sets = _distinct_sets(docs, scheme, chunk_bytes)
    non_empty = originals.join(
        shingle_sets.filter(col("n_shingles") > 0), "doc_id", "semi"
    )
    non_empty = stage(
        non_empty.select("digest", col("doc_id").alias("original_id")), "worded"
    )
    original_id = coalesce("original_id", "doc_id").alias("original_id")
    members = digests.join(non_empty, "digest", "left").select("doc_id", original_id)

    candidates = shingle_sets.filter(col("open_seats") > 0)
    posting_lists = _build_posting_lists(candidates, scheme, chunk_bytes)
    blocks = _assign_blocks(
        _assign_leaders(posting_lists, candidates), col("leader"), block_shingles
    )
    singleton_cols = {"label": col("doc_id"), "compared_in": col("doc_id")}
    blocks = stage(blocks.withColumns(singleton_cols), "blocks")
    tiles = _with_texts(
        _build_tiles(
            stage(_unresolved_pairs(posting_lists, blocks), "open-pairs"), blocks
        ),
        candidates,
    )
    links = tiles.applyInArrow(lambda tile: _all_links(tile, scheme), _LINKS_SCHEMA)
    return SimilarPairs(
        stage(members, "text-copies", lasting=True),
        stage(links, "similar-pairs", lasting=True),
    )


def _distinct_sets(
    docs: DataFrame, scheme: SimilarityConfig, chunk_bytes: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Deduplicate identical texts and prefilter the remaining documents.

    Returns each document's ``digest``, the first document per digest, and the output of
    ``prefilter_candidates`` for those first documents.
    """
    texts = select_canonical_texts(docs)
    digest = unhex(sha2("text", 256))
    n_bytes = octet_length("text")
    digests = stage(
        texts.select("doc_id", digest.alias("digest"), n_bytes.alias("size")), "digests"
    )
    originals = digests.groupBy("digest", "size").agg(F.min("doc_id").alias("doc_id"))
    originals = stage(originals, "originals")
    distinct_texts = texts.join(originals, "doc_id", "semi").dropDuplicates(["doc_id"])
    exchange = Exchange(
        distinct_texts, chunk_bytes, originals.agg(F.sum("size")).first()[0] or 0
    )
    return (
        digests,
        originals,
        stage(prefilter_candidates(distinct_texts, scheme, exchange), "sets"),
    )


def _build_posting_lists(
    candidates: DataFrame, scheme: SimilarityConfig, chunk_bytes: int
) -> DataFrame:
    # Deletion variants give a set about four times as many entries as in ``prefilter_candidates``.
    exchange = Exchange(candidates, max(chunk_bytes // 4, 1))
    return stage(plan_probes(candidates, scheme, exchange), "lists")


def _with_texts(tiles: DataFrame, candidates: DataFrame) -> GroupedData:
    return tiles.join(candidates.select("doc_id", "text"), "doc_id").groupBy(
        "left", "right"
    )


def _find_components(
    candidates: DataFrame,
    scheme: SimilarityConfig,
    chunk_bytes: int,
    block_shingles: int,
) -> list[DataFrame]:
    """Return the connected components of each pass. The second, if needed, merges those of the first."""

    def compute_components(tiles: DataFrame) -> DataFrame:
        edges = _with_texts(tiles, candidates).applyInArrow(
            lambda tile: _merged_labels(tile, scheme), "label long, merged long"
        )
        return connected_components(edges)

    posting_lists = _build_posting_lists(candidates, scheme, chunk_bytes)
    # This pass only compares within blocks, so smaller blocks improve parallelism at no extra cost.
    members = _assign_blocks(
        _assign_leaders(posting_lists, candidates),
        col("leader"),
        -(-block_shingles // 8),
    )
    diagonal_tiles = members.select(
        "block", explode(array("doc_id", "leader")).alias("doc_id")
    )
    diagonal_tiles = diagonal_tiles.distinct().withColumns(
        {"left": col("block"), "right": col("block"), "label": col("doc_id")}
    )
    components = compute_components(diagonal_tiles)

    members = members.withColumns({"label": col("doc_id"), "compared_in": col("block")})
    members = relabel(relabel(members, "label", components), "leader", components)
    members = members.withColumn(
        "group", xxhash64("leader", col("label") == col("leader"))
    )
    members = stage(members, "groups")
    unresolved = stage(_unresolved_pairs(posting_lists, members), "open-pairs")
    if unresolved.isEmpty():
        return [components]
    members = _assign_blocks(members, col("group"), block_shingles)
    return [components, compute_components(_build_tiles(unresolved, members))]


def _assign_leaders(posting_lists: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign each set that may have a match a ``leader``: the lowest-novelty set in its probed lists."""
    set_stats = candidates.select("doc_id", "n_shingles", "novelty")
    leaders = (
        posting_lists.filter(~col("is_probe"))
        .join(set_stats, "doc_id")
        .groupBy("list_id")
    )
    leaders = stage(
        leaders.agg(F.min(struct("novelty", "doc_id")).alias("leader")), "leaders"
    )
    assignments = (
        posting_lists.filter("is_probe").join(leaders, "list_id").groupBy("doc_id")
    )
    assignments = assignments.agg(F.min("leader")["doc_id"].alias("leader"))
    return stage(assignments.join(set_stats.drop("novelty"), "doc_id"), "followers")


def _assign_blocks(
    members: DataFrame, group_key: Column, block_shingles: int
) -> DataFrame:
    """Hash-partition each group into blocks of up to about ``block_shingles`` shingles."""
    members = members.withColumn("group", group_key)
    n_blocks = ceil(
        F.sum(greatest("n_shingles", lit(_MIN_SET_WEIGHT))) / block_shingles
    )
    large_groups = (
        members.groupBy("group").agg(n_blocks.alias("n_blocks")).filter("n_blocks > 1")
    )
    members = KeyedAggregate(large_groups, ["group"]).join_to(
        members, col("doc_id"), "left"
    )
    salt = pmod(xxhash64("doc_id"), coalesce("n_blocks", lit(1)))
    return members.withColumn("block", xxhash64("group", salt)).drop("n_blocks")


def _unresolved_pairs(posting_lists: DataFrame, members: DataFrame) -> DataFrame:
    """Return the group pairs, including self-pairs, that may still be missing a link.

    A pair needs a probe hit in each direction, among sets that don't all share a component or tile.
    """
    membership_cols = "label", "compared_in"
    value_if_uniform = [
        when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in membership_cols
    ]
    sides = posting_lists.join(members, "doc_id").groupBy(
        "list_id", "is_probe", "group"
    )
    sides = sides.agg(*value_if_uniform)
    probes = sides.filter("is_probe")
    postings = sides.filter("NOT is_probe")
    hits = probes.alias("a").join(postings.alias("b"), "list_id")
    for col_name in membership_cols:
        hits = hits.filter(expr(f"(a.{col_name} = b.{col_name}) IS NOT TRUE"))
    probe_group = col("a.group")
    posting_group = col("b.group")
    low = least(probe_group, posting_group)
    high = greatest(probe_group, posting_group)
    is_mutual = bool_or(probe_group <= posting_group) & bool_or(
        probe_group >= posting_group
    )
    pairs = hits.groupBy(low.alias("low"), high.alias("high")).agg(
        is_mutual.alias("is_mutual")
    )
    return pairs.filter("is_mutual").select("low", "high")


def _build_tiles(group_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand group pairs into ``left`` and ``right`` block pairs, with a row for each document."""
    blocks = members.select("group", "block").distinct()
    return (
        group_pairs.join(blocks.toDF("low", "left"), "low")
        .join(blocks.toDF("high", "right"), "high")
        .filter((col("low") != col("high")) | (col("left") <= col("right")))
        .withColumn("block", explode(array_distinct(array("left", "right"))))
        .join(members, "block")
        .select("left", "right", "block", "doc_id", "label")
    )


class _TileComparison:
    """A tile's exact (unhashed) shingle sets and the row indices of its two blocks."""

    def __init__(self, tile: pa.Table, scheme: SimilarityConfig):
        vocabulary: dict[tuple, int] = {}
        encode = partial(_encode_shingles, vocabulary, scheme.shingle_words)
        block_ids = tile["block"].to_numpy()
        self.left = np.flatnonzero(block_ids == tile["left"].to_numpy())
        self.right = np.flatnonzero(block_ids == tile["right"].to_numpy())
        self._percent = scheme.percent
        self._sets = list(map(encode, utf8_bytes(tile["text"])))
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        self._all_right = np.concatenate([self._sets[row] for row in self.right])
        self._starts = offsets(self._sizes[self.right])
        self._is_held = np.zeros(len(vocabulary), np.int32)

    def partners(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the right-block rows that match ``row``, and their Jaccard similarities."""
        self._is_held[self._sets[row]] = 1
        intersection_sizes = np.add.reduceat(
            self._is_held.take(self._all_right), self._starts, dtype=np.int64
        )
        self._is_held[self._sets[row]] = 0
        union_sizes = self._sizes[row] + self._sizes[self.right] - intersection_sizes
        is_match = 100 * intersection_sizes >= self._percent * union_sizes
        return (
            self.right[is_match],
            intersection_sizes[is_match] / union_sizes[is_match],
        )


def _merged_labels(tile: pa.Table, scheme: SimilarityConfig) -> pa.Table:
    """Compare a tile's two blocks and map each label to its merged label."""
    comparison = _TileComparison(tile, scheme)
    initial_labels = tile["label"].to_numpy()
    labels = initial_labels.copy()
    for row in comparison.left:
        if (labels[comparison.right] != labels[row]).any():
            matches, _ = comparison.partners(row)
            labels_to_merge = np.append(labels[matches], labels[row])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    label_map = dict(zip(initial_labels.tolist(), labels.tolist()))
    return pa.table({"label": list(label_map), "merged": list(label_map.values())})


def _all_links(tile: pa.Table, scheme: SimilarityConfig) -> pa.Table:
    """Compare a tile's two blocks and return each matching pair once."""
    comparison = _TileComparison(tile, scheme)
    matches, similarities = zip(*map(comparison.partners, comparison.left))
    left_rows = np.repeat(comparison.left, list(map(len, matches)))
    right_rows = np.concatenate(matches)
    # Comparing a block with itself also yields self-matches and both orderings of each pair.
    keep_mask = (left_rows < right_rows) | ~np.isin(right_rows, comparison.left)
    pair_ids = np.sort(
        tile["doc_id"].to_numpy()[np.array([left_rows, right_rows])[:, keep_mask]],
        axis=0,
    )
    similarity = np.concatenate(similarities)[keep_mask]
    return pa.table(
        {"doc_id": pair_ids[0], "other_id": pair_ids[1], "similarity": similarity}
    )


def _encode_shingles(
    vocabulary: dict[tuple, int], shingle_words: int, text: bytes
) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    return np.fromiter(
        {vocabulary.setdefault(x, len(vocabulary)) for x in shingles}, np.int64
    )
