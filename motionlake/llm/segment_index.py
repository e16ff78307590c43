"""Pigeonhole filter for the Jaccard similarity join (Deng, Li, Wen and Feng, VLDB 2015).

Two similar sets differ in at most d shingles. Shingles are hash-partitioned into segments, and each
set allocates a budget of d + 1 probes, with 0, 1 or 2 per segment. At least one segment then differs
from the other set's in fewer shingles than it has probes: it is identical or one deletion away. The
first probe looks up the exact segment and the second its one-deletion neighbourhood, so there are no
false negatives. Any allocation is valid, so each set picks the probes with the fewest candidates.

Sets in the same size band are partitioned identically. A pair is compared in the band of its larger
set, so a set is also replicated to the next band (``is_guest``) if it could have a match there.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from motionlake.llm.arrays import (
    offsets,
    ranges,
    find_duplicate_rows,
    run_start_indices,
    run_starts,
)
from motionlake.llm.corpus import map_chunks, utf8_bytes
from motionlake.llm.exchange import Exchange, chunk_salt
from motionlake.llm.hashing import mix64, window_hashes, word_hashes

# Maximum entries per chunk and posting list that are matched across chunks. They represent the rest.
MAX_REPRESENTATIVES = 16


class Seats(NamedTuple):
    """Assignments of a chunk's sets to size bands, with one array element per assignment."""

    row: np.ndarray
    band: np.ndarray
    is_guest: np.ndarray
    n_segments: np.ndarray
    max_distance: np.ndarray

    def take(self, selection: np.ndarray) -> "Seats":
        return Seats(*(column[selection] for column in self))


@dataclass(frozen=True)
class SimilarityConfig:
    """The Jaccard similarity threshold (``percent``) and shingle length (``shingle_words``)."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words at least 1"
            )

    def hashed_sets(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in one flat array, and the size of each set."""
        words, n_words = word_hashes([text.lower() for text in texts])
        # Pad each text so that one shorter than a shingle yields a single shingle of all its words.
        padded_sizes = n_words + self.shingle_words - 1
        padded = np.zeros(padded_sizes.sum(), np.uint64)
        padded[ranges(n_words, offsets(padded_sizes))] = words
        counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        shingles = window_hashes(padded, self.shingle_words)[
            ranges(counts, offsets(padded_sizes))
        ]

        dedup_keys = shingles + np.repeat(mix64(np.arange(len(texts))), counts)
        duplicates = find_duplicate_rows(dedup_keys)
        duplicates = duplicates[~run_starts(dedup_keys[duplicates])]
        text_idx = np.searchsorted(counts.cumsum(), duplicates, side="right")
        return np.delete(shingles, duplicates), counts - np.bincount(
            text_idx, minlength=len(texts)
        )

    def seats(self, sizes: np.ndarray) -> Seats:
        """Assign each non-empty set to its size band, and to the next if it could match there."""
        limits = [0]
        while limits[-1] < 2**38:
            limits.append(
                max(limits[-1] * 100 // self.percent, limits[-1] * 3 // 2) + 1
            )
        limits = np.array(limits)
        own_band = np.searchsorted(limits, sizes)
        max_match_size = sizes * 100 // self.percent
        row, is_guest = np.nonzero(
            np.column_stack([sizes > 0, max_match_size > limits[own_band]])
        )
        band = own_band[row] + is_guest
        # Use 25% more segments than the probe budget so that frequent segments can be skipped.
        n_segments = (self._max_distance(2 * limits[band]) + 1) * 5 // 4 + 1
        match_size = np.minimum(max_match_size[row], limits[band])
        return Seats(
            row, band, is_guest, n_segments, self._max_distance(sizes[row] + match_size)
        )

    def _max_distance(self, combined_size: np.ndarray) -> np.ndarray:
        return combined_size * (100 - self.percent) // (100 + self.percent)


class _Segments:
    """The segments of all band assignments, flattened. A signature hashes a subset of a segment."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray, assignments: Seats):
        self.seat = np.repeat(np.arange(len(assignments.row)), assignments.n_segments)
        self.name = ranges(assignments.n_segments, assignments.band << 40)
        counts = sizes[assignments.row]
        self._shingles = shingles[ranges(counts, offsets(sizes)[assignments.row])]
        fraction = (self._shingles >> 34).view(np.int64)
        self.of_shingle = fraction * np.repeat(assignments.n_segments, counts) >> 30
        self.of_shingle += np.repeat(offsets(assignments.n_segments), counts)
        self._sums = mix64(self.name)
        np.add.at(self._sums, self.of_shingle, self._shingles)

    def signatures(self) -> np.ndarray:
        return mix64(self._sums)

    def deletion_signatures(self) -> np.ndarray:
        """Return, for each shingle, the signature of its segment with that shingle removed."""
        return mix64(self._sums[self.of_shingle] - self._shingles)


def prefilter_candidates(
    docs: DataFrame, scheme: SimilarityConfig, exchange: Exchange
) -> DataFrame:
    """Return ``doc_id`` and ``n_shingles`` for distinct texts, with ``text`` only for candidates.

    Most sets have more than d unique segments. These cover the whole probe budget without a hit, so
    such sets have no match and need no deletion neighbourhoods. ``open_seats`` is a bitmask of the
    bands (own and next) where a match is possible, and ``novelty`` is the share of unique segments.
    """
    blocks = exchange.scatter(docs, partial(_signature_blocks, scheme, exchange))
    matches = exchange.gather(blocks, _matched_segments, "doc_id long, is_guest long")
    is_guest = col("is_guest") == 1
    match_counts = matches.groupBy("doc_id").agg(
        count_if(~is_guest).alias("own"), count_if(is_guest).alias("next")
    )
    return map_chunks(
        docs.join(match_counts, "doc_id", "left").fillna(0, ["own", "next"]),
        partial(_evaluate_match_counts, scheme),
        "doc_id long, n_shingles long, open_seats long, novelty double, text string",
    )


def plan_probes(
    candidates: DataFrame, scheme: SimilarityConfig, exchange: Exchange
) -> DataFrame:
    """Return each set's probes and postings as ``doc_id``, ``list_id`` and ``is_probe``.

    For any two similar sets, each probes a posting list that contains the other.
    """
    entries = exchange.scatter(candidates, partial(_index_blocks, scheme, exchange))
    lookups = exchange.gather(entries, partial(_estimate_lookup_costs, exchange))
    return exchange.gather(
        lookups, _prune_costly_lookups, "doc_id long, list_id long, is_probe boolean"
    )


def _signature_blocks(
    scheme: SimilarityConfig, exchange: Exchange, chunk: pa.RecordBatch
) -> list:
    """Pack segment signatures, salting those that are duplicated within the chunk.

    One unsalted sentinel copy of each duplicate (``doc_id`` -1) is added to match other chunks.
    """
    doc_ids = chunk["doc_id"].to_numpy()
    shingles, sizes = scheme.hashed_sets(utf8_bytes(chunk["text"]))
    assignments = scheme.seats(sizes)
    segments = _Segments(shingles, sizes, assignments)
    keys = segments.signatures()
    duplicates = find_duplicate_rows(keys)
    sentinel_keys = np.unique(keys[duplicates])
    keys[duplicates] ^= chunk_salt(doc_ids)
    keys = np.concatenate([keys, sentinel_keys])
    doc_id, is_guest = (
        np.append(column[segments.seat], np.full(len(sentinel_keys), -1))
        for column in (doc_ids[assignments.row], assignments.is_guest)
    )
    # A hash collision only adds a false positive candidate, so 40 bits within a bucket are enough.
    return exchange.pack(keys, keys >> 24, doc_id, is_guest)


def _matched_segments(
    key: np.ndarray, doc_id: np.ndarray, is_guest: np.ndarray
) -> list:
    rows = find_duplicate_rows(key)
    rows = rows[is_guest[rows] >= 0]
    return [doc_id[rows], is_guest[rows]]


def _evaluate_match_counts(scheme: SimilarityConfig, chunk: pa.RecordBatch) -> list:
    texts = utf8_bytes(chunk["text"])
    _, sizes = scheme.hashed_sets(texts)
    assignments = scheme.seats(sizes)
    matched = np.array([chunk["own"].to_numpy(), chunk["next"].to_numpy()])
    unmatched = assignments.n_segments - matched[assignments.is_guest, assignments.row]
    band_masks = np.zeros_like(sizes)
    novelty = np.ones(len(sizes))
    np.add.at(
        band_masks,
        assignments.row,
        (unmatched <= assignments.max_distance) << assignments.is_guest,
    )
    np.minimum.at(novelty, assignments.row, unmatched / assignments.n_segments)
    candidate_texts = [
        text if band_mask else None for text, band_mask in zip(texts, band_masks)
    ]
    return [chunk["doc_id"], sizes, band_masks, novelty, candidate_texts]


def _index_blocks(
    scheme: SimilarityConfig, exchange: Exchange, chunk: pa.RecordBatch
) -> list:
    """Pack the index entries. A key's lowest bit is 1 for a deletion and 0 for a whole segment.

    For a hot key, the first representative carries the ``weight`` of the overflow entries. These
    are salted across all buckets, with a negative weight that estimates the posting list's length.
    """
    shingles, sizes = scheme.hashed_sets(utf8_bytes(chunk["text"]))
    assignments = scheme.seats(sizes)
    assignments = assignments.take(
        chunk["open_seats"].to_numpy()[assignments.row] >> assignments.is_guest & 1 == 1
    )
    segments = _Segments(shingles, sizes, assignments)
    key = np.concatenate(
        [segments.signatures() << 1, segments.deletion_signatures() << 1 | 1]
    )
    segment_idx = np.concatenate([np.arange(len(segments.seat)), segments.of_shingle])
    assignment_idx = segments.seat[segment_idx]
    doc_id = chunk["doc_id"].to_numpy()[assignments.row][assignment_idx]

    duplicates = find_duplicate_rows(key)
    list_heads = run_start_indices(run_starts(key[duplicates]))
    is_overflow = np.arange(len(duplicates)) - list_heads >= MAX_REPRESENTATIVES
    overflow = duplicates[is_overflow]
    list_heads = duplicates[list_heads[is_overflow]]
    weight = np.ones(len(key), np.int64)
    partition_key = key >> 1
    np.add.at(weight, list_heads, 1)
    weight[overflow] = -(weight[list_heads] + MAX_REPRESENTATIVES) * exchange.n_buckets
    partition_key[overflow] += mix64(doc_id[overflow])
    skip_budget = (2 * assignments.n_segments - assignments.max_distance - 1)[
        assignment_idx
    ]
    return exchange.pack(
        partition_key, key, weight, doc_id, segments.name[segment_idx], skip_budget
    )


def _estimate_lookup_costs(
    exchange: Exchange,
    key: np.ndarray,
    weight: np.ndarray,
    doc_id: np.ndarray,
    *place: np.ndarray
) -> list:
    """Estimate how many other sets each lookup would match, omitting lookups with no matches.

    A posting list's ID is a hash of its members, which deduplicates lists with identical members.
    If some members are not in this bucket, the list's key is used as its ID instead.
    """
    rows = np.union1d(find_duplicate_rows(key >> 1), np.flatnonzero(weight < 0))
    key, weight, kind = key[rows], weight[rows], key[rows] & 1
    signatures, sig_idx = np.unique(key >> 1, return_inverse=True)
    lengths, list_ids = np.zeros((2, len(signatures), 2), np.int64)
    np.add.at(lengths, (sig_idx, kind), np.maximum(weight, 0))
    np.add.at(list_ids, (sig_idx, kind), mix64(doc_id[rows]).view(np.int64))
    hot_sig_idx = sig_idx[weight != 1]
    list_ids[hot_sig_idx] = signatures[hot_sig_idx, None] << 1 | [0, 1]

    # The first probe matches whole segments. The second matches them to deletions, and vice versa.
    costs = np.array([lengths[sig_idx, kind] - 1, lengths[sig_idx, 1 - kind]])
    costs = np.where(weight < 0, -weight, costs)
    costs[0, kind == 1] = 0
    probe_type, entry = np.nonzero(costs)
    entry_doc_id, *place = (column[rows[entry]] for column in (doc_id, *place))
    probe_list_id, own_list_id = (
        list_ids[sig_idx[entry], k] for k in (kind[entry] ^ probe_type, kind[entry])
    )
    return exchange.pack(
        entry_doc_id,
        entry_doc_id,
        *place,
        probe_type,
        costs[probe_type, entry],
        probe_list_id,
        own_list_id
    )


def _prune_costly_lookups(*offers: np.ndarray) -> list[np.ndarray]:
    """Drop each band assignment's most expensive lookups, up to its skip budget."""
    order = np.lexsort((offers[1], offers[0]))
    doc_id, segment_key, skip_budget, probe_type, cost, probe_list_id, own_list_id = (
        x[order] for x in offers
    )
    assignment_idx = np.cumsum(run_starts(doc_id, segment_key >> 40)) - 1
    is_new_segment = run_starts(doc_id, segment_key)
    segment_idx = np.cumsum(is_new_segment) - 1

    costs = np.zeros((np.count_nonzero(is_new_segment), 2), np.int64)
    np.add.at(costs, (segment_idx, probe_type), cost)
    # The second probe requires the first, so average their costs when the second is cheaper.
    costs = np.where(
        costs[:, :1] > costs[:, 1:], costs.mean(axis=1, keepdims=True), costs
    ).ravel()
    assignments, budgets = (
        np.repeat(column[is_new_segment], 2) for column in (assignment_idx, skip_budget)
    )
    by_cost_desc = np.lexsort((-np.arange(len(costs)), -costs, assignments))
    is_selected = np.empty(len(costs), bool)
    is_selected[by_cost_desc] = (
        np.arange(len(costs)) - run_start_indices(run_starts(assignments)) >= budgets
    )

    probes = np.flatnonzero(is_selected[2 * segment_idx + probe_type])
    postings = np.flatnonzero(np.isin(assignment_idx, assignment_idx[probes]))
    rows = np.concatenate([probes, postings])
    list_ids = np.concatenate([probe_list_id[probes], own_list_id[postings]])
    columns = [doc_id[rows], list_ids, np.arange(len(rows)) < len(probes)]
    order = np.lexsort(columns)
    distinct = order[run_starts(*(column[order] for column in columns))]
    return [column[distinct] for column in columns]
