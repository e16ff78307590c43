"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import Counter, defaultdict
from itertools import combinations, groupby

from tests.llm.corpora import Texts

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: list | bytes, width: int) -> list:
    items = items if isinstance(items, bytes) else tuple(items)
    return [items[i : i + width] for i in range(len(items) - width + 1)]


def dedup_lines(texts: Texts, order: list[int] | None = None) -> dict[int, tuple]:
    first_doc_by_key, result = {}, {}
    for doc_id in order or sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        keys = [line.strip(" \t\n\x0b\x0c\r").translate(_LOWER) for line in lines]
        keep_mask = [
            len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
            for key in keys
        ]
        retained_lines = [line for line, keep in zip(lines, keep_mask) if keep]
        result[doc_id] = (
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        )
    return result


def quality_counts(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = windows(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, x in enumerate(trigrams)
        if counts[x] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def remove_repeated_spans(texts: Texts, width: int) -> dict[int, tuple]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words = split(texts[doc_id])
        ngrams = windows(words, width)
        removed_positions = {
            i + offset
            for i, x in enumerate(ngrams)
            if x in seen
            for offset in range(width)
        }
        seen.update(ngrams)
        retained_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        result[doc_id] = len(words), len(removed_positions), " ".join(retained_words)
    return result


def remove_repeats(texts: Texts, width: int) -> dict[int, tuple]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        window for data in encoded.values() for window in windows(data, width)
    )
    result = {}
    for doc_id, data in encoded.items():
        drop_mask = bytearray(len(data))
        for i, window in enumerate(windows(data, width)):
            if counts[window] > 1:
                drop_mask[i : i + width] = b"\1" * width
        retained_bytes = bytes(byte for byte, drop in zip(data, drop_mask) if not drop)
        result[doc_id] = (
            len(data),
            sum(drop_mask),
            sum(flag for flag, _ in groupby(drop_mask)),
            retained_bytes,
        )
    return result


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    words = split((text or "").translate(_LOWER))
    return set(windows(words, min(width, len(words)))) if words else set()


def similar_pairs(
    texts: Texts, threshold_pct: int = 80, width: int = 5
) -> set[tuple[int, int]]:
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingles):
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    return {
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    }


def components(nodes, edges) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def near_duplicate_groups(
    texts: Texts, threshold_pct: int = 80, width: int = 5
) -> dict[int, tuple]:
    component_ids = components(texts, similar_pairs(texts, threshold_pct, width))
    return {
        x: (len(shingle_set(text, width)), component_ids[x])
        for x, text in texts.items()
    }


def contamination(
    texts: Texts, items: Texts, min_similarity: float
) -> dict[tuple[int, int], float]:
    """Return the best length-weighted Jaccard similarity per matching (document, item) pair.

    An item-sized window matches if it reaches ``min_similarity`` or is a near copy of the item.
    """

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (text or "").lower())

    def make_shingles(text: str | None) -> list[str]:
        return [" ".join(x) for x in windows(tokenize(text), 5)]

    def is_near_copy(doc_words: list[str], start: int, item_words: list[str]) -> bool:
        window = [
            doc_words[i] if 0 <= i < len(doc_words) else None
            for i in range(start, start + len(item_words))
        ]
        match_mask = "".join("=" if a == b else " " for a, b in zip(window, item_words))
        if "=" * 5 not in match_mask:
            return False
        lcs_row = [0] * (len(item_words) + 1)
        for word in window:
            prev_row = lcs_row.copy()
            for i, item_word in enumerate(item_words):
                lcs_row[i + 1] = max(
                    prev_row[i] + (word == item_word), prev_row[i + 1], lcs_row[i]
                )
        return "=" * 13 in match_mask or 5 * lcs_row[-1] >= max(
            3 * len(item_words), 5 * 9
        )

    def weighted_jaccard(left: set[str], right: set[str]) -> float:
        return sum(map(len, left & right)) / sum(map(len, left | right))

    shingles_by_item = {item_id: make_shingles(text) for item_id, text in items.items()}
    best_scores = {}
    for doc_id, text in texts.items():
        doc_shingles = make_shingles(text)
        doc_shingle_set = set(doc_shingles)
        for item_id, item_shingles in shingles_by_item.items():
            if not doc_shingle_set.isdisjoint(item_shingles):
                window_ends = range(1, len(doc_shingles) + len(item_shingles))
                doc_words, item_words = tokenize(text), tokenize(items[item_id])
                for end in window_ends:
                    start = end - len(item_shingles)
                    score = weighted_jaccard(
                        set(doc_shingles[max(start, 0) : end]), set(item_shingles)
                    )
                    if score >= min_similarity or (
                        score and is_near_copy(doc_words, start, item_words)
                    ):
                        best_scores[doc_id, item_id] = max(
                            score, best_scores.get((doc_id, item_id), 0)
                        )
    return best_scores
