"""Detect credentials using known patterns and incompressibility in sensitive contexts.

A candidate is a long token shortly after a keyword such as "key" or "bearer", the remainder of a
token prefixed with such a keyword, the body of a private key, or a URL password of any length.
Its novelty is how much it increases the zstandard-compressed size of the surrounding text, using a
compression dictionary of identifiers. Names, paths and placeholders compress well because their
parts already appear in the dictionary or the surrounding code. Random strings do not.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count_distinct,
    desc,
    greatest,
    length,
    lit,
    struct,
    substring,
    when,
)

from motionlake.llm.corpus import map_chunks, select_texts

NOVEL = "novel"
# Known secret formats: kind -> (regex, capture group of the secret, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
_SENSITIVE_WORD = (
    r"(?i:pass|pwd|secret|token|key|auth|bearer|credential|signature|cookie)"
)
# A keyword or URL username that marks the following text as sensitive.
SENSITIVE_PATTERN = rf"{_SENSITIVE_WORD}|://[^\s:/@]*:"
# Common words in configuration code and placeholders, always included in the compression dictionary.
CODE_WORDS = """
    access account address admin algorithm application authentication authorization bucket cache
    certificate change client config configuration connection context create credentials current
    database default development directory dummy enabled encryption endpoint environment example
    expiration factory file generate handler header here identifier information insert length local
    manager message name number options parameter password path placeholder private production
    provider public read refresh replace request required resource response sample secret security
    server service session settings signature storage store string system test timeout token
    update user username validate value variable version with your
""".split()

LOOKBEHIND_CHARS = 40
SURROUNDING_CHARS = 256
MIN_CANDIDATE_CHARS = 16
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-]{{{MIN_CANDIDATE_CHARS},}}={{0,2}}")
_PREFIX = re.compile(rf"(?:{_SENSITIVE_WORD}(?:[A-Za-z]{{0,10}}[_-]+)?)+", re.ASCII)
_URL_PASSWORD = re.compile(r"""://[^\s:/@]*:([^\s/?#"']+)@""")
_VARIABLE = re.compile(r"\$?\{.*\}|\$\(.*\)|\$[A-Z_]+|<.*>|%s|\*+")
# The body extends to the END marker or, in a truncated key, to the last consecutive long token.
_PRIVATE_KEY = re.compile(
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----(?:\s|\\[rn])*+"
    r"(?:((?:(?!-----).)*+)-----END|((?:(?:\s|\\[rn])*+[A-Za-z0-9+/=]{16,}+)+))",
    re.DOTALL,
)
# A line whose value is on the next line: a standalone label or an unfinished assignment.
_CONTINUED_LINE = re.compile(r"""^\s*\S+$|(?:[:=(\[{,\\"'`]|[|>][+-]?)$""")
_IDENTIFIER_PART = re.compile(r"[A-Za-z][a-z]{3,23}")
# Pad the input because the compressor does not search for matches in its last bytes.
_PADDING = bytes(32)
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, novelty: double>>"


def learn_identifiers(
    docs: DataFrame, top_k: int = 2_000, min_contexts: int = 3
) -> list[str]:
    """Return the ``top_k`` identifier parts that occur near the most distinct candidates.

    Candidates themselves are excluded, so a frequently copied secret never enters the dictionary.
    """

    def extract_parts(chunk: pa.RecordBatch) -> Iterator[tuple]:
        for text in _prefilter_texts(chunk["text"], SENSITIVE_PATTERN):
            for start, end in _candidates(text):
                context = _URL_PASSWORD.sub(" ", _surrounding_text(text, start, end))
                context = _CANDIDATE.sub(" ", context)
                digest = xxhash.xxh3_64_digest(text[start:end].encode())
                yield from {
                    (part.lower(), digest) for part in _IDENTIFIER_PART.findall(context)
                }

    occurrences = map_chunks(
        select_texts(docs),
        lambda chunk: zip(*extract_parts(chunk)),
        "part string, beside binary",
    )
    counts = occurrences.groupBy("part").agg(count_distinct("beside").alias("n"))
    frequent_parts = counts.filter(col("n") >= min_contexts).orderBy(desc("n"), "part")
    return [row.part for row in frequent_parts.take(top_k)]


def scan_secrets(
    docs: DataFrame, identifiers: Sequence[str] = (), min_novelty: float = 0.65
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of each document's secrets, sorted by start, then kind.

    A span has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point offsets.
    Spans from ``SECRET_PATTERNS`` cover the full leftmost matches, and different kinds may overlap.
    A candidate they do not cover is ``novel`` if its ``novelty`` (compressed bytes per character)
    is at least ``min_novelty``. ``identifiers`` extend the compression dictionary. Null and empty
    texts have no spans.
    """
    words = [*reversed(identifiers), *CODE_WORDS]
    case_variants = (
        "_".join(words).upper(),
        "".join(map(str.title, words)),
        "_".join(words),
    )
    dictionary = " ".join(case_variants).encode()
    prefilter_regex = "|".join(
        [SENSITIVE_PATTERN, *(pattern for pattern, _, _ in SECRET_PATTERNS.values())]
    )

    def scan_chunk(chunk: pa.RecordBatch) -> list[Sequence]:
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        compressor = zstandard.ZstdCompressor(15, zstd_dict, write_content_size=False)
        texts = _prefilter_texts(chunk["text"], prefilter_regex)
        return [
            chunk["doc_id"],
            [_find_secret_spans(text, compressor, min_novelty) for text in texts],
        ]

    return map_chunks(
        select_texts(docs), scan_chunk, f"doc_id long, spans {_SPANS_SCHEMA}"
    )


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Replace each span in the text with ``mask``, merging overlapping spans."""

    def mask_span(acc: Column, span: Column) -> Column:
        gap = substring(text, acc["at"] + 1, span["start"] - acc["at"])
        fragment = when(span["start"] >= acc["at"], concat(gap, lit(mask))).otherwise(
            ""
        )
        offset = greatest(acc["at"], span["end"])
        return struct(concat(acc["done"], fragment).alias("done"), offset.alias("at"))

    def append_remainder(acc: Column) -> Column:
        return concat(acc["done"], substring(text, acc["at"] + 1, length(text)))

    initial = struct(lit("").alias("done"), lit(0).cast("long").alias("at"))
    return aggregate(spans, initial, mask_span, append_remainder)


def _prefilter_texts(texts: pa.Array, pattern: str) -> list[str]:
    """Replace texts that do not match ``pattern`` with empty strings, in one fast Arrow pass."""
    matches = pc.match_substring_regex(texts, pattern).to_pylist()
    return [text.as_py() if is_match else "" for text, is_match in zip(texts, matches)]


def _find_secret_spans(
    text: str, compressor: zstandard.ZstdCompressor, min_novelty: float
) -> list[tuple]:
    spans = [
        (kind, *match.span(), None)
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    is_covered = bytearray(len(text))
    for _, start, end, _ in spans:
        is_covered[start:end] = b"\1" * (end - start)
    for start, end in _candidates(text):
        if not all(is_covered[start:end]):
            novelty = _novelty(text, start, end, compressor)
            if novelty >= min_novelty:
                spans.append((NOVEL, start, end, novelty))
                is_covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: span[1])


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield each candidate's ``(start, end)``, with enclosing spans before their subspans."""
    for match in _PRIVATE_KEY.finditer(text):
        start, end = match.span(match.lastindex)
        if line_spans := [
            line.span() for line in _CANDIDATE.finditer(text, start, end)
        ]:
            yield start, start + len(text[start:end].rstrip().removesuffix(r"\n"))
            yield from line_spans
    for match in _URL_PASSWORD.finditer(text):
        if not _VARIABLE.fullmatch(match[1]):
            yield match.span(1)
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        if start and text.startswith(r"\n", start - 1):
            start += 1
        if re.search(SENSITIVE_PATTERN, _preceding_context(text, start), re.ASCII):
            yield start, end
        for prefix in _PREFIX.finditer(text, start, min(start + LOOKBEHIND_CHARS, end)):
            if end - prefix.end() >= MIN_CANDIDATE_CHARS:
                yield prefix.end(), end


def _preceding_context(text: str, start: int) -> str:
    """Return a token's lookbehind context, from its own line or from the line it continues."""
    end = start
    while end and text[end - 1] in " \t\r\n\"'`-":
        end -= 1
    line_suffix, newline, indent = text[end:start].partition("\n")
    end = end + len(line_suffix.rstrip()) if newline else start
    line = text[max(end - LOOKBEHIND_CHARS, 0) : end].rpartition("\n")[2]
    is_indented = indent.rpartition("\n")[2].startswith((" ", "\t"))
    return line if not newline or is_indented or _CONTINUED_LINE.search(line) else ""


def _surrounding_text(text: str, start: int, end: int) -> str:
    """Return a candidate's context with its copies removed, so repeated secrets still score high."""
    context = f"{text[max(start - SURROUNDING_CHARS, 0) : start]} {text[end : end + SURROUNDING_CHARS]} "
    return context.replace(text[start:end], "")


def _novelty(
    text: str, start: int, end: int, compressor: zstandard.ZstdCompressor
) -> float:
    context = _surrounding_text(text, start, end).encode()
    with_candidate = compressor.compress(context + text[start:end].encode() + _PADDING)
    return (len(with_candidate) - len(compressor.compress(context + _PADDING))) / (
        end - start
    )
