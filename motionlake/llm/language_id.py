"""Identify each document's language with a bit-sliced Bloom filter of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and
are stored together, one bit per language in every cell, so a single lookup returns a bitmask of all
languages that contain an n-gram. A text's hits are counted per language and corrected for expected
false positives, and the highest-scoring language is predicted.
"""

import unicodedata
from collections.abc import Callable, Iterator, Mapping
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    desc,
    least,
    length,
    lit,
    median,
    percentile,
    pmod,
    row_number,
    sort_array,
    sqrt,
    struct,
    substring,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from motionlake.common.workspace import freeing_scratch
from motionlake.llm.corpus import (
    drop_null_ids,
    map_chunks,
    stage,
    text_slices,
    select_texts,
)
from motionlake.llm.hashing import mix64, window_hashes

UNDETERMINED = "und"
ORDERS = (2, 4)
N_PROBES = 3
CELLS_PER_NGRAM = 12
MAX_LANGUAGES = 512
# An n-gram is typical of a language if its frequency is at least this fraction of its maximum across
# languages. This keeps quotations and mislabelled documents out of a language's filter.
MIN_RELATIVE_FREQUENCY = 0.25
# Fraction of a language's held-out texts, the lowest scoring, that are treated as outliers.
OUTLIER_SHARE = 0.001
# Tolerance below a cutoff, in standard errors. Shorter texts have larger standard errors.
STANDARD_ERRORS = 2
# Scores are rounded to this many decimals to bound percentile memory for any number of texts.
SCORE_DIGITS = 4
_SLICE_SIZE = 2**16
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilter:
    """Bit-sliced Bloom filter. ``cells[plane, cell]`` holds one bit for each of eight ``languages``."""

    languages: tuple[str, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def build(cls, ngrams: dict[str, np.ndarray]) -> "LanguageFilter":
        """Build a filter from each language's n-gram hashes."""
        languages = tuple(sorted(ngrams))
        n_cells = (
            2
            ** (
                CELLS_PER_NGRAM * max(map(len, ngrams.values()), default=1)
            ).bit_length()
        )
        bits = np.zeros((len(languages), n_cells), bool)
        for row, language in zip(bits, languages):
            for cells in _probe_cells(ngrams[language], n_cells):
                row[cells] = True
        planes = np.packbits(bits, axis=0, bitorder="little")
        return cls(languages, planes, bits.mean(axis=1) ** N_PROBES)

    def predict(self, documents: list[str]) -> tuple[list[str], np.ndarray]:
        """Return each text's language and the estimated fraction of its n-grams typical of it."""
        normalized = _NormalizedTexts(documents)
        hits = np.zeros((len(documents), len(self.cells), 8))
        totals = np.zeros((len(documents), 1))
        for doc_indices, ngrams in normalized.ngrams():
            doc_range = slice(doc_indices[0], doc_indices[-1] + 1)
            bin_offsets = (doc_indices - doc_indices[0]) * 256
            n_bins = (doc_range.stop - doc_range.start) * 256
            probes = list(_probe_cells(ngrams, self.cells.shape[1]))
            totals[doc_range, 0] += np.bincount(doc_indices - doc_indices[0])
            for plane_index, plane in enumerate(self.cells):
                masks = np.bitwise_and.reduce([plane.take(cells) for cells in probes])
                histogram = np.bincount(bin_offsets + masks, minlength=n_bins).reshape(
                    -1, 256
                )
                hits[doc_range, plane_index] += histogram @ _BITS_OF_BYTE

        fp_rates = self.false_positive_rates
        hit_rates = hits.reshape(len(documents), -1)[:, : len(fp_rates)] / np.maximum(
            totals, 1
        )
        scores = ((hit_rates - fp_rates) / (1 - fp_rates)).clip(
            0, 1
        ) * normalized.has_letter[:, None]
        predictions = [
            (
                self.languages[row.argmax()]
                if has_letter and self.languages
                else UNDETERMINED
            )
            for row, has_letter in zip(scores, normalized.has_letter)
        ]
        return predictions, scores.max(axis=1, initial=0)


@freeing_scratch()
def fit_languages(
    labelled: DataFrame,
    sample_per_language: int | None = None,
    ngrams_per_language: int = 20_000,
) -> LanguageFilter:
    """Fit a filter on ``text`` and ``lang``, ignoring rows with no label or no letters.

    N-grams are counted over each language's distinct texts in full, and its ``ngrams_per_language``
    most frequent typical n-grams are kept. With at most ``MAX_LANGUAGES`` labels, this bounds the
    filter size for any corpus. For a quick run, ``sample_per_language`` takes a hash-based sample
    of about that many texts per language.
    """
    examples = _sample_examples(labelled, sample_per_language)
    if examples is None:
        return LanguageFilter.build({})

    counts = map_chunks(examples, _count_ngrams, "lang string, ngram long, n long")
    counts = stage(
        counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n")), "ngram-counts"
    )
    thresholds = broadcast(_count_thresholds(counts, ngrams_per_language))
    candidates = counts.join(thresholds, "lang").filter(col("n") >= col("floor"))
    by_frequency = Window.partitionBy("lang").orderBy(desc("n"), "ngram")
    ranked = candidates.withColumn("rank", row_number().over(by_frequency))
    typical_ngrams = (
        ranked.filter(col("rank") <= ngrams_per_language)
        .withColumn("use", col("n") / F.sum("n").over(Window.partitionBy("lang")))
        .withColumn("most_use", F.max("use").over(Window.partitionBy("ngram")))
        .filter(col("use") >= MIN_RELATIVE_FREQUENCY * col("most_use"))
    )
    profiles = typical_ngrams.groupBy("lang").agg(collect_list("ngram")).toArrow()
    return LanguageFilter.build(
        {
            lang.as_py(): ngrams.values.to_numpy()
            for lang, ngrams in zip(*profiles.columns)
        }
    )


def fit_cutoffs(labelled: DataFrame) -> dict[str, float]:
    """Calibrate each language's minimum score for long texts on held-out labelled data.

    A temporary filter is fitted with a quarter of the texts held out. It scores each held-out text,
    and a character-shuffled copy as a random baseline. The cutoff is halfway from the baseline to
    the lowest real scores, but at most a quarter of the way to the median, so that bilingual texts
    are kept. A language without held-out texts gets no cutoff.
    """
    is_held_out = pmod(F.hash("text"), lit(4)) == 0
    model_fields = astuple(fit_languages(labelled.filter(~is_held_out)))
    held_out = labelled.filter(is_held_out & col("text").rlike(r"\p{L}"))
    examples = _sample_examples(held_out)
    if examples is None:
        return {}

    def score_chunk(chunk: pa.RecordBatch) -> list:
        model = LanguageFilter(*model_fields)
        documents = chunk["text"].to_pylist()
        shuffled = [_shuffle_chars(text) for text in documents]
        score_arrays = [
            model.predict(batch)[1].round(SCORE_DIGITS)
            for batch in (documents, shuffled)
        ]
        return [chunk["lang"], *score_arrays]

    scores = map_chunks(
        examples, score_chunk, "lang string, score double, chance double"
    )
    baseline = median("chance")
    low_score = percentile("score", OUTLIER_SHARE)
    cutoff = baseline + least(
        (low_score - baseline) / 2, (median("score") - baseline) / 4
    )
    return dict(scores.groupBy("lang").agg(cutoff).collect())


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each document.

    The score is the fraction of the text's n-grams that are typical of its language, so gibberish
    and unknown scripts score low. A text that is null or has no letters is ``und`` with score 0, as
    is every text if the model has no languages. Ties go to the language that sorts first.
    """
    prediction = _make_predict_udf(docs.sparkSession, model)("text").alias("prediction")
    return (
        select_texts(docs).select("doc_id", prediction).select("doc_id", "prediction.*")
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageFilter,
    min_score: float = 0.2,
    cutoffs: Mapping[str, float] | None = None,
) -> DataFrame:
    """Keep documents whose language score is at least ``min_score``, preserving all columns.

    On its own, ``min_score`` mostly rejects unknown scripts. With ``cutoffs`` from ``fit_cutoffs``,
    a text must also reach its language's cutoff, minus a tolerance that shrinks with text length. A
    multilingual text fits no single language, so it also passes if the mean score of its quarters
    reaches the cutoff. A model with no languages only rejects texts without letters.
    """
    docs_with_letters = drop_null_ids(docs).filter(col("text").rlike(r"\p{L}"))
    if not model.languages:
        return docs_with_letters
    predict = _make_predict_udf(docs.sparkSession, model)
    prediction = predict("text")
    should_keep = prediction["score"] >= min_score
    if cutoffs:
        cutoff_map = create_map(*[lit(x) for pair in cutoffs.items() for x in pair])
        cutoff = try_element_at(cutoff_map, prediction["lang_pred"])
        std_error = sqrt(try_divide(cutoff * (1 - cutoff), length("text")))
        is_low_score = coalesce(
            prediction["score"] < cutoff - STANDARD_ERRORS * std_error, lit(False)
        )
        low_score_text = when(is_low_score, col("text"))
        size = ceil(length("text") / 4).cast("int")
        quarter_scores = [
            predict(substring(low_score_text, i * size + 1, size))["score"]
            for i in range(4)
        ]
        should_keep &= ~is_low_score | (sum(quarter_scores) / 4 >= cutoff)
    return docs_with_letters.filter(should_keep)


def _sample_examples(
    labelled: DataFrame, sample_per_language: int | None = None
) -> DataFrame | None:
    """Return the distinct texts per ``lang``, optionally sampled, or None if no row has a label."""
    examples = select_texts(labelled, col("lang").cast("string")).filter(
        col("lang").isNotNull()
    )
    n_languages = len(examples.select("lang").distinct().take(MAX_LANGUAGES + 1))
    if n_languages > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not n_languages:
        return None
    if sample_per_language is not None:
        text_hash = pmod(xxhash64("text"), lit(2**52))
        text_counts = (
            examples.groupBy("lang").agg(approx_count_distinct(text_hash)).collect()
        )
        sample_rates = [
            lit(x) for lang, n in text_counts for x in (lang, sample_per_language / n)
        ]
        examples = examples.filter(
            text_hash / 2**52 < create_map(*sample_rates)[col("lang")]
        )
    return examples.select("lang", "text").distinct()


def _count_thresholds(counts: DataFrame, n_ngrams: int) -> DataFrame:
    """Return ``floor``, the minimum count among each language's top ``n_ngrams`` n-grams.

    Uses a histogram of the counts so that no task has to sort a whole vocabulary.
    """

    def merge_bucket(acc: Column, bucket: Column) -> Column:
        threshold = when(acc["seen"] < n_ngrams, bucket["n"]).otherwise(acc["floor"])
        return struct(
            (acc["seen"] + bucket["count"]).alias("seen"), threshold.alias("floor")
        )

    buckets = sort_array(collect_list(struct("n", "count")), asc=False)
    initial = struct(*[lit(0).cast("long").alias(name) for name in ("seen", "floor")])
    histograms = counts.groupBy("lang", "n").count().groupBy("lang")
    return histograms.agg(
        aggregate(buckets, initial, merge_bucket)["floor"].alias("floor")
    )


def _shuffle_chars(text: str) -> str:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return (
        np.random.default_rng(0).permutation(code_points).tobytes().decode("utf-32-le")
    )


def _make_predict_udf(
    spark: SparkSession, model: LanguageFilter
) -> Callable[[str], Column]:
    """Build an Arrow UDF that maps a text column to a struct of ``lang_pred`` and ``score``."""
    broadcast_model = spark.sparkContext.broadcast(astuple(model))

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        local_model = LanguageFilter(*broadcast_model.value)
        languages, scores = [], []
        for batch_slice in text_slices(texts):
            batch_languages, batch_scores = local_model.predict(
                texts[batch_slice].to_pylist()
            )
            languages += batch_languages
            scores += batch_scores.tolist()
        fields = [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    return predict


class _NormalizedTexts:
    """Texts as one lowercased character array, with everything but letters and marks blanked out."""

    def __init__(self, documents: list[str]):
        padding = " " * (max(ORDERS) - 1)
        padded = [f"{padding}{text}{padding}" for text in documents]
        sizes = np.array([len(text) for text in padded])
        self._codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        self._owners = np.repeat(np.arange(len(padded), dtype=np.int32), sizes)
        occurrences = np.bincount(self._codes)
        lowercased = np.zeros(len(occurrences), np.int64)
        is_letter = np.zeros(len(occurrences), bool)
        for code in np.flatnonzero(occurrences).tolist():
            if unicodedata.category(chr(code))[0] in "LM":
                lowercased[code], is_letter[code] = (
                    ord(chr(code).lower()[0]),
                    chr(code).isalpha(),
                )
        self._hash_of = mix64(lowercased) * (lowercased > 0)
        self.has_letter = np.logical_or.reduceat(
            is_letter[self._codes], sizes.cumsum() - sizes
        )

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the document indices and hashes of n-grams in batches, skipping all-blank n-grams."""
        blank_hash = window_hashes(np.zeros(1, np.uint64), 1)[0]
        for start in range(0, len(self._codes), _SLICE_SIZE):
            char_hashes = self._hash_of.take(
                self._codes[start : start + _SLICE_SIZE + max(ORDERS)]
            )
            for order in ORDERS:
                ngrams = window_hashes(char_hashes, order)[:_SLICE_SIZE]
                if (is_non_blank := ngrams != blank_hash).any():
                    doc_indices = self._owners[start : start + len(ngrams)]
                    yield doc_indices[is_non_blank], ngrams[is_non_blank].view(np.int64)


def _count_ngrams(chunk: pa.RecordBatch) -> list[np.ndarray]:
    labels = np.array(chunk["lang"].to_pylist(), object)
    documents = chunk["text"]
    parts = []
    for label in set(labels):
        normalized = _NormalizedTexts(documents.filter(labels == label).to_pylist())
        if ngram_batches := [ngrams for _, ngrams in normalized.ngrams()]:
            ngrams, counts = np.unique(
                np.concatenate(ngram_batches), return_counts=True
            )
            parts.append((np.full(len(ngrams), label, object), ngrams, counts))
    return [np.concatenate(column) for column in zip(*parts)]


def _probe_cells(ngrams: np.ndarray, n_cells: int) -> Iterator[np.ndarray]:
    """Yield each probe's cell indices using double hashing. ``n_cells`` must be a power of two."""
    stride = ngrams >> 32 | 1
    for _ in range(N_PROBES):
        ngrams = ngrams + stride
        yield ngrams & (n_cells - 1)
