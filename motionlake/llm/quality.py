"""Quality filters with per-stratum cutoffs calibrated to bound the false rejection rate.

All rules share one fixed sequence of threshold levels, tested from lenient to strict. On labelled
documents, each level gets an exact binomial test of the null hypothesis that its false rejection
rate in the stratum exceeds the limit. Rejections increase monotonically with strictness, so this is
fixed-sequence testing and needs no correction across levels; a Bonferroni correction covers the
strata. Any certified level keeps the guarantee (Angelopoulos et al., "Learn then Test", 2021).

Everything here runs in the JVM, and texts are never shuffled.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    col,
    concat_ws,
    count_if,
    exp,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    log,
    log1p,
    percentile_approx,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from motionlake.common.frames import compute_once
from motionlake.common.joins import KeyedAggregate
from motionlake.functions.columns import let
from motionlake.llm.corpus import WORD, stage, select_texts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Each rule's cutoff at the strictest level. Each subsequent level multiplies the cutoffs by
# LEVEL_RATIO, and the last level accepts everything.
STRICTEST_CUTOFFS = {
    "symbol_share": 0.01,
    "capital_share": 0.1,
    "non_letter_share": 0.1,
    "duplicate_line_share": 0.2,
    "repeated_word_share": 0.1,
}
LEVEL_RATIO = 2**0.125
MAX_LEVEL = math.ceil(-math.log(min(STRICTEST_CUTOFFS.values()), LEVEL_RATIO))


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute each document's ``quality_signals`` and apply the cutoffs from ``calibrate``."""
    signals = stage(quality_signals(docs, stratum_col), "quality-signals")
    return apply_cutoffs(
        signals, calibrate(signals, labels, max_false_rejection, confidence)
    )


def quality_signals(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return each document's ``stratum``, counts, per-rule ratios and ``base_failed`` flag.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines that contain a word and duplicate an earlier line) and ``n_repeat_words``
    (words in trigrams that occur more than once). All are 0 for a null or empty text. A document
    fails the base rules if it has fewer than 50 words or more than half of its words are repeated.
    """
    tokenized = compute_once(
        select_texts(docs, col(stratum_col).alias("stratum")),
        words=regexp_extract_all("text", lit(WORD), 0),
        lines=F.filter(split("text", "\n"), lambda line: line.rlike(WORD)),
        # Strip lowercase letters and whitespace so that later regexes scan a much shorter string.
        marked=regexp_replace("text", r"[a-z\x20\x09-\x0D]+", ""),
    )
    counts = _with_repeated_words(tokenized).select(
        "doc_id",
        "stratum",
        size("words").cast("long").alias("n_words"),
        length(array_join("words", "")).cast("long").alias("word_chars"),
        regexp_count("marked", lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _count_duplicates(col("lines")).cast("long").alias("n_dup_lines"),
        col("n_repeat_words").cast("long"),
        size("lines").alias("n_lines"),
        length(regexp_replace("marked", r"\P{Lu}+", "")).alias("n_capitals"),
        length(regexp_replace("marked", r"[\p{L}\p{M}]+", "")).alias("n_non_letters"),
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    is_repetitive = 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    return counts.withColumns(
        {
            "base_failed": (n_words < MIN_WORDS) | is_repetitive,
            "symbol_share": _safe_ratio("n_symbols", "word_chars"),
            "capital_share": _safe_ratio("n_capitals", "word_chars"),
            "non_letter_share": _safe_ratio("n_non_letters", "word_chars"),
            "duplicate_line_share": _safe_ratio("n_dup_lines", "n_lines"),
            "repeated_word_share": _safe_ratio("n_repeat_words", "n_words"),
        }
    ).drop("n_lines", "n_capitals", "n_non_letters")


def calibrate(
    signals: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Select a threshold level (``rung``) for each stratum with enough labels to certify one.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). It is a holdout set, since
    the levels are defined independently of it. With probability ``confidence``, jointly across all
    strata, the selected levels reject at most ``max_false_rejection`` of the good documents that
    pass the base rules. This assumes the labelled documents are a random sample of their stratum.
    The certified level with the fewest misclassifications is selected, taking the median on ties.
    Null labels are ignored, a document with conflicting labels is good, and null is a valid stratum.
    """
    doc_labels = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg((F.max("quality") == 1).alias("is_good"))
    holdout = signals.filter(~col("base_failed")).select(
        "doc_id", "stratum", _overall_passing_level()
    )
    histogram = (
        holdout.distinct()
        .join(doc_labels, "doc_id")
        .groupBy("stratum", "passed")
        .agg(count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad"))
    )
    histogram = stage(histogram, "quality-histogram")
    n_strata = max(histogram.select("stratum").distinct().count(), 1)

    is_rejected = (col("rung") < col("passed")).cast("int")
    level_stats = (
        histogram.withColumn("rung", explode(sequence(lit(0), lit(MAX_LEVEL))))
        .groupBy("stratum", "rung")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(is_rejected * col("good")).alias("n_good_rejected"),
            F.sum((1 - is_rejected) * col("bad")).alias("n_bad_kept"),
        )
    )
    n_good = col("n_good")
    n_rejected = col("n_good_rejected")
    n_errors = n_rejected + col("n_bad_kept")
    stratum_window = Window.partitionBy("stratum")
    return (
        level_stats.filter(n_rejected <= max_false_rejection * n_good)
        .withColumn("p_value", binomial_cdf(n_rejected, n_good, max_false_rejection))
        .filter(col("p_value") <= (1 - confidence) / n_strata)
        .withColumn("is_best", n_errors == F.min(n_errors).over(stratum_window))
        .filter("is_best")
        .withColumn("middle", percentile_approx("rung", 0.5).over(stratum_window))
        .filter(col("rung") == col("middle"))
        .drop("is_best", "middle")
    )


def apply_cutoffs(signals: DataFrame, levels: DataFrame) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. Only the base rules apply to uncalibrated strata."""
    stratum_levels = KeyedAggregate(levels.select("stratum", "rung"), ["stratum"])
    failed = [
        when(col("rung") < _passing_level(rule), rule) for rule in STRICTEST_CUTOFFS
    ]
    return (
        stratum_levels.join_to(signals, col("doc_id"), "left")
        .withColumn("failed_rules", array_compact(array(*failed)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial CDF at ``successes``, summed in log space to avoid underflow."""
    log_odds = math.log(probability) - math.log1p(-probability)

    def add_term(acc: Column, count: Column) -> Column:
        term = acc["term"] + log((trials - count + 1) / count) + log_odds
        total = greatest(acc["total"], term) + log1p(exp(-F.abs(acc["total"] - term)))
        return struct(term.alias("term"), total.alias("total"))

    log_p_zero = trials * math.log1p(-probability)
    counts = F.slice(sequence(lit(0).cast("long"), successes), 2, successes.cast("int"))
    initial = struct(log_p_zero.alias("term"), log_p_zero.alias("total"))
    return exp(aggregate(counts, initial, add_term)["total"])


def _passing_level(rule: str) -> Column:
    """Return the strictest level at which a document passes ``rule``."""
    ratio_to_cutoff = greatest(col(rule) / STRICTEST_CUTOFFS[rule], lit(1.0))
    return ceil(log(LEVEL_RATIO, ratio_to_cutoff))


def _overall_passing_level() -> Column:
    return greatest(*map(_passing_level, STRICTEST_CUTOFFS)).alias("passed")


def _safe_ratio(numerator: str, denominator: str) -> Column:
    return col(numerator) / greatest(denominator, lit(1))


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` in O(n log n) time, even for highly repetitive text.

    Each trigram's hash and position are packed into one integer for fast sorting. Only trigrams
    with a duplicate hash are then compared by their words.
    """
    words = col("words")

    def get_trigram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(3)]

    def pack_trigram(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(start)), 32) + start

    def unpack_trigram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("window"), start.alias("start")
        )

    def get_word_positions(entry: Column) -> Column:
        return sequence(entry["start"], entry["start"] + 2)

    # The last two trigrams are truncated, so they never match another.
    candidates = _duplicate_entries(
        transform(words, pack_trigram), lambda x: shiftright(x, 32)
    )
    duplicates = _duplicate_entries(
        transform(candidates, unpack_trigram), lambda x: x["window"]
    )
    positions = array_distinct(flatten(transform(duplicates, get_word_positions)))
    return df.withColumn("n_repeat_words", size(positions))


def _duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate key. Sorting must make equal keys adjacent."""

    def select_duplicates(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key(entry).isin(key(get(ordered, i - 1)), key(get(ordered, i + 1)))

        return F.filter(ordered, is_duplicate)

    return let(sort_array(entries), select_duplicates)


def _count_duplicates(values: Column) -> Column:
    """Count duplicate values, excluding the first occurrence of each."""

    def count_adjacent_duplicates(ordered: Column) -> Column:
        return size(F.filter(ordered, lambda value, i: value == get(ordered, i - 1)))

    return let(sort_array(values), count_adjacent_duplicates)
