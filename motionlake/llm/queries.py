"""Queries that run the corpus operators with default settings on the tables in a data directory.

When an operator rewrites texts, its query returns their SHA-256 digests so runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from motionlake.llm.decontamination import find_contamination
from motionlake.llm.jaccard_join import near_duplicate_groups
from motionlake.llm.language_id import fit_languages, identify_languages
from motionlake.llm.line_dedup import dedup_lines
from motionlake.llm.mixing import SizedCorpus, plan_mix
from motionlake.llm.quality import evaluate_quality
from motionlake.llm.secret_scan import (
    NOVEL,
    SECRET_PATTERNS,
    learn_identifiers,
    scan_secrets,
)
from motionlake.llm.substring_dedup import remove_repeated_spans
from motionlake.llm.suffix_dedup import remove_repeats
from motionlake.llm.tables import read_documents, read_table
from motionlake.llm.token_counts import count_tokens, tokenizer_path

TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4_096
# Weights assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the 4,096-token context limit."""
    counts = count_tokens(read_documents(spark, data_dir), tokenizer_path(TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping each only in the first document that contains it."""
    return _replace_with_digest(dedup_lines(read_documents(spark, data_dir)))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter is ``held_out`` from training for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes its language's cutoffs."""
    results = evaluate_quality(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 13-word spans, keeping each only in the first document that contains it."""
    return _replace_with_digest(remove_repeated_spans(read_documents(spark, data_dir)))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with known-pattern counts and a digest."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(parts, ",")

    docs = read_documents(spark, data_dir)
    return scan_secrets(docs, learn_identifiers(docs)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ],
        sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(filter_spans(*SECRET_PATTERNS, NOVEL)).alias("spans"),
    )


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once in the corpus."""
    return _replace_with_digest(remove_repeats(read_documents(spark, data_dir)), "kept")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 80% on five-word shingles."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing a benchmark item, with the item, position and match closeness."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix 1.5 times the corpus size, with the number of words ``taken`` per document."""
    corpus = SizedCorpus(read_documents(spark, data_dir))
    plan = plan_mix(corpus, corpus.repeating_weights(SOURCE_WEIGHTS))
    sampled_words = (col("n_copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "n_copies"
    )


def _replace_with_digest(df: DataFrame, column: str = "text") -> DataFrame:
    return df.withColumn("kept_sha256", sha2(column, 256)).drop(column)
