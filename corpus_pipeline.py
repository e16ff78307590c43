"""Build a training mix from a raw corpus in five stages.

Each stage reads the previous stage's output and writes its own as Parquet to the shared directory
before the next one starts. Stages select the ``documents`` columns, dropping any extra columns and
rows with a null ``doc_id``. Empty input produces empty output. Duplicate ``doc_id`` values remain
until the third stage, which keeps the row whose text sorts last.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from motionlake.common.files import Location
from motionlake.common.workspace import freeing_scratch
from motionlake.llm.corpus import WORD, publish, stage
from motionlake.llm.decontamination import drop_contaminated
from motionlake.llm.jaccard_join import drop_near_duplicates
from motionlake.llm.language_id import (
    fit_cutoffs,
    fit_languages,
    filter_by_language_score,
)
from motionlake.llm.line_dedup import dedup_lines
from motionlake.llm.mixing import SizedCorpus, apply_mix, plan_mix
from motionlake.llm.queries import SOURCE_WEIGHTS
from motionlake.llm.tables import read_documents, read_table
from motionlake.session import get_session

log = logging.getLogger("motionlake.corpus_pipeline")

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no labelled language."""
    docs = docs.select(COLUMNS)
    return filter_by_language_score(
        docs, fit_languages(docs), cutoffs=fit_cutoffs(docs)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the first document that contains it.

    Documents that lose all their words are dropped. Null text becomes an empty string, and
    ``n_chars`` is recomputed.
    """
    deduped = dedup_lines(docs, carry=["lang", "source"])
    deduped = deduped.filter((col("n_dropped") == 0) | col("text").rlike(WORD))
    return deduped.withColumn("n_chars", length("text").cast("long")).select(COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first document per near-duplicate cluster, plus all documents with no words."""
    return drop_near_duplicates(docs.select(COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, or a passage from one."""
    return drop_contaminated(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents by source weight. ``copy`` indexes the repeated rows."""
    corpus = SizedCorpus(docs)
    plan = plan_mix(corpus, corpus.repeating_weights(SOURCE_WEIGHTS))
    return apply_mix(docs.select(COLUMNS), plan)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


@freeing_scratch()
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for stage_number, (name, transform) in enumerate(STAGES, start=1):
        docs = stage(
            transform(spark, docs, sf_dir), name, lasting=stage_number == len(STAGES)
        )
    return docs


def build(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage under ``folder`` and skip completed stages.

    A failed job resumes at the interrupted stage. The input must not change between runs. Raises
    ``ValueError`` if ``folder`` was initialised for a different input directory.
    """
    root = Location(spark, folder)
    input_uri = Location(spark, sf_dir).uri
    input_marker = root / "_input"
    if not input_marker.exists():
        input_marker.write_text(input_uri)
    if (recorded_uri := input_marker.read_text()) != input_uri:
        raise ValueError(
            f"{root} holds the stages of {recorded_uri}, not of {input_uri}"
        )

    docs = read_documents(spark, sf_dir)
    for name, transform in STAGES:
        stage_dir = root / name
        if not stage_dir.exists():
            with freeing_scratch():
                publish(transform(spark, docs, sf_dir), root.uri, name)
        docs = spark.read.parquet(stage_dir.uri)
        log.info("%s holds %d rows", stage_dir, docs.count())
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Build a training mix, or resume an interrupted build."""
    parser = argparse.ArgumentParser("corpus_pipeline", description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder of documents and benchmark"
    )
    parser.add_argument(
        "--folder", required=True, help="where each stage's result is kept"
    )
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    build(get_session("motionlake corpus pipeline"), options.data, options.folder)


if __name__ == "__main__":
    main()
