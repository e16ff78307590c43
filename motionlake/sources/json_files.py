"""Read folders of raw JSON messages exported by phones.

Files ending in ``.jsonl`` contain one message per line. All other files contain a single message
or an array of messages.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    forall,
    lit,
    posexplode_outer,
    replace,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from motionlake.common.frames import compute_once
from motionlake.functions import json_tokens as J
from motionlake.sources.tables import file_stream

JSONL_SUFFIX = ".jsonl"


def read_items(
    spark: SparkSession, paths: str | list[str], as_stream: bool = False
) -> DataFrame:
    """Read raw ``text``, with one row per line for JSON Lines files and one per file otherwise.

    Rows with blank text are dropped. ``source_file`` is the file name and ``landed_at`` is its
    modification time.
    """

    def read(**options) -> DataFrame:
        # Spark reports URL-encoded file names but leaves "+" literal, so escape it before decoding.
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
        reader = file_stream(spark) if as_stream else spark.read
        return reader.text(paths, **options).select(
            file_name.alias("source_file"),
            col("_metadata.file_modification_time").alias("landed_at"),
            col("value").alias("text"),
        )

    lines_df = read(lineSep="\n").filter(_is_json_lines())
    whole_files_df = read(wholetext=True).filter(~_is_json_lines())
    return lines_df.unionByName(whole_files_df).filter(~J.is_blank(col("text")))


def split_items(items_df: DataFrame) -> DataFrame:
    """Explode items into one row per message, with its ``position`` and JSON ``token``.

    A malformed item produces a single row with ``corrupt_text`` set. A whole file must be split
    by a single task, but its messages can then be parsed in parallel.
    """
    document = col("document")
    elements = col("elements")
    parsed_elements = when(J.is_object(document), array(document)).when(
        J.is_array(document) & ~_is_json_lines(), J.parse(document, ArrayType(J.TOKEN))
    )
    messages = when(forall(elements, J.is_object), elements)
    return (
        items_df.transform(compute_once, document=J.document(col("text")))
        .transform(compute_once, elements=parsed_elements)
        .withColumn("corrupt_text", when(messages.isNull(), col("text")))
        .select("*", posexplode_outer(messages).alias("position", "token"))
        .filter(coalesce("token", "corrupt_text").isNotNull())
        .drop("text", "document", "elements")
    )


def stream_json_uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream messages from incoming files, treating each message as a separate upload.

    Files have no request IDs, so ``upload_id`` is a hash of the file name, array position and body.
    It is stable across retries, and duplicate lines within a file share the same ID.
    """
    body = coalesce(J.render(col("token")), "corrupt_text")
    return split_items(read_items(spark, source_dir, as_stream=True)).select(
        xxhash64("source_file", "position", body).alias("upload_id"),
        col("landed_at").alias("received_at"),
        body.alias("body"),
    )


def _is_json_lines() -> Column:
    return col("source_file").endswith(JSONL_SUFFIX)
