"""Validate stored uploads against the gateway's rules, without publishing the uploads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from motionlake.common.frames import cached
from motionlake.operators.uploads import ACCEPTED, rejected_uploads, validate
from motionlake.sources.versioned_table import VersionedTable


def judge_uploads(uploads: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``verdicts`` and ``rejected`` tables under ``output_dir`` and return ``verdicts``.

    Each body is parsed once, and only the bodies of rejected uploads are retained.
    """
    spark = uploads.sparkSession
    verdicts = VersionedTable(spark, f"{output_dir}/verdicts")
    body_if_rejected = when(col("verdict") != ACCEPTED, col("body"))
    with cached(validate(uploads).withColumn("body", body_if_rejected)) as validated:
        VersionedTable(spark, f"{output_dir}/rejected").replace(
            rejected_uploads(validated)
        )
        verdicts.replace(
            validated.select("upload_id", "verdict", "status_code", "n_readings")
        )
    return verdicts.read()
