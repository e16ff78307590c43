"""Rebuild the service health metrics table in the Spark catalog or in a database."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from motionlake.common.files import Location
from motionlake.common.frames import cached
from motionlake.operators.requests import application_metrics
from motionlake.schemas import TABLE_SCHEMAS
from motionlake.sources.database import DatabaseTable


def rebuild(
    requests: DataFrame, base_dir: str, table_name: str = "application_metrics"
) -> DataFrame:
    """Drop and recreate the table with its declared schema, then populate and return it.

    The table is external and each build writes to a new location under ``base_dir``, so dropping it
    does not delete files that a running query may still be reading.
    """
    spark = requests.sparkSession
    schema = _declared_schema()
    location = Location(spark, f"{base_dir}/build-{uuid.uuid4().hex}")
    location.make_folder()
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", {"table": table_name})
    spark.catalog.createTable(
        table_name, path=location.uri, source="parquet", schema=schema
    )
    application_metrics(requests).select(*schema.names).write.insertInto(table_name)
    return spark.table(table_name)


def rebuild_in_database(requests: DataFrame, table: DatabaseTable) -> None:
    """Drop and recreate a database table with the declared schema, then populate it.

    A task that fails just after committing is retried and inserts duplicate rows. The row count is
    therefore validated after the write. A mismatch fails the job, which is safe to rerun.
    """
    schema = _declared_schema()
    with cached(application_metrics(requests).select(*schema.names)) as metrics:
        expected_count = metrics.count()
        table.recreate(schema)
        table.insert(metrics)
    if (actual_count := table.count()) != expected_count:
        raise RuntimeError(
            f"{table} holds {actual_count} rows instead of {expected_count}; run the job again"
        )


def _declared_schema() -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS["application_metrics"])
