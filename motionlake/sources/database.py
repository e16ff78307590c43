"""JDBC access to relational database tables."""

import logging
import os
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from motionlake.common.frames import cached, empty_dataframe
from motionlake.common.joins import join_null_safe
from motionlake.common.workspace import is_local_mode
from motionlake.functions.columns import finite_or_null
from motionlake.schemas import MEANS, TABLE_SCHEMAS, WINDOW_COLUMNS, WINDOW_KEY

log = logging.getLogger(__name__)

REVISION_KEY = ("batch_id", *WINDOW_KEY)
ROWS_PER_INSERT = 10_000
# Spark config key for the default JDBC URL, used by jobs that are not given a database.
URL_CONFIG_KEY = "spark.motionlake.database.url"
# JDBC option -> environment variable. Using the environment keeps credentials off the command line.
CREDENTIAL_ENV_VARS = {
    "user": "MOTIONLAKE_DB_USER",
    "password": "MOTIONLAKE_DB_PASSWORD",
}


def get_credentials_from_env() -> dict[str, str]:
    """Return JDBC options for the credentials that are set in the environment."""
    return {
        option: os.environ[env_var]
        for option, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }


@dataclass(frozen=True)
class DatabaseTable:
    """A database table accessed over JDBC.

    ``options`` are Spark's JDBC options, such as ``user``, ``password`` and ``batchsize``.
    ``connections`` is the maximum number of tasks that access the database concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def at(cls, spark: SparkSession, address: str, default_table: str) -> Self:
        """Parse ``<JDBC URL>#table?option=value&...``, adding credentials from the environment.

        Accepts ``connections`` and Spark's JDBC options, such as ``driver`` and ``batchsize``.
        """
        url, _, fragment = address.partition("#")
        table, _, query_string = fragment.partition("?")
        options = dict(parse_qsl(query_string)) | get_credentials_from_env()
        connections = int(options.pop("connections", cls.connections))
        return cls(spark, url, table or default_table, options, connections)

    def __str__(self) -> str:
        return f"database table {self.table}"

    def create_if_missing(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        self._write(empty_dataframe(self.spark, schema), "ignore")

    def recreate(self, schema: StructType | str) -> None:
        """Drop the table if it exists and recreate it empty."""
        self._write(empty_dataframe(self.spark, schema), "overwrite")

    def insert(self, df: DataFrame) -> None:
        """Insert rows, using one transaction per partition."""
        self._write(df, "append")

    def count(self) -> int:
        """Return the row count, computed in the database."""
        return int(
            self._select(f"SELECT COUNT(*) AS n_rows FROM {self.table}").first()[0]
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        options = {
            "numPartitions": self.connections,
            "batchsize": ROWS_PER_INSERT,
            **self.options,
        }
        df.write.save(
            format="jdbc", mode=mode, url=self.url, dbtable=self.table, **options
        )

    def _select(self, query: str, **options) -> DataFrame:
        # Most databases pad or case-fold strings in comparisons, so filter in Spark for those.
        supports_exact_match = self.url.startswith("jdbc:postgresql")
        options = {"pushDownPredicate": supports_exact_match, **self.options, **options}
        return self.spark.read.load(
            format="jdbc", url=self.url, dbtable=f"({query}) q", **options
        )

    def _quote(self, column: str) -> str:
        quote_char = "`" if self._is_mysql() else '"'
        return f"{quote_char}{column}{quote_char}"

    def _is_mysql(self) -> bool:
        return self.url.startswith(("jdbc:mysql", "jdbc:mariadb"))


@dataclass(frozen=True)
class MetricsDatabase(DatabaseTable):
    """A changelog table with one row per ``batch_id``, window and sensor."""

    table: str = "sensor_metrics"

    def exists(self) -> bool:
        """Return whether the table has any rows. Creates an empty table if it is missing."""
        return self._batch_range() is not None

    def append(self, metrics: DataFrame, batch_id: int) -> None:
        """Append the window metrics of one micro-batch."""
        self.load(metrics.withColumn("batch_id", lit(batch_id).cast("long")))

    def load(self, changelog: DataFrame) -> None:
        """Insert only the revisions missing from the table, so a failed load is safe to retry.

        NaN and infinite means are stored as null, since not every database supports them.
        """
        self.create_if_missing(TABLE_SCHEMAS["sensor_metrics"])
        means = [finite_or_null(name).alias(name) for name in MEANS]
        with cached(
            changelog.select("batch_id", *WINDOW_COLUMNS, *means).distinct()
        ) as revisions:
            min_batch_id, max_batch_id = revisions.agg(
                F.min("batch_id"), F.max("batch_id")
            ).first()
            if min_batch_id is not None:
                existing_keys = self._scan(min_batch_id, max_batch_id).select(
                    *REVISION_KEY
                )
                self.insert(
                    join_null_safe(revisions, existing_keys, REVISION_KEY, "anti")
                )
                log.info("%s holds batches %d to %d", self, min_batch_id, max_batch_id)

    def read(self) -> DataFrame:
        """Read all revisions, deduplicating inserts that Spark retried after losing an executor."""
        return self._scan(*(self._batch_range() or (0, 0))).distinct()

    def newest_rows(
        self, sensors: Sequence[str], limit: int, distinct_windows: bool = False
    ) -> DataFrame:
        """Return each sensor's latest ``limit`` revisions or windows, selected in the database."""
        self.create_if_missing(TABLE_SCHEMAS["sensor_metrics"])
        queries = [
            self._newest_query(sensor, limit, distinct_windows) for sensor in sensors
        ]
        panel_queries = [
            f"SELECT {index} AS panel, p.* FROM ({query}) p"
            for index, query in enumerate(queries)
        ]
        sensor_name = lit(list(sensors))[col("panel").cast("int")]
        df = self._select(" UNION ALL ".join(panel_queries)).withColumn(
            "sensor_name", sensor_name
        )
        return df.select("batch_id", *WINDOW_COLUMNS, *MEANS)

    def _newest_query(self, sensor: str, limit: int, distinct_windows: bool) -> str:
        if not sensor.isalnum():
            raise ValueError(f"{sensor!r} is not a plain sensor name")
        batch_col, end_col, sensor_col = map(
            self._quote, ("batch_id", "enddate", "sensor_name")
        )
        columns = ["batch_id", "startdate", "enddate", *MEANS]
        base_query = (
            f"SELECT DISTINCT {', '.join(map(self._quote, columns))} FROM {self.table}"
        )
        # Unlike "=", LIKE treats trailing spaces as significant and supports TEXT/CLOB columns.
        where_clause = f"WHERE {sensor_col} {'LIKE BINARY' if self._is_mysql() else 'LIKE'} '{sensor}'"
        limit_clause = (
            f"LIMIT {limit:d}"
            if self._is_mysql()
            else f"OFFSET 0 ROWS FETCH FIRST {limit:d} ROWS ONLY"
        )
        if not distinct_windows:
            return f"{base_query} {where_clause} ORDER BY {end_col} DESC, {batch_col} DESC {limit_clause}"
        windows_query = (
            f"SELECT {end_col} AS ending, MAX({batch_col}) AS newest FROM {self.table} {where_clause} "
            f"GROUP BY {end_col} ORDER BY ending DESC {limit_clause}"
        )
        return f"{base_query} JOIN ({windows_query}) w ON {end_col} = ending AND {batch_col} = newest {where_clause}"

    def _scan(self, min_batch_id: int, max_batch_id: int) -> DataFrame:
        """Read an inclusive range of batches over parallel connections, pushing the filter down."""
        batch_col = self._quote("batch_id")
        return self._select(
            f"SELECT * FROM {self.table} WHERE {batch_col} BETWEEN {min_batch_id:d} AND {max_batch_id:d}",
            partitionColumn="batch_id",
            lowerBound=min_batch_id,
            upperBound=max_batch_id,
            numPartitions=max(1, min(self.connections, max_batch_id - min_batch_id)),
        )

    def _batch_range(self) -> tuple[int, int] | None:
        self.create_if_missing(TABLE_SCHEMAS["sensor_metrics"])
        batch_col = self._quote("batch_id")
        query = f"SELECT MIN({batch_col}) AS lowest, MAX({batch_col}) AS highest FROM {self.table}"
        min_batch_id, max_batch_id = self._select(query).first()
        return None if min_batch_id is None else (int(min_batch_id), int(max_batch_id))


def new_metrics_table(spark: SparkSession) -> MetricsDatabase:
    """Return a uniquely named changelog table in the database configured by ``URL_CONFIG_KEY``.

    If no URL is configured, falls back to an embedded database. This only works in local mode,
    because executors in other processes cannot access it.
    """
    if url := spark.conf.get(URL_CONFIG_KEY, None):
        table = f"sensor_metrics_{uuid.uuid4().hex[:12]}"
        return MetricsDatabase(spark, url, table, get_credentials_from_env())
    if not is_local_mode(spark):
        raise ValueError(
            f"set {URL_CONFIG_KEY} to a JDBC URL that all executors can reach"
        )
    return MetricsDatabase(spark, in_memory_url(spark))


def in_memory_url(spark: SparkSession) -> str:
    """Return the URL of a new database in Spark's embedded Derby, visible only to this process."""
    # Derby would otherwise leave a log file in the working directory.
    if not spark._jvm.System.getProperty("derby.stream.error.file"):
        spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    return f"jdbc:derby:memory:metrics{uuid.uuid4().hex};create=true"
