"""SparkSession setup for the CLI."""

from pyspark.sql import SparkSession

from motionlake.streaming.settings import ROCKSDB_STATE_CONFIG

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    **ROCKSDB_STATE_CONFIG,
}


def get_session(app_name: str = "motionlake") -> SparkSession:
    """Return the active session unchanged, or create a new one.

    The master URL and resource settings come from spark-submit.
    """
    active_session = SparkSession.getActiveSession()
    return (
        active_session
        or SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()
    )
