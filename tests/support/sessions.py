"""Alternative Spark session configurations for tests."""

from pyspark.sql import SparkSession

from waystone import settings

STRESS_SETTINGS = {
    settings.ROWS_PER_KEY.key: 4,
    settings.ROWS_PER_BLOCK.key: 4,
    settings.BYTES_PER_BUCKET.key: 5000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.ansi.enabled": False,
    "spark.sql.session.timeZone": "Europe/Warsaw",
}


def create_stress_session(spark: SparkSession) -> SparkSession:
    """Create a session with non-default settings in which small inputs exercise the large-table code paths."""
    session = spark.newSession()
    for key, value in STRESS_SETTINGS.items():
        session.conf.set(key, value)
    return session
