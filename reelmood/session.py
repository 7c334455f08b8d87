"""SparkSession setup with the configuration these jobs expect."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "reelmood") -> SparkSession:
    """Get or create a SparkSession. The master and resource settings come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF).getOrCreate()
