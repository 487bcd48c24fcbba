"""Readers for extracts, stored as one Parquet file or directory per input, named `<input>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from lakewarden import schemas

# Spark config key for the partition count to use before expensive per-row work, such as parsing JSON. Useful
# for inputs with too few Parquet row groups to use all cores. If unset, the input is not repartitioned.
REPARTITION_TASKS_KEY = "spark.lakewarden.spreadTasks"

EXTRACT_SCHEMAS = {
    "sensor_records": schemas.RECORD,
    "log_messages": schemas.MESSAGE,
    "raw_archive": schemas.RAW_MESSAGE,
    "security_events": schemas.EVENT,
    "bruteforce_history": schemas.BRUTEFORCE_ALERT,
    "portscan_history": schemas.PORTSCAN_ALERT,
    "sqli_history": schemas.SQLI_ALERT,
    "threat_feed": schemas.FEED_CHANGE,
    "ip_verdicts": schemas.IP_VERDICT,
    "path_verdicts": schemas.PATH_VERDICT,
}
ALERT_EXTRACTS = ("bruteforce_history", "portscan_history", "sqli_history")


def extract_path(data_dir: str, name: str) -> str:
    """Return the path of the named extract under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract with its declared schema."""
    return spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(
        extract_path(data_dir, name)
    )


def repartition_input(df: DataFrame) -> DataFrame:
    """Repartition to the count configured under `REPARTITION_TASKS_KEY`, if set."""
    num_partitions = df.sparkSession.conf.get(REPARTITION_TASKS_KEY, None)
    return df.repartition(int(num_partitions)) if num_partitions else df


def read_for_json(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract and, if configured, repartition it for CPU-bound JSON parsing or serialization."""
    return repartition_input(read_extract(spark, data_dir, name))
