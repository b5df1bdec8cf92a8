"""Readers for a dataset stored as ``<name>.parquet`` tables in a single directory."""

from pyspark.sql import DataFrame, SparkSession

from footfall.storage.paths import SharedPath

SCHEMAS = {
    "access_log": "line_id bigint, file_name string, line string",
    "log_messages": (
        "msg_offset bigint, topic string, partition_no bigint, arrived_at timestamp, "
        "msg_key string, line string"
    ),
    "socket_lines": "line_id bigint, arrived_at timestamp, line string",
    "ip_range_lines": "line_no bigint, line string",
    "ip_range_next_lines": "line_no bigint, line string",
    "board_lines": "line_no bigint, line string",
    "place_regions": "place_prefix string, region_name string, domestic boolean",
    "agent_rules": "rule_no bigint, marker string, agent_family string, robot boolean",
    "ip_verdicts": "verdict_id bigint, ip string, abusive boolean, reviewed_at timestamp",
}


def read_table(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    """Read a table from the dataset using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{dataset_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, dataset_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table from the dataset as a stream, starting at its first file."""
    path = f"{dataset_dir}/{name}.parquet"
    if SharedPath(spark, path).is_file():
        # The file stream source accepts a directory or a glob, but not a plain path to a single file.
        path = f"{dataset_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
