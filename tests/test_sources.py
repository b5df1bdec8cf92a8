"""Tests for text file sources and feed subscriptions."""

import gzip

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from footfall.sources.feeds import Subscription, from_kafka_records
from footfall.sources.files import (
    read_log_files,
    read_numbered_lines,
    write_log_files,
    write_numbered_lines,
)
from tests.support import (
    assert_rows_equal,
    at,
    create_dataframe,
    create_numbered_lines_df,
)


def test_reads_log_files_recursively(spark, tmp_path):
    (tmp_path / "server").mkdir()
    (tmp_path / "a b+c.log").write_bytes(b'#head\r\n\r\n "x"\t\\ \r\nlast')
    (tmp_path / "server" / "b.log.gz").write_bytes(gzip.compress(b"same\nsame\n"))
    expected = [("a b+c.log", line) for line in ("#head", "", ' "x"\t\\ ', "last")]
    assert_rows_equal(
        read_log_files(spark, str(tmp_path)).drop("line_id"),
        expected + [("b.log.gz", "same")] * 2,
    )


def test_round_trip_preserves_log_lines_and_file_names(spark, tmp_path):
    rows = [
        (name, line)
        for name in ("a.log", "", "_x 1+1=2%20/y.log")
        for line in ("", "", " \u4f60 ")
    ]
    write_log_files(
        create_dataframe(spark, "file_name string, line string", rows),
        f"{tmp_path}/logs",
    )
    assert_rows_equal(read_log_files(spark, f"{tmp_path}/logs").drop("line_id"), rows)


def test_round_trip_preserves_byte_order_marks(spark, tmp_path):
    lines = ["\ufeffa", "\ufeff\ufeffb\ufeff", "\ufeff"]
    rows = [
        (f"{start}.log", line) for start in range(3) for line in lines[start:] + lines
    ]
    write_log_files(
        create_dataframe(spark, "file_name string, line string", rows).coalesce(1),
        f"{tmp_path}/logs",
    )
    assert_rows_equal(read_log_files(spark, f"{tmp_path}/logs").drop("line_id"), rows)


def test_line_ids_increase_within_each_log_file(spark, tmp_path, set_conf):
    line_counts = {"a.log": 700, "b.log": 30, "c.log": 1000}
    for name, line_count in line_counts.items():
        (tmp_path / name).write_text("".join(f"{n}\n" for n in range(line_count)))
    set_conf("spark.sql.files.maxPartitionBytes", "400")
    set_conf("spark.sql.files.openCostInBytes", "1")
    rows = sorted(read_log_files(spark, str(tmp_path)).collect())
    assert len({row.line_id for row in rows}) == len(rows)
    for name, line_count in line_counts.items():
        assert [int(row.line) for row in rows if row.file_name == name] == list(
            range(line_count)
        )


def test_lines_are_numbered_across_files_and_splits(
    spark, tmp_path, set_conf, many_tasks
):
    lines = [f"line {n}" if n % 7 else "" for n in range(1000)]
    write_numbered_lines(
        create_numbered_lines_df(spark, lines).repartition(5), f"{tmp_path}/lines"
    )
    set_conf("spark.sql.files.maxPartitionBytes", "400")
    set_conf("spark.sql.files.openCostInBytes", "1")
    assert_rows_equal(
        read_numbered_lines(spark, f"{tmp_path}/lines"), list(enumerate(lines, start=1))
    )


def test_subscription_starts_at_earliest_offset():
    assert Subscription(
        "a:9092,b:9092", "web, mobile,web", "reports", batch_limit=500
    ).kafka_options() == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "web,mobile",
        "groupIdPrefix": "reports",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }


def test_fixed_group_sets_kafka_group_id():
    options = Subscription("a:9092", "web", "reports", fixed_group=True).kafka_options()
    assert options["kafka.group.id"] == "reports" and "groupIdPrefix" not in options


@pytest.mark.parametrize("topics", [None, "", " , "])
def test_kafka_subscription_requires_topic(topics):
    with pytest.raises(ValueError, match="topic"):
        Subscription("a:9092", topics).kafka_options()


def test_decodes_kafka_values_as_lines(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    values = ["\u4f60\r\n".encode(), b"", None]
    records_df = create_dataframe(
        spark,
        schema,
        [(b"key", value, "web", 2, n, at(n)) for n, value in enumerate(values)],
    )
    expected = [
        ("web", 2, n, at(n), line) for n, line in enumerate(["\u4f60\r\n", "", None])
    ]
    log_append_time_df, create_time_df = (
        records_df.withColumn("timestampType", F.lit(timestamp_type))
        for timestamp_type in (1, 0)
    )
    assert_rows_equal(from_kafka_records(log_append_time_df), expected)
    assert_rows_equal(
        from_kafka_records(create_time_df, trust_shipper_time=True), expected
    )
    with pytest.raises(SparkRuntimeException, match="web needs LogAppendTime"):
        from_kafka_records(create_time_df).collect()
