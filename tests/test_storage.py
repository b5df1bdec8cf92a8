"""Tests for tables, report stores and scratch directories."""

import json
from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from footfall.operators.ranking import sum_counts_by
from footfall.storage.changelog import ChangeLog
from footfall.storage.scratch import checkpoint, create_scratch_dir, get_checkpoint_dir
from footfall.storage.stores import FileStore, MongoStore
from footfall.storage.tables import ParquetTable
from footfall.storage.timeline import TimePartitionedTable
from tests.support import assert_rows_equal, list_data_files, create_dataframe

SCHEMA = "key string, num bigint, part bigint"


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, f"{tmp_path}/table", SCHEMA, ["part"])


def add(table, change_id, rows):
    table.fold(
        change_id,
        create_dataframe(table.spark, SCHEMA, rows),
        lambda combined_df: sum_counts_by(combined_df, "part", "key"),
    )


def test_replace_overwrites_only_input_partitions(spark, table):
    assert_rows_equal(table.read(), [])
    assert sorted(
        table.replace(create_dataframe(spark, SCHEMA, [("a", 1, 1), ("b", 2, 2)]))
    ) == ["1", "2"]
    table.replace(create_dataframe(spark, SCHEMA, [("c", 3, 2)]))
    assert table.replace(create_dataframe(spark, SCHEMA, [])) == []
    assert_rows_equal(table.read(), [("a", 1, 1), ("c", 3, 2)])
    assert_rows_equal(table.read([2, 7]), [("c", 3, 2)])


def test_supports_any_valid_date_as_partition_value(spark, tmp_path):
    days = [date(1, 1, 1), date(1582, 10, 10), date(2024, 2, 29), date(9999, 12, 31)]
    df = create_dataframe(
        spark, "text string", [(str(day),) for day in days]
    ).withColumn("day", F.to_date("text"))
    table = ParquetTable(spark, str(tmp_path), "text string, day date", ["day"])
    assert sorted(table.replace(df)) == [str(day) for day in days]
    assert_rows_equal(table.read(days), [(str(day), day) for day in days])


def test_changes_are_idempotent(table):
    add(table, 0, [("a", 1, 1), ("b", 1, 2)])
    for change_id in (1, 1, 0):
        add(table, change_id, [("a", 5, 1), ("c", 1, 1)])
    assert_rows_equal(table.read(), [("a", 6, 1), ("b", 1, 2), ("c", 1, 1)])


@pytest.mark.parametrize("after_writing", [False, True])
def test_retry_applies_interrupted_change_exactly_once(table, after_writing):
    def failing_replace(df, covering):
        if after_writing:
            ParquetTable.replace(table, df.filter("part = 1"))
        raise OSError("the cluster went away")

    increments = [("a", 1, 1), ("b", 1, 2)]
    add(table, 0, increments)
    with patch.object(table, "replace", failing_replace), pytest.raises(OSError):
        add(table, 1, increments)
    add(table, 1, increments)
    assert_rows_equal(table.read(), [("a", 2, 1), ("b", 2, 2)])


def test_change_clears_covered_partition_with_no_new_rows(table):
    add(table, 0, [("a", 1, 1), ("b", 1, 3)])
    table.change(
        1,
        lambda: table.read([1]).withColumn("part", F.lit(2).cast("long")),
        covering=[1],
    )
    assert_rows_equal(table.read(), [("a", 1, 2), ("b", 1, 3)])


def test_time_partitions_align_with_writes_and_hour_boundaries(spark, tmp_path):
    partitioned_table = TimePartitionedTable(
        spark, str(tmp_path), "time timestamp", "time"
    )

    def write_timestamps(*seconds):
        slots = partitioned_table.slots_for(
            range(second, second + 10) for second in seconds
        )
        df = create_dataframe(spark, "second bigint", [(second,) for second in seconds])
        partitioned_table.put(
            df.select(F.timestamp_seconds("second").alias("time")), slots
        )
        return slots

    assert write_timestamps(-20, 0, 500, 3590, 3700) == [
        range(-3600, -10),
        range(0, 3600),
        range(3600, 3710),
    ]
    assert write_timestamps(3710) == write_timestamps(3710) == [range(3710, 3720)]
    assert write_timestamps(3650, 3800) == [range(3600, 3710), range(3720, 3810)]
    with patch.object(
        ParquetTable, "partitions", autospec=True, side_effect=ParquetTable.partitions
    ) as partitions_spy:
        assert partitioned_table.slots_since(3710) == [
            range(3710, 3720),
            range(3720, 3810),
        ]
    assert [call.args[1:] for call in partitions_spy.call_args_list] == [(3600,)]
    stored_df = partitioned_table.rows().select(F.unix_seconds("time"))
    assert_rows_equal(
        stored_df, [(second,) for second in (-20, 0, 500, 3590, 3650, 3710, 3800)]
    )


def test_changelog_compaction_preserves_rows_and_avoids_reading_old_changes(
    spark, tmp_path
):
    changelog = ChangeLog(spark, str(tmp_path), "key string, num bigint", ["key"])
    changelog.compact()
    for epoch, rows in enumerate(
        [[("a", 1), (None, 1), ("c", 1)], [("a", None)], [], [(None, 3)]]
    ):
        changelog.put(create_dataframe(spark, "key string, num bigint", rows), epoch)
    changelog.compact()
    for superseded_file in list_data_files(tmp_path / "changes" / "epoch=0"):
        # Corrupt the file so that the test fails if it is read again.
        superseded_file.write_bytes(b"no longer Parquet")
    assert_rows_equal(changelog.read(), [("a", None), (None, 3), ("c", 1)])


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_file_store_appends_and_preserves_empty_strings(spark, tmp_path, file_format):
    store = FileStore(str(tmp_path), file_format)
    schema = "ip string, num string"
    rows = [("", "1"), (None, "2")]
    assert_rows_equal(store.read(spark, "views", schema), [])
    store.append("views", create_dataframe(spark, schema, rows))
    store.append("views", create_dataframe(spark, schema, rows))
    assert_rows_equal(store.read(spark, "views", schema), rows * 2)


def test_mongo_document_id_is_stable_across_upserts(spark, tmp_path):
    class RecordingWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, rows):
            with open(self.options["record"], "a") as output_file:
                output_file.writelines(
                    json.dumps([self.options, row.asDict()]) + "\n" for row in rows
                )
            return WriterCommitMessage()

    class CollectionNameReader(DataSourceReader):
        def __init__(self, options):
            self.name = f"{options['database']}.{options['collection']}"

        def read(self, partition):
            yield (self.name,)

    class FakeMongoDataSource(DataSource):
        @classmethod
        def name(cls):
            return "mongodb"

        def reader(self, schema):
            return CollectionNameReader(self.options)

        def writer(self, schema, overwrite):
            assert not overwrite
            return RecordingWriter(self.options)

    spark.dataSource.register(FakeMongoDataSource)
    output_path = tmp_path / "record"
    store = MongoStore("mongodb://db.example", "traffic", {"record": str(output_path)})
    for top_ip in ("a", "b"):
        df = create_dataframe(
            spark, "slot bigint, rank_no bigint, ip string", [(10, 1, top_ip)]
        )
        store.put("leaders", df, ["slot", "ip"], ["slot", "rank_no"])

    (options, first_doc), (_, second_doc) = map(
        json.loads, output_path.read_text().splitlines()
    )
    expected_options = {
        "connection.uri": "mongodb://db.example",
        "database": "traffic",
        "collection": "leaders",
    }
    assert options.items() >= expected_options.items()
    assert first_doc == {
        "_id": '{"writer":"batch","slot":10,"rank_no":1}',
        "slot": 10,
        "ip": "a",
        "writer": "batch",
    }
    assert second_doc == first_doc | {"ip": "b"}
    assert_rows_equal(
        store.read(spark, "leaders", "name string"), [("traffic.leaders",)]
    )


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    root = get_checkpoint_dir(spark)
    first_dir = create_scratch_dir(spark)
    second_dir = create_scratch_dir(spark)
    assert first_dir != second_dir and first_dir.startswith(root)
    checkpoint(spark.range(3))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    assert any(checkpoint_dir.glob("rdd-*/part-*"))


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
