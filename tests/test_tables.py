"""Tests for table storage, scratch directories and topics."""

import random
from contextlib import suppress
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from freightlake.quality.transport import find_offset_gaps
from freightlake.runtime.files import Folder
from freightlake.runtime.scratch import (
    IterationCheckpointer,
    scratch_folder,
    scratch_scope,
)
from freightlake.schema import MESSAGE
from freightlake.sources.folders import AppendFolder, KeyedFolder
from freightlake.sources.tables import BatchId, CatalogTable, Layout
from freightlake.sources.topics import FolderTopic, KafkaTopic
from freightlake.streaming.ingest import ingest
from tests.builders import DAY, at, make_df, message
from tests.compare import assert_same_rows, sorted_tuples

DAILY_LAYOUT = Layout(keys=("k",), day_of="t")


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from (key, day, value) tuples."""

    def build_df(*entries):
        records = [
            (k, None if day is None else at(day * DAY), v) for k, day, v in entries
        ]
        return spark.createDataFrame(records, "k string, t timestamp, v int")

    return build_df


@pytest.fixture
def table(spark, tmp_path):
    return KeyedFolder(spark, str(tmp_path / "a table"), DAILY_LAYOUT)


def inject_failure(df):
    return df.withColumn("v", when(col("k") == "b", raise_error("lost")).otherwise(0))


@pytest.mark.parametrize("layout", [DAILY_LAYOUT, Layout(keys=("k",))])
def test_merge_updates_inserts_and_deletes(spark, tmp_path, rows, layout):
    table = KeyedFolder(spark, str(tmp_path), layout)
    assert not table.exists()
    table.merge(rows(("a", 0, 1), ("b", None, 2), ("c", 1, 3), ("d", 1, 4)))
    for _ in range(2):
        upserts = rows(("a", 5, None), ("b", 1, 7), ("e", None, 5))
        table.merge(upserts, remove=rows(("c", 0, 0), ("a", 0, 0)))
        assert sorted_tuples(table.read(), "k", "v") == [
            ("a", None),
            ("b", 7),
            ("d", 4),
            ("e", 5),
        ]


def test_random_merges_match_reference_dict(table, rows, any_slices):
    rng, expected = random.Random(0), {}
    for step in range(10):
        delete_keys = rng.sample("abcdefghij", rng.randrange(3))
        upsert_keys = rng.sample("abcdefghij", rng.randrange(6))
        upserts = [(key, rng.choice([0, 0, 1, None]), step) for key in upsert_keys]
        table.merge(rows(*upserts), remove=rows(*((key, 0, 0) for key in delete_keys)))
        remaining = {
            key: value for key, value in expected.items() if key not in delete_keys
        }
        expected = remaining | dict.fromkeys(upsert_keys, step)
        assert sorted_tuples(table.read(), "k", "v") == sorted(expected.items())
        assert sorted_tuples(pq.read_table(table.location), "k", "v") == sorted(
            expected.items()
        )


def test_merge_rewrites_only_partitions_with_matched_rows(table, rows):
    table.replace(rows(("a", 0, 1), ("b", 0, 2), ("c", 1, 3), ("d", 2, 4)))
    original_files = set(table.read().inputFiles())
    table.merge(rows(("a", 1, 9), ("e", 2, 5)))
    removed_files = original_files - set(table.read().inputFiles())
    assert {Path(file).parent.name for file in removed_files} == {"utc_day=2025-01-06"}


def test_merge_prunes_partitions_when_key_includes_timestamp(spark, tmp_path, rows):
    table = KeyedFolder(spark, str(tmp_path), Layout(keys=("k", "t"), day_of="t"))
    table.replace(rows(("a", 0, 1), ("a", 1, 2)))
    for file in tmp_path.glob("*/utc_day=2025-01-06/*.parquet"):
        # Corrupt the file on purpose so that any attempt to read it fails.
        file.write_text("not Parquet")
    table.merge(rows(("a", 1, 9)))
    assert sorted_tuples(table.read(["2025-01-07"]), "v") == [(9,)]


def test_read_scans_only_requested_partitions(table, rows):
    table.replace(rows(("a", 0, 1), ("b", 1, 2), ("c", None, 3)))
    partition_df = table.read(["2025-01-07", "2030-01-01"])
    assert sorted_tuples(partition_df, "k") == [("b",)]
    assert len(partition_df.inputFiles()) == 1


def test_repartitioned_input_writes_one_file_per_date_partition(table, rows):
    table.replace(rows(*((f"k{n}", n % 5, n) for n in range(500))).repartition(16))
    assert len(table.read().inputFiles()) == 5


def test_insert_only_merge_does_not_rewrite_partition(table, rows):
    table.replace(rows(("a", 0, 1)))
    original_files = set(table.read().inputFiles())
    assert table.merge(rows(("b", 0, 2), ("c", 0, 3))) == 2
    assert original_files < set(table.read().inputFiles())


@pytest.mark.parametrize("write", [KeyedFolder.merge, KeyedFolder.replace])
def test_failed_write_leaves_table_unchanged(table, rows, write):
    table.merge(rows(("a", 0, 1)), progress="first")
    with pytest.raises(Exception, match="lost"):
        write(table, inject_failure(rows(("a", 0, 2), ("b", 1, 3))))
    assert sorted_tuples(table.read(), "k", "v") == [("a", 1)]
    assert table.progress() == "first"


def test_merge_is_atomic_when_any_rename_fails(table, rows, monkeypatch):
    initial_state = ([("a", 1), ("b", 2)], "first")
    merged_state = ([("a", 9), ("b", 2), ("c", 9)], "second")
    original_rename = Folder.rename
    for allowed_renames in count():
        table.replace(rows(("a", 0, 1), ("b", 0, 2)), progress="first")
        side_effects = iter(
            [original_rename] * allowed_renames
            + [MagicMock(side_effect=ConnectionError)]
        )
        with monkeypatch.context() as patch, suppress(ConnectionError):
            patch.setattr(
                Folder,
                "rename",
                lambda *args, effects=side_effects: next(effects)(*args),
            )
            table.merge(rows(("a", 0, 9), ("c", 1, 9)), progress="second")
            break
        assert (sorted_tuples(table.read(), "k", "v"), table.progress()) in (
            initial_state,
            merged_state,
        )
    assert (sorted_tuples(table.read(), "k", "v"), table.progress()) == merged_state


def test_replace_can_read_from_target_table(table, rows):
    table.replace(rows(("a", 0, 1)))
    table.replace(table.read().withColumn("v", col("v") + 1))
    assert sorted_tuples(table.read(), "v") == [(2,)]


def test_merge_preserves_progress_marker_when_omitted(table, rows):
    table.merge(rows(("a", 0, 1)), progress="1")
    table.merge(rows(("b", 0, 1)))
    assert table.progress() == "1"


def test_merge_rejects_mismatched_columns(table, rows):
    table.merge(rows(("a", 0, 1)))
    with pytest.raises(ValueError, match="columns"):
        table.merge(rows(("a", 0, 1)).drop("v"))


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_text("next", "first writer")
    with pytest.raises(FileExistsError):
        folder.write_text("next", "second writer")
    assert folder.read_text("next") == "first writer"


def test_append_is_idempotent_and_preserves_existing_files(spark, tmp_path, rows):
    path = str(tmp_path / "log")
    rows(("old", 0, 0)).write.parquet(path)
    log_table = AppendFolder(spark, path, rows().schema)
    with pytest.raises(Exception, match="lost"):
        log_table.append(
            inject_failure(rows(("a", 0, 1), ("b", 0, 2))), BatchId("one", 0)
        )
    for batch_id in (BatchId("one", 0), BatchId("one", 0), BatchId("another", 0)):
        log_table.append(rows((batch_id.writer, 0, 1)), batch_id)
    assert sorted_tuples(log_table.read(), "k") == [("another",), ("old",), ("one",)]


def test_catalog_table_tracks_progress_and_supports_create_replace_append(spark, rows):
    table = CatalogTable(spark, f"default.t{uuid4().hex}", "parquet", DAILY_LAYOUT)
    assert (table.exists(), table.progress()) == (False, None)
    table.merge(rows(("a", 0, 1), ("b", 1, 2)), progress="it's 7")
    assert table.progress() == "it's 7"
    assert sorted_tuples(table.read(["2025-01-07"]), "k") == [("b",)]
    table.replace(rows(("c", 0, 3)))
    table.append(rows(("d", 0, 4)), BatchId.unique())
    assert sorted_tuples(table.read(), "k") == [("c",), ("d",)]


def test_catalog_merge_resolves_but_requires_transactional_format(spark, rows):
    table = CatalogTable(spark, f"default.t{uuid4().hex}", "parquet", DAILY_LAYOUT)
    table.replace(rows(("a", 0, 1)))
    with pytest.raises(PySparkException, match="MERGE INTO TABLE"):
        table.merge(rows(("b", 0, 2)), remove=rows(("a", 0, 1)))


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    outer = Folder(spark, scratch_folder(spark))
    with scratch_scope():
        inner = Folder(spark, scratch_folder(spark))
        assert inner.exists()
    assert (outer.exists(), inner.exists()) == (True, False)


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.advance(spark.range(3))
    second_df = checkpointer.advance(first_df.where("id > 0"))
    assert second_df.count() == 2
    assert not any(Folder(spark, file).exists() for file in first_df.inputFiles())


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_folder_topic_preserves_per_key_order_without_offset_gaps(
    spark, lake, any_slices
):
    topic = FolderTopic(spark, f"{lake.root}/topic")
    for numbers in (range(20), range(20, 40)):
        messages = [(bytes([n % 3]), bytes([n])) for n in numbers]
        topic.send(spark.createDataFrame(messages, ["key", "value"]))
    topic_rows = sorted_tuples(
        topic.read(), "msg_key", "msg_partition", "msg_offset", "msg_value"
    )
    assert [row[3][0] for row in topic_rows] == sorted(range(40), key=lambda n: n % 3)
    assert (
        len({row[:2] for row in topic_rows}),
        len({row[1:3] for row in topic_rows}),
    ) == (3, 40)
    ingest(topic.stream(), lake).awaitTermination()
    assert find_offset_gaps(lake.bronze.read(), topic.read()).isEmpty()


def test_kafka_topic_reads_from_earliest_offset_and_omits_secrets_from_repr(spark):
    messages = make_df(spark, [message(1, "{}")], MESSAGE)
    mock_spark = MagicMock(conf=spark.conf)
    mock_options = mock_spark.readStream.format.return_value.options
    mock_options.return_value.load.return_value = messages.toDF(
        "key", "value", "topic", "partition", "offset", "timestamp"
    ).withColumn("timestampType", lit(0))
    # Dummy password, used only in this test.
    topic = KafkaTopic(
        mock_spark, "broker:9092", options={"kafka.ssl.key.password": "made-up"}
    )

    assert_same_rows(topic.stream(), messages)
    assert mock_options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "shipment_events",
        "minPartitions": "8",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500000000",
        "kafka.ssl.key.password": "made-up",
    }
    assert "made-up" not in repr(topic)


def test_kafka_topic_sends_with_acks_all(spark):
    messages = MagicMock()
    KafkaTopic(spark, "broker:9092", "scans").send(messages)
    options = messages.select.return_value.write.save.call_args.kwargs
    assert (
        options.items()
        >= {"format": "kafka", "topic": "scans", "kafka.acks": "all"}.items()
    )
