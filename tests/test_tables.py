from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from itertools import permutations
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType
from cardsieve.operators import skew
from cardsieve.schemas import RAW_SCHEMA, SCORED_SCHEMA, TIME_COLUMN, build_schema
from cardsieve.scratch import materialize, scratch_folder
from cardsieve.sources.commits import CommitLog
from cardsieve.sources.files import StoragePath
from cardsieve.sources.splits import spread
from cardsieve.sources.tables import AppendTable, KeyedTable, SnapshotTable
from tests.builders import fail_first_task_attempt, make_df, make_transaction
from tests.comparison import assert_same_rows, collect_rows, get_shuffle_write_bytes

MONDAY = datetime(2024, 1, 29, 0, 10)
TUESDAY = datetime(2024, 1, 30, 23, 50)
ENTRIES_SCHEMA = build_schema(key=StringType(), version=LongType(), text=StringType())


def scored_rows(spark, *rows: tuple):
    return make_df(
        spark,
        (
            make_transaction(trans_num=id_, is_fraud=0, **{TIME_COLUMN: time})
            for id_, time in rows
        ),
        SCORED_SCHEMA,
    )


def entries(spark, *rows: tuple):
    return spark.createDataFrame(
        list(rows), build_schema(ENTRIES_SCHEMA, deleted=BooleanType())
    )


def inject_failure(df):
    return df.withColumn("trans_num", F.raise_error("made-up failure").cast("string"))


def test_late_rows_land_in_their_date_partition_and_replay_is_idempotent(spark, store):
    first_batch_df = scored_rows(spark, ("a", MONDAY), ("a", MONDAY), ("b", None))
    assert store.scored.append(first_batch_df, "1")
    assert store.scored.append(
        scored_rows(spark, ("late", MONDAY), ("c", TUESDAY)), "2"
    )
    assert not store.scored.append(first_batch_df, "1")
    assert_same_rows(
        collect_rows(store.scored.read().select("trans_num", "txn_date")),
        [("a", date(2024, 1, 29))] * 2
        + [("b", None), ("late", date(2024, 1, 29)), ("c", date(2024, 1, 30))],
    )


@pytest.mark.parametrize("name", ["scored", "unaddressed"], ids=["by date", "flat"])
def test_interrupted_batch_is_committed_on_retry(spark, store, monkeypatch, name):
    def crash(*_):
        raise OSError("made-up failure")

    table = getattr(store, name)
    batch_df = scored_rows(spark, ("a", MONDAY), ("b", TUESDAY))
    table.append(batch_df, "earlier")
    for method_name in ("write_text", "claim"):
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="made-up failure"
        ):
            patch.setattr(StoragePath, method_name, crash)
            table.append(batch_df, "broken")
        assert table.read().count() == 2
    table.append(batch_df, "broken")
    assert table.read().count() == 4


def test_failed_task_attempts_leave_no_partial_output(awkward_data, store):
    scored_df = awkward_data.scored
    store.scored.append(fail_first_task_attempt(scored_df), "1", in_time_order=True)
    assert_same_rows(
        collect_rows(store.scored.read().select(*SCORED_SCHEMA.names)),
        collect_rows(scored_df),
    )
    assert_same_rows(
        collect_rows(materialize(fail_first_task_attempt(scored_df), "test")),
        collect_rows(scored_df),
    )


def test_concurrent_writers_all_commit_and_every_version_is_readable(spark, tmp_path):
    def commit(batch_id: int) -> None:
        CommitLog(StoragePath(spark, str(tmp_path))).commit(
            str(batch_id), [f"folder-{batch_id}"]
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(commit, range(45)))
    commit_log = CommitLog(StoragePath(spark, str(tmp_path)))
    assert commit_log.latest() == 45
    assert [len(commit_log.live(version)) for version in range(46)] == list(range(46))


def test_table_rejects_schema_mismatch_and_unsafe_batch_ids(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCORED_SCHEMA).create()
    with pytest.raises(ValueError, match="other columns"):
        AppendTable(spark, str(tmp_path), RAW_SCHEMA).create()
    with pytest.raises(ValueError, match="batch id"):
        table.append(scored_rows(spark), "../elsewhere")


def test_snapshot_is_replaced_atomically(spark, tmp_path):
    snapshot = SnapshotTable(spark, str(tmp_path), SCORED_SCHEMA)
    assert snapshot.read().isEmpty()
    snapshot.replace(scored_rows(spark, ("old", MONDAY)))
    old_df = snapshot.read()
    snapshot.replace(scored_rows(spark, ("new", MONDAY)))
    assert [
        old_df.first().trans_num,
        snapshot.read().first().trans_num,
        snapshot.read().count(),
    ] == ["old", "new", 1]


@pytest.mark.parametrize(
    ("order", "tidy_after"), [*zip(permutations(range(3)), [1, 2, 9] * 2, strict=True)]
)
def test_merge_keeps_latest_version_regardless_of_batch_order(
    spark, tmp_path, order, tidy_after
):
    initial_rows = (
        [("kept", None, "x", None)] * 2
        + [("updated", None, "x", None)] * 2
        + [("deleted", None, "x", None)]
    )
    batches = [
        [
            ("updated", 1, "old", False),
            ("deleted", 1, "old", False),
            ("back", 1, None, True),
            (None, 1, "old", False),
        ],
        [("updated", 3, "new", False), ("deleted", 2, None, True)],
        [
            ("updated", 2, "mid", False),
            ("back", 2, "new", False),
            (None, 2, "new", False),
        ],
    ]
    table = KeyedTable(
        spark,
        str(tmp_path),
        ENTRIES_SCHEMA,
        keys=["key"],
        order=["version"],
        tidy_after=tidy_after,
    )
    for batch_id in (*order, order[0]):
        table.create(entries(spark, *initial_rows)).merge(
            entries(spark, *batches[batch_id]), str(batch_id)
        )
    expected = [("kept", None, "x")] * 2 + [
        ("updated", 3, "new"),
        ("back", 2, "new"),
        (None, 2, "new"),
    ]
    assert_same_rows(collect_rows(table.read()), expected)


def test_small_changes_are_compacted_without_rewriting_base_files(spark, tmp_path):
    initial_df = spark.range(20_000).selectExpr(
        "string(id) AS key", "md5(string(id)) AS text"
    )
    table = KeyedTable(
        spark,
        str(tmp_path),
        ENTRIES_SCHEMA,
        keys=["key"],
        order=["version"],
        tidy_after=2,
    ).create(initial_df)
    base_files = set(table.read().inputFiles())
    for version in (4, 1, 3, 2):
        table.merge(
            entries(
                spark, ("7", version, "changed", False), (str(version), 1, None, True)
            ),
            str(version),
        )
    assert len(set(table.read().inputFiles()) ^ base_files) == 1
    assert table.read().count() == 20_000 - 4
    assert collect_rows(table.read().filter("key = '7'")) == [("7", 4, "changed")]


def test_large_changes_are_compacted_one_bucket_at_a_time(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    initial_df = spark.range(2_000).selectExpr("string(id) AS key", "'old' AS text")
    table = KeyedTable(
        spark,
        str(tmp_path),
        ENTRIES_SCHEMA,
        keys=["key"],
        order=["version"],
        tidy_after=1,
    ).create(initial_df)
    base_files = set(table.read().inputFiles())
    for version in (2, 1):
        table.merge(
            initial_df.withColumns(
                {"version": F.lit(version), "text": F.lit(f"v{version}")}
            ),
            str(version),
        )
    assert (
        len(base_files) == 8
        and 1 <= len(base_files - set(table.read().inputFiles())) <= 2
    )
    assert collect_rows(table.read().groupBy("text").count()) == [("v2", 2_000)]


def test_shuffle_size_of_small_merge_and_read_is_independent_of_table_size(
    spark, tmp_path, as_if_large
):
    def measure_shuffle_bytes(num_rows: int) -> int:
        table = KeyedTable(
            spark,
            str(tmp_path / str(num_rows)),
            ENTRIES_SCHEMA,
            keys=["key"],
            order=["version"],
        )
        table.create(
            spark.range(num_rows).selectExpr("string(id) AS key", "1 AS version")
        )
        bytes_before = get_shuffle_write_bytes(spark)
        table.merge(
            entries(spark, ("7", 2, "changed", False), ("8", 0, "too late", False)), "1"
        )
        assert collect_rows(table.read().agg(F.count("*"), F.max("text"))) == [
            (num_rows, "changed")
        ]
        return get_shuffle_write_bytes(spark) - bytes_before

    assert measure_shuffle_bytes(100_000) == pytest.approx(
        measure_shuffle_bytes(100), rel=0.2
    )


def test_changes_above_broadcast_threshold_shuffle_only_affected_rows(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    initial_df = spark.range(200_000).selectExpr(
        "string(nullif(id, 0)) AS key", "1 AS version", "md5(string(id)) AS text"
    )
    table = KeyedTable(
        spark, str(tmp_path), ENTRIES_SCHEMA, keys=["key"], order=["version"]
    ).create(initial_df)
    changes = [(str(key), 2 * (key % 2), "new", False) for key in range(1, 101)]
    table.merge(
        entries(spark, *changes, (None, 2, "new", False), ("999", 2, None, True)), "1"
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert collect_rows(
        table.read().agg(F.count("*"), F.count_if(F.col("text") == "new"))
    ) == [(199_999, 51)]
    assert get_shuffle_write_bytes(spark) - bytes_before < 200_000


def test_single_file_is_repartitioned_only_when_large(spark, tmp_path):
    def count_partitions(num_rows: int) -> int:
        spark.range(0, num_rows, 1, 1).write.parquet(str(tmp_path / str(num_rows)))
        return (
            spread(spark.read.parquet(str(tmp_path / str(num_rows))))
            .select(F.spark_partition_id())
            .distinct()
            .count()
        )

    assert (count_partitions(1_000), count_partitions(100_000)) == (
        1,
        spark.sparkContext.defaultParallelism,
    )


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    def make_fake_session(**settings: str) -> SimpleNamespace:
        conf = {
            f"spark.{name.replace('_', '.')}": value for name, value in settings.items()
        }
        return SimpleNamespace(
            conf=conf, sparkContext=SimpleNamespace(getCheckpointDir=lambda: None)
        )

    cluster_path = scratch_folder(
        make_fake_session(master="yarn", checkpoint_dir="hdfs:///shared/"), "x"
    )
    assert cluster_path.startswith("hdfs:///shared/cardsieve/x-")
    assert Path(scratch_folder(make_fake_session(master="local[2]"), "x")).is_absolute()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch_folder(make_fake_session(master=master), "x")
