from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from churnlens.sources import files, scratch
from churnlens.sources.store import Store
from churnlens.tables import ALERTS, DRAFTS, INTERVENTIONS, REVIEW_LOG, Table
from tests.helpers import to_multiset, count_files_read, create_df

NOTES = Table("notes", {"id": "bigint", "text": "string"}, key=("id",))


def notes(spark, text_by_id):
    return create_df(
        spark, NOTES, [{"id": key, "text": text} for key, text in text_by_id.items()]
    )


def to_dict(df):
    pairs = to_multiset(df)
    assert pairs.total() == len(dict(pairs.keys()))
    return dict(pairs.keys())


def test_read_returns_latest_record_per_key(spark, store):
    assert store.read(NOTES).dtypes == list(NOTES.columns.items())
    store.upsert(NOTES, notes(spark, {1: "a", 2: "b", None: "c"}))
    store.append(NOTES, notes(spark, {3: "d"}))
    store.upsert(NOTES, notes(spark, {1: "e", None: "f"}))
    store.append(NOTES, notes(spark, {4: "g"}))
    store.upsert(NOTES, notes(spark, {1: None, 4: "h"}))
    expected = {1: None, 2: "b", 3: "d", 4: "h", None: "f"}
    assert to_dict(store.read(NOTES)) == expected
    assert to_dict(store.read(NOTES, where=F.col("id") > 2)) == {3: "d", 4: "h"}
    assert to_dict(store.read(NOTES, keys=spark.range(3))) == {1: None, 2: "b"}
    store.compact(NOTES)
    assert to_dict(store.read(NOTES)) == expected
    assert len({Path(file).parent for file in store.read(NOTES).inputFiles()}) == 1


def test_pending_writes_are_compacted_without_rewriting_base_files(
    spark, store, monkeypatch
):
    monkeypatch.setattr("churnlens.sources.store.MAX_PENDING_WRITES", 2)
    store.replace(NOTES, notes(spark, {-1: "kept", 0: "old"}))
    base_files = set(store.read(NOTES).inputFiles())
    for key in range(6):
        store.upsert(NOTES, notes(spark, {key: "new", key + 1: "old"}))
    for key in range(7, 10):
        store.append(NOTES, notes(spark, {key: "new"}), token=f"load{key}")
    store.fold(NOTES)
    assert to_dict(store.read(NOTES)) == dict.fromkeys(range(10), "new") | {
        -1: "kept",
        6: "old",
    }
    assert len({Path(file).parent for file in store.read(NOTES).inputFiles()}) == 4
    assert base_files <= set(store.read(NOTES).inputFiles()) and store.was_written(
        NOTES, "load7"
    )


@pytest.mark.parametrize(
    ("table", "key"),
    [
        (ALERTS, "id"),
        (INTERVENTIONS, "id"),
        (INTERVENTIONS, "alert_id"),
        (DRAFTS, "alert_id"),
        (REVIEW_LOG, "intervention_id"),
    ],
    ids=lambda value: getattr(value, "name", value),
)
def test_key_lookup_prunes_files_as_table_grows(spark, store, table, key):
    def lookup():
        return store.read(table, keys=spark.range(3).toDF(key))

    store.append(table, spark.range(0, 100, 1, 1).toDF(key))
    assert count_files_read(lookup()) == 1
    store.append(table, spark.range(1 << 20, 9 << 20, 1 << 18).toDF(key))
    assert (
        count_files_read(lookup()),
        lookup().count(),
        store.read(table).count(),
    ) == (1, 3, 132)


def test_failed_write_leaves_table_unchanged(spark, store):
    store.replace(NOTES, notes(spark, {1: "a"}))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "id", "IF(id = 3, raise_error('made-up failure'), 'x') AS text"
    )
    with pytest.raises(Exception, match="made-up failure"):
        store.replace(NOTES, failing_df)
    assert to_dict(store.read(NOTES)) == {1: "a"}
    store.upsert(NOTES, notes(spark, {2: "b"}))
    assert to_dict(store.read(NOTES)) == {1: "a", 2: "b"}


def test_reads_have_snapshot_isolation(spark, store):
    store.replace(NOTES, notes(spark, {1: "a"}))
    snapshot_df = store.read(NOTES)
    store.replace(NOTES, notes(spark, {1: "b"}))
    assert to_dict(snapshot_df) == {1: "a"}


@pytest.mark.parametrize("change", ["append", "upsert"])
def test_first_write_copies_table_from_origin(spark, tmp_path, change):
    notes(spark, {1: "a"}).write.parquet(str(tmp_path / "export" / "notes.parquet"))
    store = Store(spark, str(tmp_path / "my store"), str(tmp_path / "export"))
    store.create(NOTES)
    getattr(store, change)(NOTES, notes(spark, {2: "b"}))
    assert to_dict(Store(spark, store.root).read(NOTES)) == {1: "a", 2: "b"}
    assert to_dict(Store.trial(spark, store.origin).read(NOTES)) == {1: "a"}
    assert not Store.trial(spark, store.origin, only=[]).exists(NOTES)


def test_update_writes_only_rows_with_matching_keys(spark, store):
    store.replace(NOTES, notes(spark, {0: "a", 1: "b"}))
    store.update(
        NOTES,
        spark.range(1),
        lambda df: df.withColumn("text", F.expr("IF(id = 0, 'c', text)")),
    )
    assert to_dict(store.read(NOTES)) == {0: "c", 1: "b"}
    assert (
        spark.read.parquet(str(max(Path(store.path("notes")).iterdir()))).count() == 1
    )


def test_free_ids_reflect_writes_and_exclude_existing_ids(spark, store):
    assert store.free_ids(NOTES).start == 1
    store.append(NOTES, notes(spark, {7: "a", 2**63 - 1: "b"}))
    assert store.free_ids(NOTES) == range(8, 2**63 - 1)
    store.upsert(NOTES, notes(spark, {3: "c"}))
    assert store.free_ids(NOTES).start == 8
    assert store.free_ids(NOTES, avoiding=spark.range(10)).start == 10
    store.append(NOTES, notes(spark, {2**62 - 1: "d", 2**62: "e"}))
    assert store.free_ids(NOTES) == range(2**62 + 1, 2**63 - 1)


def test_release_is_published_atomically(spark, store):
    assert store.latest_release("report") is None
    with store.new_release("report") as release:
        release.replace(NOTES, notes(spark, {1: "first"}))
    with pytest.raises(RuntimeError), store.new_release("report") as release:
        release.replace(NOTES, notes(spark, {1: "second"}))
        raise RuntimeError
    assert to_dict(store.latest_release("report").read(NOTES)) == {1: "first"}


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    conf = {scratch.CHECKPOINT_DIR_KEY: "hdfs:///shared/"}
    configured_session = SimpleNamespace(conf=conf, sparkContext=spark.sparkContext)
    assert scratch.new_scratch_path(configured_session, "rows").startswith(
        "hdfs:///shared/rows-"
    )


def test_only_temporary_tables_are_deleted_on_context_exit(spark):
    with scratch.temporary_tables(spark) as save:
        temp_df = save(spark.range(3))
        result_df = scratch.materialize_with_stats(temp_df)
    assert (
        not any(files.exists(spark, path) for path in temp_df.inputFiles())
        and result_df.count() == 3
    )


def test_cluster_does_not_fall_back_to_local_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.shared_folder(cluster_session)
