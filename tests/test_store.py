"""Tests for store commits, partial rewrites, key constraints and the shared scratch directory."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlsplit

import pytest
from pyspark.sql.functions import col, lit

from talentlens import scratch
from talentlens.schemas import JOB_OFFER_SKILLS, SKILLS, UNMATCHED_VALUES
from talentlens.warehouse.changes import add_links
from talentlens.warehouse.constraints import ConstraintViolation
from talentlens.warehouse.layout import Warehouse
from talentlens.warehouse.store import Store
from tests.support import rows, make_dataframe


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store+é"))


def skills(spark, *names):
    return make_dataframe(spark, SKILLS, enumerate(names))


def get_skill_names(source):
    return sorted(name for (name,) in rows(source.read(SKILLS), "name"))


def uris_to_local_paths(uris):
    return {unquote(urlsplit(uri).path) for uri in uris}


def test_changes_are_visible_only_after_commit(spark, store):
    with store.transaction() as txn:
        txn.append(SKILLS, skills(spark, "a"))
        assert get_skill_names(txn) == ["a"]
        assert get_skill_names(store) == []
    old_snapshot = store.snapshot()
    with store.transaction() as txn:
        txn.overwrite(SKILLS, txn.read(SKILLS).withColumn("name", lit("b")))
    assert (get_skill_names(old_snapshot), get_skill_names(store)) == (["a"], ["b"])


def test_failed_transaction_rolls_back(spark, store):
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.append(SKILLS, skills(spark, "a"))
        txn.notes["progress"] = "half"
        raise ZeroDivisionError
    snapshot = store.snapshot()
    assert (snapshot.version, snapshot.paths, snapshot.notes) == (0, {}, {})


def test_write_conflict_raises_and_preserves_concurrent_commit(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as slow_txn:
        slow_txn.append(SKILLS, skills(spark, "slow"))
        with store.transaction() as fast_txn:
            fast_txn.append(SKILLS, skills(spark, "fast"))
    assert get_skill_names(store) == ["fast"]


@pytest.mark.parametrize("names", [("a", "a"), ("a", None)])
def test_duplicate_or_null_keys_are_rejected(spark, store, names):
    with pytest.raises(ConstraintViolation, match="skills"), store.transaction() as txn:
        txn.append(SKILLS, skills(spark, *names))
    assert get_skill_names(store) == []


def test_existing_constraint_violations_do_not_block_writes(spark, store):
    with store.transaction(check_keys=False) as txn:
        txn.append(SKILLS, skills(spark, "a", "a"))
    with store.transaction() as txn:
        txn.overwrite(SKILLS, skills(spark, "a", "a", "b"))
    assert get_skill_names(store) == ["a", "a", "b"]


@pytest.mark.parametrize("by_keys", [True, False], ids=["by keys", "by condition"])
def test_rewrite_replaces_only_files_with_matching_rows(spark, store, by_keys):
    links_df = spark.range(400, numPartitions=40).toDF("job_offer_id")
    with store.transaction() as txn:
        txn.append(JOB_OFFER_SKILLS, links_df.withColumn("skill_id", lit(1)))
    original_files = uris_to_local_paths(store.read(JOB_OFFER_SKILLS).inputFiles())

    delete_condition = col("job_offer_id").isin(5, 395)
    with store.transaction() as txn:
        keys_or_condition = (
            links_df.filter(delete_condition) if by_keys else delete_condition
        )
        txn.rewrite(
            JOB_OFFER_SKILLS, keys_or_condition, lambda df: df.filter(~delete_condition)
        )

    result_df = store.read(JOB_OFFER_SKILLS)
    replaced_files = original_files - uris_to_local_paths(result_df.inputFiles())
    assert sorted(rows(result_df)) == [(i, 1) for i in range(400) if i not in (5, 395)]
    assert len(replaced_files) == 2
    assert (
        uris_to_local_paths(path for (path,) in rows(store.obsolete_files()))
        == replaced_files
    )


def test_add_links_skips_existing_links_across_files(spark, store):
    existing_df = spark.range(400, numPartitions=40).selectExpr(
        "id job_offer_id", "1 skill_id"
    )
    with store.transaction() as txn:
        txn.append(JOB_OFFER_SKILLS, existing_df)
        add_links(
            txn,
            JOB_OFFER_SKILLS,
            make_dataframe(spark, JOB_OFFER_SKILLS, [(7, 1), (7, 2)]),
        )
    assert sorted(rows(store.read(JOB_OFFER_SKILLS).filter("job_offer_id = 7"))) == [
        (7, 1),
        (7, 2),
    ]


def test_partitioned_log_preserves_rows_across_appends_and_compaction(spark, store):
    entries = [("offers", "1", "a"), ("trainings", "2", "b")]
    for _ in range(2):
        with store.transaction() as txn:
            txn.append(
                UNMATCHED_VALUES, make_dataframe(spark, UNMATCHED_VALUES, entries)
            )
    log_df = store.read(UNMATCHED_VALUES)
    assert sorted(rows(log_df.drop("logged_at"))) == sorted(entries * 2)
    assert all("/source=" in uri for uri in log_df.inputFiles())
    assert rows(store.obsolete_files()) == []

    store.compact([UNMATCHED_VALUES])
    assert sorted(rows(store.read(UNMATCHED_VALUES))) == sorted(rows(log_df))
    assert len(store.read(UNMATCHED_VALUES).inputFiles()) == 2


def test_create_is_idempotent_and_reset_truncates(spark, store):
    store.create([SKILLS])
    with store.transaction() as txn:
        txn.append(SKILLS, skills(spark, "a"))
    store.create([SKILLS])
    assert (get_skill_names(store), store.snapshot().version) == (["a"], 2)
    store.create([SKILLS], reset=True)
    assert store.snapshot().paths == {"skills": []}
    assert store.read(SKILLS).dtypes == list(SKILLS.columns.items())


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    with store.transaction() as txn:
        txn.append(SKILLS, skills(spark, "a"))
    copy = Store(
        spark, str(shutil.copytree(store.root.removeprefix("file:"), tmp_path / "copy"))
    )
    assert get_skill_names(copy) == ["a"]
    assert all("/copy/" in uri for uri in copy.read(SKILLS).inputFiles())


def test_sandbox_warehouse_starts_from_source_without_modifying_it(spark, tmp_path):
    source = Warehouse.at(spark, str(tmp_path)).market
    with source.transaction() as txn:
        txn.append(SKILLS, skills(spark, "a"))
        txn.append(
            UNMATCHED_VALUES, make_dataframe(spark, UNMATCHED_VALUES, [("offers", "1")])
        )

    sandbox = Warehouse.open(spark, str(tmp_path)).market
    with sandbox.transaction() as txn:
        txn.append(SKILLS, skills(spark, "b"))

    assert (get_skill_names(source), get_skill_names(sandbox)) == (["a"], ["a", "b"])
    assert rows(sandbox.read(UNMATCHED_VALUES)) == []
    with pytest.raises(FileNotFoundError, match="no data folder"):
        Warehouse.open(spark, str(tmp_path / "nowhere"))


def test_staged_writes_to_shared_directory_and_cleans_up_on_exit(spark):
    with scratch.staged(spark.range(3).coalesce(1)) as staged_df:
        (path,) = uris_to_local_paths(staged_df.inputFiles())
        assert Path(path).is_relative_to(
            urlsplit(scratch.get_shared_folder(spark)).path
        )
        assert staged_df.count() == 3
    assert not Path(path).parent.exists()


def test_materialize_and_clean_up_deletes_only_intermediate_files(spark):
    existing_df = scratch.materialize(spark.range(3))
    intermediate_paths = set()

    def compute():
        intermediate_df = scratch.materialize(existing_df.filter("id > 0"))
        intermediate_paths.update(uris_to_local_paths(intermediate_df.inputFiles()))
        return intermediate_df.filter("id > 1")

    assert rows(scratch.materialize_and_clean_up(spark, compute)) == [(2,)]
    assert intermediate_paths and not any(
        Path(path).exists() for path in intermediate_paths
    )
    assert existing_df.count() == 3


def test_shared_directory_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs://x/y/"}
    )
    assert scratch.get_shared_folder(session) == "hdfs://x/y"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
