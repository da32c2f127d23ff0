"""Tests that streaming output is independent of batch boundaries, input order and restarts."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from talentlens import files
from talentlens.jobs import get_all_jobs
from talentlens.schemas import RAW_OFFERS, SKILL_ALIASES
from talentlens.streaming import feeds
from talentlens.streaming.activity import (
    DAILY_SKILL_DEMAND,
    LISTING_SESSIONS,
    daily_demand_query,
)
from talentlens.streaming.offers import FEED_POSITIONS
from talentlens.warehouse.layout import Warehouse
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    rows,
    run_reference_sql,
    make_dataframe,
)

STREAM_SOURCES = {
    "stream_offer_upserts": "raw_offers",
    "stream_daily_skill_demand": "raw_offers",
    "stream_department_activity": "raw_offers",
    "stream_offer_listing_spells": "raw_offers",
    "stream_survey_stats": "survey_responses",
    "stream_market_summary": "job_offer_skills",
}


@pytest.mark.parametrize("name", STREAM_SOURCES)
def test_stream_recovers_from_crash_with_out_of_order_input(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    table = f"{STREAM_SOURCES[name]}.parquet"
    data_dir = shutil.copytree(
        awkward_dir, tmp_path / "data", ignore=shutil.ignore_patterns(table)
    )
    feed_dir = data_dir / table
    feed_dir.mkdir()
    source_table = pq.read_table(Path(awkward_dir, table))
    newest_first = source_table.sort_by([(source_table.column_names[0], "descending")])
    midpoint = len(source_table) // 2

    def run_job():
        return get_all_jobs()[name](
            spark, str(data_dir), warehouse_dir=str(tmp_path / "warehouse")
        )

    def commit_and_crash(session, path, text, publish=files.publish_text):
        publish(session, path, text)
        if spark.streams.active:
            raise OSError("crashed on purpose, before Spark could record the batch")

    pq.write_table(newest_first[:midpoint], feed_dir / "newer.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(files, "publish_text", commit_and_crash)
        run_job()

    # Only the offer feed may redeliver rows.
    num_redelivered = 20 if STREAM_SOURCES[name] == "raw_offers" else 0
    pq.write_table(
        newest_first[midpoint - num_redelivered :], feed_dir / "older.parquet"
    )
    assert_same_rows(rows(run_job()), run_reference_sql(name, awkward_dir)[1])


def test_single_file_is_processed_exactly_once_in_multiple_batches(
    spark, awkward_dir, tmp_path
):
    def run_job():
        job = get_all_jobs()["stream_survey_stats"]
        return rows(job(spark, awkward_dir, warehouse_dir=str(tmp_path), batches=4))

    assert_same_rows(run_job(), run_job())
    commit_files = tmp_path.glob("warehouse/_streams/*/commits/[0-9]*")
    assert sorted(path.name for path in commit_files) == ["0", "1", "2", "3"]


def test_daily_demand_works_without_broadcasting_aliases(
    spark, awkward_dir, nothing_fits
):
    job_name = "stream_daily_skill_demand"
    actual = rows(get_all_jobs()[job_name](spark, awkward_dir, batches=2))
    assert_same_rows(actual, run_reference_sql(job_name, awkward_dir)[1])


STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
TRACK_STATE_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
MORNING = datetime(2025, 3, 1, 6)
DAY = date(2025, 3, 1)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Yield a function that runs a batch of raw offers through the daily demand query.

    Uses the cluster state store. Each call returns stored counts and state metrics by operator.
    """
    monkeypatch.setattr(feeds, "is_local", lambda session: False)
    store = Warehouse.at(spark, str(tmp_path)).market
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    aliases = make_dataframe(
        spark, SKILL_ALIASES, [("vlm", "V"), ("velmora", "V"), ("qrx db", "Q")]
    )

    def run_batch(records):
        pq.write_table(
            make_arrow_table(RAW_OFFERS, records), feed_dir / f"{records[0][0]}.parquet"
        )
        feed = feeds.read_feed(spark, str(feed_dir), RAW_OFFERS, 1)
        query = (
            daily_demand_query(feed, aliases, store).trigger(availableNow=True).start()
        )
        query.awaitTermination()
        state_metrics = {
            op.operatorName: op for op in query.lastProgress.stateOperators
        }
        return rows(store.read(DAILY_SKILL_DEMAND)), state_metrics

    yield run_batch
    spark.conf.unset(STATE_STORE_PROVIDER_KEY)
    spark.conf.unset(TRACK_STATE_ROWS_KEY)


def test_batch_updates_each_running_count_once(deliver):
    counts, state_metrics = deliver([(1, MORNING, "data", "A", "vlm", "qrx db")])
    assert state_metrics["stateStoreSave"].numRowsUpdated == len(counts) == 2


def test_state_row_count_tracking_is_opt_in(spark, deliver):
    _, state_metrics = deliver([(1, MORNING, "data", "A", "vlm")])
    assert state_metrics["dedupe"].numRowsTotal <= 0

    spark.conf.set(TRACK_STATE_ROWS_KEY, "true")
    counts, _ = deliver(
        [(2, MORNING, "data", "A", "vlm"), (3, MORNING, "data", "B", "vlm")]
    )
    assert spark.conf.get(TRACK_STATE_ROWS_KEY) == "true"
    assert counts == [(DAY, "V", 2)]


def test_dirty_offer_records_are_deduplicated_across_restarts(deliver):
    record = (1, MORNING, "data", "A", "VLM", None)
    missing_id_records = [
        (2, MORNING, "data", None, "vlm"),
        (3, MORNING, "data", "", "vlm"),
    ]
    deliver(
        [record, record, *missing_id_records, (4, MORNING, "data", "B", None, None)]
    )
    batch = [
        (5, MORNING, "web", "A", "velmora", "qrx db"),
        (6, MORNING, "data", "a", None, "vlm"),
    ]
    deliver([*batch, record])
    counts, _ = deliver([(7, MORNING, "data", "C", "", "")])
    assert_same_rows(counts, [(DAY, "V", 2), (DAY, "Q", 1)])


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_offer_listing_spells", LISTING_SESSIONS),
        ("stream_offer_upserts", FEED_POSITIONS),
    ],
)
def test_stream_history_is_append_only(spark, awkward_dir, tmp_path, name, table):
    get_all_jobs()[name](spark, awkward_dir, warehouse_dir=str(tmp_path), batches=2)
    store = Warehouse.at(spark, str(tmp_path)).market
    assert not any(
        f"/{table.name}/" in path for (path,) in rows(store.obsolete_files())
    )

    rows_before_compaction = rows(store.read(table))
    store.compact([table])
    snapshot = store.snapshot()
    assert_same_rows(
        rows(snapshot.scan(table, snapshot.paths[table.name])), rows_before_compaction
    )
