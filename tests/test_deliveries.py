"""Incremental loads write only the month partitions they change."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from talentlens.plans import deliveries, maintenance, offers, retention
from talentlens.schemas import JOB_OFFER_SKILLS, JOB_OFFERS
from talentlens.warehouse import changes
from talentlens.warehouse.constraints import ConstraintViolation
from talentlens.warehouse.layout import Warehouse
from tests.support import assert_same_rows, rows, make_dataframe

INITIAL_LOAD_TIME = datetime(2025, 9, 1)


def response(path, *offer_rows):
    keys = ("id", "intitule", "description", "dateCreation")
    return (
        path,
        "offers",
        json.dumps({"resultats": [dict(zip(keys, offer)) for offer in offer_rows]}),
    )


def stored(offer_id, month):
    return {
        "id": offer_id,
        "external_id": f"E{offer_id}",
        "title": "Analyste",
        "published_at": month and datetime(2025, month, 15),
        "created_at": INITIAL_LOAD_TIME,
    }


@pytest.fixture
def folder(make_data):
    return make_data(
        skills=[(1, "A")],
        skill_aliases=[("a", "A"), ("b", "B")],
        job_offers=[
            stored(1, 1),
            stored(2, 2),
            stored(3, 2),
            stored(4, 7),
            stored(5, None),
        ],
        job_offer_skills=[(1, 1), (2, 1), (4, 1), (900_000, 1)],
        landed_files=[
            # E2 stays in the February partition even if a later record has a different date.
            response("1", ("E1", "Analyste", "a"), ("E2", "Chef", "a", "2025-10-01")),
            ("2", "offers", '{"resultats": ['),
            response(
                "3", ("E4", "Analyste", "a b"), ("N1", "Neuf", "a b", "2025-10-02")
            ),
        ],
    )


def files_by_month(store, table):
    return {Path(path).parent.name: path for path in store.read(table).inputFiles()}


def test_each_run_reports_stats_per_month(spark, folder, tmp_path):
    report_df = deliveries.load_offers_incrementally(
        spark, folder, warehouse_dir=str(tmp_path)
    )
    initial_counts = {"2025-01": 1, "2025-02": 2, "2025-07": 1, "undated": 1}
    expected = {
        (run, month): (count, 0, 0, 0, False)
        for run in (1, 2, 3)
        for month, count in initial_counts.items()
    } | {
        (1, "2025-02"): (2, 0, 1, 0, True),
        (2, "2025-07"): (1, 0, 0, 1, True),
        (2, "2025-10"): (1, 1, 0, 2, True),
        (3, "2025-10"): (1, 0, 0, 0, False),
    }
    assert_same_rows(
        rows(report_df), [(*key, *values) for key, values in expected.items()]
    )

    offers_df = Warehouse.at(spark, str(tmp_path)).market.read(JOB_OFFERS)
    offers_by_key = {row.external_id: row for row in offers_df.collect()}
    assert (
        offers_by_key["E2"].id,
        offers_by_key["E2"].created_at,
        offers_by_key["E2"].title,
    ) == (
        2,
        INITIAL_LOAD_TIME,
        "Chef",
    )
    assert offers_by_key["N1"].id > 900_000


def test_loads_and_purges_replace_only_affected_partitions(
    spark, folder, tmp_path, monkeypatch
):
    root = str(tmp_path)
    maintenance.init_warehouse(spark, folder, warehouse_dir=root)
    market = Warehouse.at(spark, root).market

    def run_and_get_replaced_months(job):
        files_before = [
            files_by_month(market, table) for table in (JOB_OFFERS, JOB_OFFER_SKILLS)
        ]
        job(spark, folder, warehouse_dir=root)
        files_after = (
            market.read(JOB_OFFERS).inputFiles()
            + market.read(JOB_OFFER_SKILLS).inputFiles()
        )
        return [
            {month[-7:] for month in files if files[month] not in files_after}
            for files in files_before
        ]

    assert run_and_get_replaced_months(offers.load_job_offers) == [{"2025-02"}, set()]
    first_load_paths = market.snapshot().paths

    # The commit now records the last ID, so the next load must not scan for it.
    monkeypatch.delattr(changes, "overall")
    offers.load_job_offers(spark, folder, warehouse_dir=root)
    assert all(
        market.snapshot().paths[name] == first_load_paths[name]
        for name in ("job_offers", "job_offer_skills")
    )
    assert (
        run_and_get_replaced_months(retention.purge_expired_offers)
        == [{"2025-01", "2025-02"}] * 2
    )


def test_rejects_batch_with_duplicate_key_before_writing(spark, tmp_path):
    batch_df = make_dataframe(spark, JOB_OFFERS, [stored(1, 1)] * 2).withColumn(
        "skills", lit(["A"])
    )
    market = Warehouse.at(spark, str(tmp_path)).market
    with pytest.raises(
        ConstraintViolation, match="job_offers"
    ), market.transaction() as txn:
        offers.merge_offers(txn, batch_df, INITIAL_LOAD_TIME)
    assert list(tmp_path.rglob("*.parquet")) == []
