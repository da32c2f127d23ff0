"""End-to-end CLI tests, from raw landing files to warehouse reports."""

from datetime import datetime

import pytest

from talentlens import cli
from talentlens.schemas import JOB_OFFERS, MARKET_SUMMARY, SKILLS, TRAINING_SKILLS
from talentlens.warehouse.layout import Warehouse
from tests import brute_force
from tests.support import rows, run_reference_sql, write_landing_folder


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test session and returns its output."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args, code=0):
        assert cli.main([str(arg) for arg in args]) == code
        captured = capsys.readouterr()
        return captured.err if code else captured.out

    return run_command


def test_builds_and_maintains_warehouse_from_landing_files(
    spark, command, awkward_dir, tmp_path
):
    root = tmp_path / "root"
    landing_dir = write_landing_folder(awkward_dir, tmp_path / "landing")
    market = Warehouse.at(spark, str(root)).market
    command("init", root)

    assert command("refresh", root, "--landing", landing_dir).count(" done ") == 6
    landed_ids = {
        (row[2],)
        for row in run_reference_sql("ingest_offer_files", awkward_dir)[1]
        if row[2]
    }
    assert sorted(rows(market.read(JOB_OFFERS), "external_id")) == sorted(landed_ids)
    crawled_skills = brute_force.crawled_training_skills(awkward_dir)
    assert market.read(TRAINING_SKILLS).count() == sum(
        map(len, crawled_skills.values())
    )
    assert f"|job_offers      |{len(landed_ids)} " in command("tables", root)

    command("categorize", root, "--landing", landing_dir)
    assert "|QRX |ml " in command(
        "run", "get_skill", root, "--patterns", "qrx", "nothing"
    )
    command("run", "list_skills", root, "--save", tmp_path / "list")
    assert (
        spark.read.parquet(str(tmp_path / "list")).count()
        == market.read(MARKET_SUMMARY).count()
    )

    assert command("run", "market_top_skills", root, "--stored") == command(
        "run", "market_top_skills", root
    )

    command("purge", root, "--run-time", "2030-01-01")
    assert set(rows(market.read(JOB_OFFERS), "published_at")) == {(None,)}
    command("compact", root)
    assert len(market.snapshot().paths["unmatched_values"]) == 1
    assert "/job_offers/" in command("obsolete", root, "--show", 1000)

    command("init", root, "--reset")
    assert market.read(SKILLS).isEmpty()


def test_dry_run_lists_steps_without_writing(command, awkward_dir, tmp_path):
    output = command(
        "refresh", tmp_path, "--data", awkward_dir, "--source", "offers", "--dry-run"
    )
    assert [line.split()[:2] for line in output.splitlines()] == [
        ["offers", "planned"],
        ["summary", "planned"],
    ]
    assert list(tmp_path.iterdir()) == []


def test_missing_input_exits_with_error_message(command, make_data, tmp_path):
    message = command(
        "refresh", tmp_path, "--data", make_data(), "--source", "survey_latest", code=1
    )
    assert "no usable survey_latest file" in message


def test_job_parameters_are_parsed_as_typed_options():
    args = [
        "run",
        "purge_expired_offers",
        "data",
        "--months",
        "3",
        "--run-time",
        "2026-01-31T08:00",
    ]
    options = cli.build_parser().parse_args(args)
    assert (
        options.months,
        options.run_time,
        options.warehouse_dir,
    ) == (3, datetime(2026, 1, 31, 8), None)
