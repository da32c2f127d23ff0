"""Test that the CLI runs a query and writes both its report and its output files."""

from talentlens.llm import __main__ as command_line
from talentlens.llm.sharding import read_slot_map


def test_writes_shards_and_report(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    report_dir = str(tmp_path / "report")
    shards_dir = str(tmp_path / "shards")
    command_line.main(["shard_documents", sample_dir, report_dir, shards_dir])
    assert (
        spark.read.parquet(report_dir).count()
        == spark.read.parquet(f"{shards_dir}/documents").count()
    )
    assert read_slot_map(spark, shards_dir).shards == 16
