"""Tests that screening flags invalid files up front: skip them if safe, otherwise stop the job."""

from pathlib import Path

import pytest
from talentlens.plans import offers, refresh
from talentlens.plans.screening import screen_landed_files
from tests.support import assert_same_rows, rows

SKIPPED_RESULT = ("broken_json", "skip", None)

# Synthetic files, several deliberately corrupted: path -> (content, problem, action, count).
FILE_CASES = {
    "offers/1": (
        '{"resultats": [{"id": "a"}, {"id": "a"}, null, {"id": []}]}',
        None,
        "accept",
        4,
    ),
    "offers/2": (' \n{"resultats": 7}', None, "accept", 0),
    "offers/3": ('{"resultats": [{"id": "a"}', *SKIPPED_RESULT),
    "offers/4": ("", *SKIPPED_RESULT),
    "offers/5": ('[{"resultats": []}]', *SKIPPED_RESULT),
    "offers/6": ("{} {}", *SKIPPED_RESULT),
    "offers/7": ("null", *SKIPPED_RESULT),
    "aliases/1": ('{"a": "A", "b": "B", "a": "C"}', None, "accept", 2),
    "aliases/2": ("{}", None, "accept", 0),
    "aliases/3": ('{"a": 1}', *SKIPPED_RESULT),
    "aliases/4": ('{"a": null}', *SKIPPED_RESULT),
    "aliases/5": ('{"a": {"b": "B"}}', *SKIPPED_RESULT),
    "aliases/6": ('{"a": "A",}', *SKIPPED_RESULT),
    "aliases/7": ('["a"]', *SKIPPED_RESULT),
    "aliases/8": ('{"a": "A"} x', *SKIPPED_RESULT),
    "aliases/9": ("", "broken_json", "stop", None),
    "survey_latest/s.csv": ('Country\n"a\nb"\nc\nc\n', None, "accept", 3),
    "survey_archive/s_2021.csv": ("Country\n", None, "accept", 0),
    "survey_archive/s_2022.csv": ("", None, "accept", 0),
    "survey_archive/s_202.csv": ("Country\na\n", "no_year", "skip", None),
    "population/1": ("anything", None, "accept", None),
}


def write_landing_files(landing_dir, contents):
    for path, content in contents.items():
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_text(content)
    return str(landing_dir)


def corrupt_checksum(path):
    """Write a mismatched CRC sidecar file to simulate disk corruption."""
    path.with_name(f".{path.name}.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4, "big") + b"oops"
    )


def test_screens_landed_files_table_and_quarantines_invalid_files(
    spark, make_data, tmp_path
):
    landed = [
        (f"2020/{path}", path.split("/")[0], case[0])
        for path, case in FILE_CASES.items()
    ]
    output_dir = str(tmp_path / "quarantine")
    result_df = screen_landed_files(
        spark, make_data(landed_files=landed), output_dir=output_dir
    )
    expected = [(path, kind, *FILE_CASES[path[5:]][1:]) for path, kind, _ in landed]
    assert_same_rows(rows(result_df), expected)
    assert_same_rows(
        rows(spark.read.parquet(output_dir)), [row[:4] for row in expected if row[2]]
    )


def test_screens_landing_directory_and_flags_unreadable_files(spark, tmp_path):
    unreadable_cases = {
        "offers/8": ("{}", "unreadable", "skip", None),
        "survey_archive/t_2023.csv": ("Country\na\n", "unreadable", "skip", None),
        "population/2": ("anything", "unreadable", "stop", None),
    }
    cases = FILE_CASES | unreadable_cases
    landing_dir = tmp_path / "a b+é"
    write_landing_files(landing_dir, {path: case[0] for path, case in cases.items()})
    for path in unreadable_cases:
        corrupt_checksum(landing_dir / path)
    actual = rows(screen_landed_files(spark, str(landing_dir), landing=True))
    assert_same_rows(
        [(f"{kind}/{Path(path).name}", *rest) for path, kind, *rest in actual],
        [(path, *case[1:]) for path, case in cases.items()],
    )
