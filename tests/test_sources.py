"""Tests for parsing landed files and saved pages, using valid and malformed synthetic data."""

from pathlib import Path

import pytest

from talentlens.operators.sizing import create_local_dataframe
from talentlens.plans import ingest, trainings
from talentlens.schemas import COURSE_PAGES, LANDED_FILES, SKILL_ALIASES
from talentlens.sources import pages, surveys
from talentlens.sources.inputs import FolderInputs, MissingInput, TableInputs
from talentlens.sources.offers import decode_responses
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_records,
    rows,
    make_dataframe,
    write_landing_folder,
)


def create_files_df(spark, contents):
    return create_local_dataframe(
        spark, contents.items(), "path string, content string"
    )


def test_response_must_be_single_valid_json_document(spark):
    offer = '{"resultats": [{"id": "a"}]}'
    readable = [
        offer,
        f"\n{offer}\r\n",
        "{}",
        "null",
        "[1]",
        '{"resultats": {"id": "a"}}',
    ]
    unreadable = [
        "",
        " ",
        "<html>",
        offer[:-1],
        f"{offer}}}",
        f"{offer}]}}",
        f"{offer} x",
    ]
    unreadable += [f"{offer}\n{offer}", f"{offer},{offer}", offer.replace('"', "'")]
    unreadable += [
        offer.replace('"a"', invalid) for invalid in ("tru", '"a\nb"', "NaN", '"a",')
    ]
    contents = {content: content for content in readable + unreadable}

    actual = rows(
        decode_responses(create_files_df(spark, contents)), "path", "readable", "id"
    )

    expected = [
        (text, text in readable, "a" if text.strip() == offer else None)
        for text in contents
    ]
    assert_same_rows(actual, expected)


def test_type_mismatch_does_not_affect_other_values(spark):
    content = '{"resultats": [{"id": 7, "entreprise": "x"}, 5, {"entreprise": {"nom": "Duo"}}]}'
    decoded_df = decode_responses(create_files_df(spark, {"f": content}))
    assert rows(decoded_df, "pos", "id", "entreprise.nom") == [
        (0, "7", None),
        (1, None, None),
        (2, None, "Duo"),
    ]


def test_survey_fields_are_resolved_by_header_in_malformed_csv(spark):
    content = (
        '\ufeff"Country",x,ResponseId\r\n'
        '"a ""b"", c\r\nd",,1\r\n'
        "\r\n"
        '5" disk,C:\\,2,extra\n'
        "short\n"
        '"",",",NA\n'
        '"never closed,3'
    )
    landed = [
        ("2020/s_2024.csv", surveys.ARCHIVE, content),
        ("e_2023.csv", surveys.ARCHIVE, ""),
    ]
    export = surveys.decode_survey(make_dataframe(spark, LANDED_FILES, landed))
    expected = [
        (2024, 'a "b", c\r\nd', "1"),
        (2024, '5" disk', "2"),
        (2024, "short", None),
        (2024, None, "NA"),
        (2024, "never closed,3", None),
    ]
    assert_same_rows(
        rows(export.records, "survey_year", "country", "response_id"), expected
    )


def test_long_quoted_field_is_not_truncated(spark):
    long_value = 'mot, "dit"\n' * 50_000
    content = 'Country\n"' + long_value.replace('"', '""') + '"\n'
    export = surveys.decode_survey(
        make_dataframe(spark, LANDED_FILES, [("s", surveys.LATEST, content)])
    )
    assert rows(export.records, "country") == [(long_value,)]


@pytest.mark.parametrize("kind", [surveys.LATEST, surveys.ARCHIVE])
def test_survey_readers_match_stdlib_csv(spark, data_dir, tmp_path, kind):
    expected = [
        (
            Path(path).name,
            year,
            *(record.get(field) or None for field in surveys.HEADERS.values()),
        )
        for path, year, records in brute_force.read_survey_records(data_dir, kind)
        for record in records
    ]
    landing_dir = write_landing_folder(data_dir, tmp_path / "a b+c")
    for inputs in (TableInputs(spark, data_dir), FolderInputs(spark, landing_dir)):
        actual = [
            (Path(path).name, *rest)
            for path, *rest in rows(inputs.survey(kind).records)
        ]
        assert_same_rows(actual, expected)


def test_landing_directory_requires_alias_dictionary(spark, tmp_path):
    with pytest.raises(MissingInput, match="alias dictionary"):
        FolderInputs(spark, str(tmp_path)).aliases()


def test_course_cards_are_extracted_from_malformed_html(spark):
    caption = '<span class="MuiTypography-bodySmall">'
    html = (
        "</div><![odd><style>a { content: '<a href=\"/fr/paths/no\">' }</style>"
        '<A HREF=/fr/paths/1><h3 class="a MuiTypography-h6"> 1 < 2 <b>et</i>&nbsp;<!-- x -->3<br>'
        '<i data-testid="SchoolIcon"/></a>'
        '<a href="https://other/fr/paths/2"><h3 class="MuiTypography-h66">Non</h3>'
        f'{caption}Palier&nbsp;5</span><p data-testid="TodayIcon">{caption}6 mois'
    )
    cards = pages.course_cards(
        make_dataframe(spark, COURSE_PAGES, [("p", "listing", None, html)])
    )
    assert rows(cards) == [
        (
            "p",
            0,
            "https://courses.example/fr/paths/1",
            "1 < 2et3",
            None,
            "Palier 5",
            None,
        ),
        ("p", 1, "https://other/fr/paths/2", None, None, None, 6),
    ]


def test_course_tags_are_extracted_from_first_list_like_paragraph(spark):
    expected = {
        "<p>Un casque</p><p><strong>Vous maîtriserez : Qrx</strong>, Vlm; R, Qrx</p>": [
            "Qrx",
            "Vlm",
            "Qrx",
        ],
        "<p><strong>VOUS DÉCOUVRIREZ Qrx</strong>, Vlm</p>": ["Qrx", "Vlm"],
        "<p><strong>Outils</strong> : Qrx ; Vlm": ["Qrx", "Vlm"],
        "<p><strong>Outils : <em>Qrx</em></strong>, Vlm</p>": [
            "Qrx",
            "Outils : Qrx",
            "Vlm",
        ],
        "<p><strong></strong>Qrx,</p><p>Vlm, Zd</p>": ["Vlm", "Zd"],
        "<p>R, C</p><p>Qrx, Vlm</p>": [],
        "<p>Qrx</p></aside><p>Qrx, Vlm</p>": [],
    }
    records = [
        (html, "detail", html, f'<aside data-claire-semantic="warning">{html}')
        for html in expected
    ]
    aliases = make_dataframe(spark, SKILL_ALIASES, [("qrx", "QRX")])
    actual = sorted(
        rows(pages.course_tags(make_dataframe(spark, COURSE_PAGES, records), aliases))
    )
    assert {
        html: [tag for slug, _, tag, _ in actual if slug == html] for html in expected
    } == expected


def test_course_cards_match_brute_force(spark, data_dir):
    actual = rows(ingest.extract_course_cards(spark, data_dir))
    assert_same_rows(actual, brute_force.extract_course_cards(data_dir))


def test_course_tags_match_brute_force(spark, data_dir):
    aliases = brute_force.dictionary(data_dir)
    expected = [
        (slug, pos, tag, aliases.get(tag.lower()))
        for slug, tags in brute_force.extract_course_tags(data_dir).items()
        for pos, tag in enumerate(tags)
    ]
    assert_same_rows(rows(ingest.extract_course_tags(spark, data_dir)), expected)


def test_catalog_changes_match_brute_force(spark, data_dir):
    fields = trainings.CARD_COLUMNS
    crawled = brute_force.filter_and_deduplicate_cards(data_dir)
    stored = {
        row["url"]: [row[name] for name in fields]
        for row in read_records(data_dir, "trainings")
    }
    expected = [
        (url, "new", None, None, crawled[url][0]) for url in crawled.keys() - stored
    ]
    expected += [
        (url, "unlisted", None, stored[url][0], None) for url in stored.keys() - crawled
    ]
    for url in stored.keys() & crawled:
        if changed := [
            name
            for name, old, new in zip(fields, stored[url], crawled[url])
            if old != new
        ]:
            expected.append(
                (url, "changed", ",".join(changed), stored[url][0], crawled[url][0])
            )
    assert_same_rows(
        rows(trainings.training_catalog_changes(spark, data_dir)), expected
    )


def test_unreadable_offer_files_are_quarantined(spark, awkward_dir, tmp_path):
    ingest.ingest_offer_files(spark, awkward_dir, output_dir=str(tmp_path / "out"))
    quarantined_df = spark.read.parquet(str(tmp_path / "out" / "status=quarantined"))
    file_stems = sorted(Path(path).stem for (path,) in rows(quarantined_df, "path"))
    assert file_stems == ["cut", "empty", "quotes", "trailing", "twice"]


def test_survey_ingest_partitions_by_year_and_lists_skipped_files(
    spark, awkward_dir, tmp_path
):
    ingest.ingest_survey_files(spark, awkward_dir, output_dir=str(tmp_path))
    partitions = sorted(
        path.name for path in (tmp_path / "responses").glob("survey_year=*")
    )
    assert partitions == ["survey_year=2021", "survey_year=2025"]
    skipped_df = spark.read.parquet(str(tmp_path / "files")).filter(
        "survey_year IS NULL"
    )
    assert rows(skipped_df, "path") == [("survey_archive/2023/draft.csv",)]


def test_each_raw_offer_is_either_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    violations = ingest.validate_offer_feed(
        spark, awkward_dir, output_dir=str(tmp_path / "out")
    )
    output = spark.read.parquet(str(tmp_path / "out"))
    input_seqs = {row["seq"] for row in read_records(awkward_dir, "raw_offers")}
    assert sorted(seq for (seq,) in rows(output, "seq")) == sorted(input_seqs)
    assert set(rows(output.filter("status = 'quarantined'"), "seq")) == set(
        rows(violations, "seq")
    )
