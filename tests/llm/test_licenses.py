"""Tests for license detection. The copyright holders and the custom license are fictional."""

import textwrap

from catalake.llm.known_licenses import FULL_TEXTS, HEADERS, get_known_license_texts
from catalake.llm.licenses import read_licenses, scan_licenses
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

MIT = FULL_TEXTS["MIT"][1]
BSD = FULL_TEXTS["BSD-3-Clause"][1]


def test_each_known_text_matches_only_its_own_license(spark):
    license_ids, texts = zip(*get_known_license_texts())
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, texts)), "doc_id", "license_id", "licenses"
    )
    assert actual == [
        (doc_id, license_id, [license_id])
        for doc_id, license_id in enumerate(license_ids)
    ]


def test_ignores_case_punctuation_copyright_lines_and_spelling_variants(spark):
    texts = [
        MIT.upper().replace('"', "“"),
        f"MIT Licence\r\n\r\nCopyright (c) 2024 Ada Example\r\n© Example Ltd\r\n{MIT}",
        textwrap.indent(
            textwrap.fill(
                MIT.replace("sublicense", "sub-licence"), 12, break_long_words=False
            ),
            " * ",
        ),
        "Copyright 2020 Example\nAll rights reserved.\n"
        + BSD.replace("holder", "owner").replace("\n2.", "\n(b)"),
        MIT.replace("without restriction", "with restriction"),
        f"{MIT} The Software shall not be sold.",
    ]
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, texts)), "doc_id", "license_id", "licenses"
    )
    assert [row[1] for row in actual] == [
        "MIT",
        "MIT",
        "MIT",
        "BSD-3-Clause",
        None,
        None,
    ]
    assert [row[2] for row in actual] == [
        ["MIT"],
        ["MIT"],
        ["MIT"],
        ["BSD-3-Clause"],
        [],
        [],
    ]


def test_matches_whole_lines_and_paragraphs(spark):
    texts = [
        f"{generate_text(1, 50_000)}\nLicensed under CC BY-NC 4.0.\n\n{HEADERS['GPL-3.0-or-later']}\n\n{generate_text(2, 9)}",
        "It is not released under the MIT License.",
    ]
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, texts)), "doc_id", "license_id", "licenses"
    )
    assert actual == [(0, None, ["CC-BY-NC-4.0", "GPL-3.0-or-later"]), (1, None, [])]


def test_supports_custom_license_catalog(spark, tmp_path):
    for license_id, text in {
        "House-1": "Use it at home.",
        "House-2": "USE IT, at home",
        "Blank": "---",
    }.items():
        (tmp_path / f"{license_id}.txt").write_text(text)
    result_df = scan_licenses(
        documents(spark, ["use it\nat home", "", MIT]),
        read_licenses(spark, str(tmp_path)),
    )
    assert collect_sorted_rows(result_df, "doc_id", "license_id", "licenses") == [
        (0, "House-1", ["House-1", "House-2"]),
        (1, None, []),
        (2, None, []),
    ]


def test_handles_edge_case_rows(spark):
    result_df = scan_licenses(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == [
        (doc_id, []) for doc_id in (None, *range(1, 8))
    ]
    assert scan_licenses(documents(spark, [])).count() == 0
