"""Tests for detecting variants of licence texts and notices. All copyright holders are fictional."""

import textwrap

from classmill.llm import queries
from classmill.llm.license_catalog import LICENSE_TEXTS
from classmill.llm.licenses import scan_licenses
from classmill.sources.tables import literal_frame
from tests.llm.corpus import documents, edge_case_texts
from tests.support import assert_same_rows, read_pandas

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def test_matching_ignores_layout_case_spelling_and_holders_but_not_wording(spark):
    commented_mit = textwrap.indent(
        textwrap.fill(LICENSE_TEXTS["MIT"].replace('"', "“"), 50), " * "
    )
    cases = [
        (
            f"MIT Licence\n\nCopyright (c) 2031 Ada Example\n\n{LICENSE_TEXTS['MIT']}",
            ["MIT"],
            True,
        ),
        (
            f"/* © Example Ltd\n{commented_mit.upper().replace('LICENSE', 'LICENCE')}\n */",
            ["MIT"],
            True,
        ),
        (
            LICENSE_TEXTS["BSD-3-Clause"].replace("1. ", "(a) ").replace("2. ", "* "),
            ["BSD-3-Clause"],
            True,
        ),
        (
            LICENSE_TEXTS["Apache-2.0"].replace("http", "https").replace("\n", "\r\n"),
            ["Apache-2.0"],
            True,
        ),
        (f"A tool.\n\n{LICENSE_TEXTS['ISC']}\nUsage follows.", ["ISC"], False),
        (
            "code\n// SPDX-License-Identifier: MPL-2.0\nDistributed under GPLv2",
            ["GPL-2.0", "MPL-2.0"],
            False,
        ),
        (
            "Copyright 2030 Bo Example. Released under the MIT licence\nText",
            ["MIT"],
            False,
        ),
        (
            LICENSE_TEXTS["MIT"].replace("without\nrestriction", "with restriction"),
            [],
            False,
        ),
        ("This is not released under the MIT License.", [], False),
        ("Copyright 2030 Bo Example", [], False),
    ]
    result_df = scan_licenses(
        documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    )
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    assert_same_rows(result_df.drop("n_matches").collect(), expected)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_handles_edge_cases_in_documents_and_catalog(spark):
    catalog_rows = [
        ("A", "one"),
        ("B", "ONE!"),
        ("B", "one"),
        ("blank", " "),
        ("none", None),
        (None, "x"),
    ]
    catalog_df = literal_frame(spark, catalog_rows, "license_id string, text string")
    result_df = scan_licenses(
        documents(spark, [*edge_case_texts(), (-8, "One")]), catalog_df
    )
    unlicensed_rows = [(doc_id, [], 0, False) for doc_id in (None, *range(1, 8))]
    assert_same_rows(result_df.collect(), [(-8, ["A", "B"], 1, True), *unlicensed_rows])


def test_detects_all_notices_in_corpus(spark, medium_folder):
    expected = [
        (
            row.doc_id,
            sorted({NOTICES[line] for line in row.text.split("\n") if line in NOTICES}),
        )
        for row in read_pandas(medium_folder, "documents").itertuples()
    ]
    result_df = queries.document_licenses(spark, medium_folder).select(
        "doc_id", "licenses"
    )
    assert_same_rows(result_df.collect(), expected)


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
