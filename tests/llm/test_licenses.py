"""Test license detection on standard notices. The copyright holders are fictional."""

import pytest

from tapemill.llm.licenses import category_of, find_notices, scan_licenses
from tapemill.llm.queries import document_licenses
from tapemill.llm.tables import read_corpus_table
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, add_conflicting_columns

BSD_GRANT = """ * Copyright (c) 2020 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NON_ENDORSEMENT_CLAUSE = " * 3. Neither the name of Example may be used to endorse or promote products derived from this software.\n"
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software.
The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
LGPL_NOTICE = """# This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
# General Public License as published by the Free Software Foundation; either version 2.1 of the License, or
# (at your option) any later version."""

SHORT_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


@pytest.mark.parametrize(
    "text, names",
    [
        (BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE, ["BSD-2-Clause"]),
        (
            BSD_GRANT
            + BSD_SOURCE_CLAUSE
            + "See below. "
            + BSD_BINARY_CLAUSE
            + BSD_NON_ENDORSEMENT_CLAUSE,
            ["BSD-3-Clause"],
        ),
        (
            BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE,
            ["LicenseRef-All-Rights-Reserved"],
        ),
        (
            BSD_GRANT + BSD_SOURCE_CLAUSE + "One. Two. Three. " + BSD_BINARY_CLAUSE,
            ["LicenseRef-All-Rights-Reserved"],
        ),
        (f"{MIT}\n\n{LGPL_NOTICE}", ["MIT", "LGPL-2.1-or-later"]),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
            ["MPL-2.0"],
        ),
        (
            "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 Licence",
            ["CC-BY-NC-SA-4.0"],
        ),
        (
            "RELEASED!! UNDER!! THE!! MIT!! LICENCE.!! distributed under GPLv2 or later",
            ["MIT", "GPL-2.0-or-later"],
        ),
        (
            "// SPDX-License-Identifier: Apache-2.0 OR MIT\nint x;",
            ["Apache-2.0 OR MIT"],
        ),
        (
            "We compared the MIT License with the GNU General Public License. My licence expired.",
            [],
        ),
    ],
)
def test_identifies_licenses_from_ordered_sentences(text, names):
    assert sorted(name for name, _, _ in find_notices(text)) == sorted(names)


def test_or_expression_uses_most_permissive_license_category():
    expressions = [
        "GPL-2.0-only OR MIT",
        "GPL-2.0-only AND MIT",
        "CC-BY-NC-SA-4.0",
        "Made-Up-1.0",
    ]
    assert list(map(category_of, expressions)) == [
        "permissive",
        "copyleft",
        "restricted",
        "unknown",
    ]


def test_sample_licenses_match_substring_search(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir, "documents").collect()
    expected = [
        (
            doc.doc_id,
            sorted(
                name for notice, name in SHORT_NOTICES.items() if notice in doc.text
            ),
        )
        for doc in docs
    ]
    assert_rows_equal(
        document_licenses(spark, medium_dir).select("doc_id", "licenses"), expected
    )


def test_detects_notices_at_end_of_long_text_and_none_in_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (
            1,
            "é word. " * 20_000
            + "Released under the MIT License.\nLicensed under CC BY-SA 3.0.",
        ),
    ]
    scanned_df = scan_licenses(add_conflicting_columns(documents(spark, rows)))
    assert scanned_df.filter(
        "license_category = 'none' AND size(licenses) = 0"
    ).count() == len(make_edge_case_rows())
    (copyleft_row,) = scanned_df.filter("license_category = 'copyleft'").collect()
    assert list(map(tuple, copyleft_row.notices)) == [
        ("MIT", 160_000, 160_031),
        ("CC-BY-SA-3.0", 160_032, 160_060),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
