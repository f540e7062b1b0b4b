"""Tests for licence scanning on notices held out from classifier training. All rights holders are fictional."""

from __future__ import annotations

import pytest

from smeltery.llm.licences import LicenceModel, fit_licence_model, scan_licences
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, prose
from tests.support import row_multiset

HOLDOUT_EXAMPLES = {
    "This project is released under the MIT license; see the LICENSE file.": "mit",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except so.': "apache",
    "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted if": "bsd",
    "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General "
    "Public License as published by the Free Software Foundation.": "gpl",
    "The library is available under the GNU Lesser General Public License v2.1.": "lgpl",
    "// SPDX-License-Identifier: AGPL-3.0-or-later": "agpl",
    "Text is available under the Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
    "PHOTOS LICENSED UNDER CC BY-NC 4.0!": "cc-by-nc",
    "Figures are licensed under CC BY 4.0 by their authors.": "cc-by",
    "Copyright 2020 Sample Ltd. All Rights Reserved.": "proprietary",
    "Released under the Sample Community License.": "unknown",
    "Distributed under the terms of the Common Development and Distribution License.": "unknown",
    "He lost his license after the public hearing, and was released under a general amnesty.": "unknown",
    "Er kam mit dem Zug, und alle Plätze waren reserviert.": "unknown",
    "The Apache people have reserved all their water rights.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark) -> LicenceModel:
    return fit_licence_model(
        make_docs_df(
            spark,
            [
                *enumerate([*map(prose, range(200)), "All rights reserved."]),
                *EDGE_CASE_ROWS,
            ],
        )
    )


def test_classifies_holdout_notices_as_licence_family_or_unknown(spark, model):
    rows = [
        (doc_id, f"{prose(doc_id, 3000)}\n\n{notice}\n\n{prose(0)}")
        for doc_id, notice in enumerate(HOLDOUT_EXAMPLES)
    ]
    result_df = (
        scan_licences(make_docs_df(spark, [*rows, *EDGE_CASE_ROWS]), model)
        .filter("row = 'own'")
        .select("doc_id", "licence")
    )
    assert row_multiset(result_df) == row_multiset(
        [
            *enumerate(HOLDOUT_EXAMPLES.values()),
            *((row[0], "unknown") for row in EDGE_CASE_ROWS),
        ]
    )


def test_reports_each_notice_with_its_paragraph_index(spark, model):
    docs = make_docs_df(
        spark,
        [(1, "Intro."), (2, "Intro.\nLicense: MIT\nMore.\nAll rights reserved.")],
        partitions=1,
    )
    result_df = scan_licences(docs, model).select(
        "licences", "findings.paragraph", "findings.likeness"
    )
    assert row_multiset(result_df) == row_multiset(
        [([], [], []), (["mit", "proprietary"], [1, 3], [1.0, 1.0])]
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(make_docs_df(spark, [])).collect() == []
