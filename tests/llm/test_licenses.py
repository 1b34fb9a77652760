"""Test the licence classifier on held-out notices."""

import textwrap

import pytest

from tests.llm.corpus import (
    make_documents,
    is_native,
    random_sentence,
    with_conflicting_columns,
)
from txnwatch.llm.licenses import UNKNOWN, fit_licenses

HELD_OUT = {
    "This library is available as open source under the MIT licence.": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of it": "MIT",
    "The code is provided under Apache License 2.0, see below.": "Apache",
    "You may share it under the GNU General Public License v2.": "GPL",
    "Covered by the GNU Lesser General Public License, version 2.1.": "LGPL",
    "Our server is offered under the GNU Affero General Public License.": "AGPL",
    "Subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Photo shared as CC BY 2.0": "CC-BY",
    "Text is available under CC BY-SA 3.0; more terms may apply.": "CC-BY-SA",
    "A Creative Commons Attribution-NonCommercial 3.0 Unported License applies.": "CC-BY-NC",
    "Copyright 2020 Example Ltd. All Rights Reserved.": "proprietary",
    "These data are released as CC0.": "public-domain",
    "He studied at MIT and holds a pilot license.": UNKNOWN,
    "Licensed under the Frobnitz Community License, Version 2.0.": UNKNOWN,
    "The Apache people live in the Southwest.": UNKNOWN,
    "We reserved all the tables.": UNKNOWN,
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [random_sentence(n) for n in range(50)] + [
        "Released under the MIT License.",
        None,
        "",
    ]
    return fit_licenses(
        with_conflicting_columns(
            make_documents(spark, enumerate(texts)), "label", "terms"
        )
    )


def test_classifies_held_out_notices(spark, model):
    texts = [
        f"{random_sentence(n)}\n{random_sentence(-n)} {notice}\n"
        for n, notice in enumerate(HELD_OUT)
    ]
    result_df = model.scan(make_documents(spark, enumerate(texts)))
    assert is_native(result_df)
    rows = sorted(result_df.collect())
    assert dict(zip(HELD_OUT, (row.license for row in rows))) == HELD_OUT
    assert all(
        row.paragraph == 1 and row.probability > 0.5 for row in rows if row.licenses
    )


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    rows = [
        (1, "Permission is hereby granted, free of charge"),
        (2, "a driving license"),
    ]
    fragment, unrelated = sorted(model.classify(make_documents(spark, rows)).collect())
    assert (fragment.family, fragment.confirmed) == ("MIT", False)
    assert 0.3 < fragment.similarity < 0.8
    assert unrelated.family == UNKNOWN and unrelated.probability > 0.9


def test_line_wrapped_notices_are_counted_once(spark, model):
    isc = (
        "Permission to use, copy, modify, and/or distribute this software for any\n"
        "purpose with or without fee is hereby granted, provided that the above"
    )
    wrapped = textwrap.indent(textwrap.fill(isc, 24), " * ")
    expected = {
        f"{random_sentence(1)}\n{isc}": (["ISC"], 1),
        wrapped: (["ISC"], 1),
        "\r\n".join(isc.split()): (["ISC"], 1),
        f"{isc}\n\n{wrapped}": (["ISC"], 2),
        f"All rights\nreserved.\n{isc}": (["ISC", "proprietary"], 2),
        "Released under the MIT\nLicense.": (["MIT"], 1),
        "All rights\n\nreserved": ([], 0),
    }
    rows = sorted(model.scan(make_documents(spark, enumerate(expected))).collect())
    assert [(row.licenses, row.n_notices) for row in rows] == list(expected.values())
    assert rows[0].paragraph == 1
    assert is_native(model._known_terms(make_documents(spark, [(1, isc)]), "\n"))


def test_edge_case_rows(spark, model):
    repeated_notices = "MIT License\nMIT License\nAll rights reserved."
    long_text = random_sentence(0, 99_000) + " ISC License"
    rows = [
        (1, None),
        (2, ""),
        (3, repeated_notices),
        (3, repeated_notices),
        (None, long_text),
    ]
    input_df = with_conflicting_columns(
        make_documents(spark, rows), "license", "paragraph", "term"
    )
    actual = {
        row.doc_id: (row.licenses, row.n_notices)
        for row in model.scan(input_df).collect()
    }
    assert actual == {
        1: ([], 0),
        2: ([], 0),
        3: (["MIT", "proprietary"], 3),
        None: (["ISC"], 1),
    }
    assert model.scan(make_documents(spark, [])).collect() == []


def test_trains_on_empty_corpus(spark):
    result_df = fit_licenses(make_documents(spark, [])).scan(
        make_documents(spark, [(1, "The MIT License")])
    )
    assert result_df.first().license == "MIT"
