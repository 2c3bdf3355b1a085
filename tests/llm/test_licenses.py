"""Test license detection. The notices quote public license texts; the copyright holders are fictional."""

import textwrap

from siltline.llm import queries
from siltline.llm.licenses import scan_licenses
from tests.comparing import assert_rows, create_df
from tests.llm.helpers import physical_plan, create_texts_df, with_conflicting_columns

COPYRIGHT_NOTICE = "Copyright (c) 2025 Example Inc. All rights reserved."
MIT_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in the "
    "Software without restriction, subject to the following conditions:"
)
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies of the Software."
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
]
ENDORSEMENT = "3. The name of the author may not be used to endorse or promote products derived from this software."
GPL_HEADER = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
    "option) any later version."
)


def format_as_comment(prefix, *sentences):
    return textwrap.indent(
        textwrap.fill(" ".join(sentences), 40, break_on_hyphens=False), prefix
    )


def test_detects_license_from_sentence_content_and_order(spark):
    cases = {
        format_as_comment(
            " * ", COPYRIGHT_NOTICE, MIT_PERMISSION, MIT_NOTICE, WARRANTY_DISCLAIMER
        ): ["MIT"],
        format_as_comment("# ", MIT_PERMISSION, WARRANTY_DISCLAIMER): ["MIT-0"],
        format_as_comment(
            "",
            MIT_PERMISSION,
            MIT_NOTICE,
            "The Software shall be used for Good, not Evil.",
        ): ["JSON"],
        format_as_comment(
            "// ", COPYRIGHT_NOTICE, *BSD, ENDORSEMENT, WARRANTY_DISCLAIMER
        ): ["BSD-3-Clause"],
        format_as_comment("-- ", *BSD, WARRANTY_DISCLAIMER): ["BSD-2-Clause"],
        format_as_comment(
            "", *BSD, "3. No licence is given for military use.", WARRANTY_DISCLAIMER
        ): [],
        format_as_comment("", BSD[0], BSD[2], BSD[1], WARRANTY_DISCLAIMER): [],
        format_as_comment(";; ", GPL_HEADER): ["GPL-2.0-or-later"],
        "Some prose without an end\nThis work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0-only"
        ],
        "Distributed under LGPLv2.1+ today": ["LGPL-2.1-or-later"],
        "SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache-2.0", "MIT"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
            "MPL-2.0"
        ],
        "Available under a Creative Commons Attribution-ShareAlike 3.0 licence.": [
            "CC-BY-SA-3.0"
        ],
        "Licensed under CC BY-NC 4.0. Prose. Released under the MIT License. Licensed under CC BY-NC 4.0.": [
            "CC-BY-NC-4.0",
            "MIT",
        ],
        "Copyright 2025 Somebody. ALL RIGHTS\nRESERVED.": ["All-Rights-Reserved"],
        "This file is not licensed under the MIT License, and isn't released under the GPL.": [],
        "She lost her driving licence while at MIT.": [],
    }
    scanned_df = scan_licenses(create_texts_df(spark, cases).repartition(1))
    assert_rows(scanned_df, cases.items(), "text", "licenses")


def test_legal_terms_in_ordinary_prose_are_not_flagged(spark):
    cases = {
        "The cat slept under the table. It is a reliable cat.": "none",
        "They asked for permission to endorse the plan. Nothing warrants that.": "none",
        "Released under MIT.": "recognised",
        "Use is allowed under our house licence.": "unrecognised",
    }
    assert_rows(
        scan_licenses(create_texts_df(spark, cases)),
        cases.items(),
        "text",
        "license_status",
    )


def test_license_scan_handles_edge_case_rows(spark):
    long_text = (
        "Plain words. " * 100_000
        + "x" * 500_000
        + " " * 100_000
        + "\n" * 50_000
        + "All rights reserved."
    )
    rows = [(None, None), (1, ""), (2, long_text), *[(3, "Ask for a licence.")] * 2]
    docs = create_df(spark, "doc_id bigint, text string", rows)
    docs = with_conflicting_columns(docs, "licenses LICENSE_STATUS license_sentences")
    expected = [
        (None, "none", []),
        (1, "none", []),
        (2, "recognised", ["AllRightsReserved"]),
    ]
    expected += [(3, "unrecognised", ["Unknown"])] * 2
    assert_rows(
        scan_licenses(docs), expected, "doc_id", "license_status", "license_sentences"
    )
    assert_rows(scan_licenses(docs.limit(0)), [])


def test_corpus_scan_finds_declared_licenses_without_shuffle(
    spark, corpus, corpus_documents
):
    licenses = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "All-Rights-Reserved",
    }
    expected = [
        (row["doc_id"], [licenses[line] for line in licenses if line in row["text"]])
        for row in corpus_documents
    ]
    scanned_df = queries.license_scan(spark, corpus)
    assert_rows(scanned_df, expected, "doc_id", "licenses")
    assert "Exchange" not in physical_plan(scanned_df)
