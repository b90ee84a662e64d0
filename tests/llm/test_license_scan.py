import re

from probeloom.llm.license_rules import RULES, SENTENCE_PATTERNS
from probeloom.llm.license_scan import scan_licenses
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents, collect_sorted_rows
from tests.support import get_query_plan

BSD_LICENSE_PARTS = [
    " * Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that the following conditions are met:\n *\n",
    " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n",
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n",
    " * 3. Neither the name of Made-up Co. nor the names of its contributors may be used to\n"
    " * endorse or promote products derived from this software without specific prior\n"
    " * written permission.\n",
]
MIT = (
    "# Permission is hereby granted, free of charge, to any person obtaining\n# a copy of it.\n"
    "# The above copyright notice and this permission notice shall be included in all copies."
)


def test_identifies_licenses_by_sentence_content_and_order(spark):
    expected = {
        "".join(BSD_LICENSE_PARTS): ["BSD-3-Clause"],
        "".join(BSD_LICENSE_PARTS[:3]): ["BSD-2-Clause"],
        "".join(BSD_LICENSE_PARTS[::-1]): [],
        "".join(
            [*BSD_LICENSE_PARTS[:2], "Something else. " * 9, BSD_LICENSE_PARTS[2]]
        ): [],
        MIT: ["MIT"],
        f"{LONG_TEXT}\nRELEASED UNDER THE MIT LICENCE": ["MIT"],
        'Licensed under the Apache License, Version 2.0 (the "License");': [
            "Apache-2.0"
        ],
        "You can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation; either version 2.": ["GPL-2.0"],
        "Licensed under the GNU Lesser General Public License, version 3.": [
            "LGPL-3.0"
        ],
        "This is subject to the terms of the Mozilla Public License, v. 2.0.": [
            "MPL-2.0"
        ],
        "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Available under a Creative Commons Attribution-ShareAlike 3.0 licence.": [
            "CC-BY-SA-3.0"
        ],
        "This is not licensed under the MIT License.": [],
        "We discussed the MIT License and the Apache License, Version 2.0.": [],
    }
    findings = scan_licenses(documents(spark, list(enumerate(expected))))
    assert [
        row[1] for row in collect_sorted_rows(findings, "doc_id", "licenses")
    ] == list(expected.values())


def test_selects_most_restrictive_license_grant(spark):
    texts = [
        f"Copyright (c) 2020 Made-up Co.\nAll rights reserved.\n\n{MIT}",
        "Released under the MIT License. Parts are licensed under GPLv3.",
        "All rights reserved.",
    ]
    findings = scan_licenses(documents(spark, list(enumerate(texts))).repartition(2))
    first, second, third = collect_sorted_rows(
        findings, "doc_id", "license", "category", "sentence_ids"
    )
    sentence_ids = [
        "copyright",
        "all-rights-reserved",
        "mit-permission",
        "mit-condition",
    ]
    assert first[1:] == ("MIT", "permissive", sentence_ids)
    assert second[1:3] == ("GPL-3.0", "copyleft")
    assert third[1:3] == ("LicenseRef-All-Rights-Reserved", "reserved")
    assert not re.search("Python|Arrow", get_query_plan(findings))


def test_rules_reference_only_defined_sentence_patterns():
    assert {name for rule in RULES for name in rule.sentences} <= set(SENTENCE_PATTERNS)


def test_handles_edge_case_rows_and_empty_input(spark):
    findings = scan_licenses(documents(spark, EDGE_CASE_ROWS)).drop("doc_id").collect()
    assert [tuple(row) for row in findings] == [([], [], None, None)] * len(
        EDGE_CASE_ROWS
    )
    assert scan_licenses(documents(spark, [])).isEmpty()
