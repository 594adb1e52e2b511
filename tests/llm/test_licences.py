"""Licence statements among ordinary paragraphs, all made up for the test."""

from __future__ import annotations

from kelvin.llm.licences import licence_statements


def test_statements_are_found_and_mentions_are_not(spark):
    texts = [
        "Some words here.\nReleased under the MIT License.", "licensed under the APACHE license, version 2.0",
        "We talked about the license and the work of others.", None, "", "Nothing to see.\n\nMore of it.",
        "Intro.\nThis work is licensed under the GNU General Public License, version 3.\nOutro.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r["doc_id"], r["paragraph"], r["family"]) for r in licence_statements(docs).collect())
    assert found == [(0, 1, "MIT"), (1, 0, "Apache"), (6, 1, "GPL")]
    assert licence_statements(docs.where("false")).count() == 0


def test_wrapped_and_commented_statements_are_found(spark):
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:"""
    texts = [
        gpl, "/*\n * " + bsd.replace("\n", "\n * ") + "\n */\nint main;", "A tool.\n\n# " + gpl.replace("\n", "\n# "),
        "# SPDX-License-Identifier: GPL-3.0-or-later\nimport os", "// SPDX-License-Identifier: MIT",
        "/* SPDX-License-Identifier: MIT */ int x;", gpl.replace("\n", "\n\n"),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r["doc_id"], r["paragraph"], r["family"]) for r in licence_statements(docs).collect())
    assert found == [(0, 0, "GPL"), (1, 1, "BSD"), (2, 2, "GPL"), (3, 0, "GPL"), (4, 0, "MIT"), (5, 0, "MIT")]


def test_related_licences_denials_and_identifiers_are_told_apart(spark):
    cases = {
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL"],
        "Licensed under the GNU Affero General Public License v3.0": ["AGPL"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL"],
        "Licensed under the Eclipse Public License 2.0": ["EPL"],
        "Licensed under the Mozilla Public License, version 2.0": ["MPL"],
        "This project is released under the ISC License.": ["ISC"],
        "This is free and unencumbered software released into the public domain.": ["Public domain"],
        "This code is not licensed under the MIT License.": [],
        "We are no longer licensed under the Apache License, Version 2.0.": [],
        "Released under the Artistic License.": [],
        "# SPDX-License-Identifier: GPL-2.0-only": ["GPL"],
        "// SPDX-License-Identifier: (MIT OR Apache-2.0)": ["Apache", "MIT"],
        "SPDX-License-Identifier: BSD-2-Clause WITH GPL-exception": ["BSD"],
        "SPDX-License-Identifier:": [],
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {i: [] for i in range(len(cases))}
    for r in licence_statements(docs).collect():
        found[r["doc_id"]].append(r["family"])
    assert [sorted(f) for f in found.values()] == list(cases.values())


def test_a_statement_in_a_very_long_text_is_found(spark):
    # Made up: the statement comes last, after half a million words.
    text = "a word or two of the usual kind\n" * 65_000 + "Released under the MIT License."
    docs = spark.createDataFrame([(1, text)] * 2, "doc_id long, text string")
    assert [(r["doc_id"], r["paragraph"], r["family"]) for r in licence_statements(docs).collect()] == [(1, 65_000, "MIT")] * 2
