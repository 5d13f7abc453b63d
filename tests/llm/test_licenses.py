"""Licence families of statements that the classifier was not trained on."""

import random
import textwrap

import pytest

from martline.llm.licenses import NONE, UNKNOWN, classify, find_licenses, statements, train

PROSE = [f"{a} {b} of the {c} is {d}." for a in ("The", "A", "Every") for b in ("colour", "size", "use", "work")
         for c in ("river", "public", "software", "version") for d in ("free", "green", "under water", "known to all")]


@pytest.fixture(scope="module")
def model():
    return train(PROSE[::2])


@pytest.mark.parametrize("text, family", [
    ("licensed under the apache license, version 2.0", "Apache"),
    ("Copyright 2021 Jo Doe. Released under the MIT License.", "MIT"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL"),
    ("Some words before. Licensed under CC BY-NC 4.0. And some behind.", "CC BY-NC"),
    ("Licensed under CC BY 4.0.", "CC BY"),
    ("© 1999 Example Press. All rights reserved.", "reserved"),
    ("Licensed under the Zorblatt License.", UNKNOWN),
    ("SPDX-License-Identifier: MIT", "MIT"),
    ("# SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL"),
    ("// SPDX-License-Identifier: GPL-2.0-only", "GPL"),
    ("MIT License", "MIT"),
    ("The band released a new version of the song under the terms of the public contract.", NONE),
    ("My licence to drive expired under the bridge.", NONE),
    ("", NONE),
])
def test_families(model, text, family):
    assert classify(text, model)[0] == family


def test_ordinary_text_is_left_alone(model):
    assert [p for p in PROSE if classify(p, model)[0] != NONE] == []


def test_paragraphs_of_documents(spark):
    rng = random.Random(2)
    rows = [(i, "\n".join(rng.choices(PROSE, k=6)), "x", 1) for i in range(60)]
    rows += [(100, "intro\n\nReleased under the MIT License.\nAll rights reserved.", "x", 1), (None, None, "x", 1),
             (100, "word " * 100_000 + "Released under the MIT License.", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licenses string, p int")
    found = find_licenses(docs).collect()
    assert len(found) == len(rows)
    listed = [[(x.paragraph, x.family) for x in r.licenses] for r in found if r.licenses]
    assert listed == [[(2, "MIT"), (3, "reserved")], [(0, "MIT")]]
    assert find_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("family, text", [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met:"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
            "option) any later version."),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
             "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
             "option) any later version."),
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
             "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
             "option) any later version."),
])
@pytest.mark.parametrize("width", [50, 72])
@pytest.mark.parametrize("gap", ["\n", "\n\n"])
def test_wrapped_statements(model, family, text, width, gap):
    whole = gap.join([PROSE[0], textwrap.fill(text, width), PROSE[1]])
    assert family in [f for _, f, _ in statements(whole, model)]
    assert {f for _, f, _ in statements(whole, model)} <= {family, UNKNOWN}
