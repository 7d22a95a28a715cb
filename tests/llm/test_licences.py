"""Licence scans on sentences written for these tests, none of which the model learns from."""

import random

import pytest
from pyspark.sql import functions as F

from millrace.llm import licences

GRANTED = [
    ("apache", "Foo is made available to you under the Apache License, Version 2.0; see the file LICENSE."),
    ("apache", "Apache-2.0 licensed, see LICENSE for details."),
    ("apache", "// SPDX-License-Identifier: Apache-2.0"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mit", "Copyright (c) 2019 Jo Doe. Released under the MIT license."),
    ("mit", "This package is open source software, licensed under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated\n"
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that:"),
    ("bsd", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("bsd", "The library is distributed under the 3-clause BSD license."),
    ("isc", "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, "
            "provided that the above copyright notice appears in all copies."),
    ("gpl", "You can redistribute this tool under the terms of the GNU General Public License, either version 2 or any later version."),
    ("gpl", "The plugin is licensed under the GPLv3."),
    ("agpl", "The server is licensed under the GNU Affero General Public License."),
    ("lgpl", "This library is licensed under the GNU Lesser General Public License version 3."),
    ("mpl", "All source files are subject to the terms of the Mozilla Public License 2.0."),
    ("epl", "Licensed under the Eclipse Public License, Version 2.0."),
    ("boost", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)"),
    ("zlib", "The engine is released under the zlib license."),
    ("ofl", "The typeface is licensed under the SIL Open Font License."),
    ("cc-by", "Except where noted, content on this site is licensed under a Creative Commons Attribution 4.0 International licence."),
    ("cc-by-sa", "Text is available under the Creative Commons Attribution-ShareAlike License."),
    ("cc-by-nc", "These slides are licensed under CC BY-NC-SA 4.0."),
    ("public-domain", "The author has released this work into the public domain."),
    ("proprietary", "(c) 2020 Example Press. All rights reserved."),
    ("apache", "Unless stated otherwise, every module here is licensed under Apache 2.0."),
    ("mit", "License\n=======\n\nMIT"),
    ("mit", "The theme is free to use and released under the terms of the MIT License by its authors."),
    ("gpl", "This script comes with no warranty and is licensed under the GNU GPL v3."),
    ("lgpl", "The driver is available under the LGPL."),
    ("mpl", "# SPDX-License-Identifier: MPL-2.0"),
    ("bsd", "NumFoo is liberally licensed under a modified BSD license."),
    ("cc-by-nd", "The comic is published under a Creative Commons Attribution-NoDerivatives 4.0 licence."),
    ("cc-by", "Photo by Jo Doe, licensed under CC BY 2.0."),
    ("public-domain", "To the extent possible under law, the author has waived all copyright under CC0 1.0."),
    ("proprietary", "No part of this book may be reproduced in any form without permission from the publisher."),
]
NOT_GRANTED = [
    "This project is not released under the MIT License.",
    "We are still discussing whether the Apache License 2.0 would suit us.",
    "The GNU General Public License was first published in 1989.",
    "How does the BSD license differ from the MIT license?",
    "My driving licence expired last week, so I took the bus.",
    "The restaurant lost its license to sell alcohol.",
    "The Mozilla Public License is a compromise between other kinds of license.",
    "She holds the copyright to several novels.",
    "You need permission from your parents to go on the trip.",
    "In this course you will learn about Creative Commons licenses.",
    "Our lawyers advised against the GNU Affero General Public License.",
    "Old photographs often enter the public domain after many years.",
    "The Eclipse Public License is mentioned in chapter four.",
    "The fishing license costs ten dollars a year.",
    "Nobody could tell us if the library was ever under the GPL.",
    "Contributors must not add files that are under the Apache License.",
    "A survey found that the MIT License is the most popular choice of start-ups.",
    "The pilot asked the tower for permission to land.",
    "The judge reserved her ruling on the copyright claim.",
]


def prose(n):
    rng = random.Random(5)
    common = "the of and to in a is that it was for on are with as they be at one have this from had by but what all were".split()
    return [" ".join(rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices("aeiountrsl", k=rng.randint(3, 8)))
                     for _ in range(14)) for _ in range(n)]


@pytest.fixture(scope="module")
def model():
    return licences.fit(prose(500))


def test_every_template_is_marked():
    assert all(licences.marked(t) for _, t in licences.templates())


def test_precision_and_recall(model):
    named = [(family, (model.classify(text) or ("unknown",))[0]) for family, text in GRANTED]
    named += [("unknown", (model.classify(text) or ("unknown",))[0]) for text in NOT_GRANTED]
    right = sum(a == b != "unknown" for a, b in named)
    assert right / len(GRANTED) >= 0.9 and right / sum(b != "unknown" for _, b in named) >= 0.9, [n for n in named if n[0] != n[1]]


def test_templates_are_told_apart(model):
    assert all(model.classify(t)[0] == family for family, t in licences.templates())


def test_through_spark(spark, make_docs, model):
    texts = [None, "", " \n ", "x" * 50_000, "word " * 100_000 + "licensed under the MIT License.",
             "Plain text.\nReleased under the MIT License.\nMore.", "Plain text.\nReleased under the MIT License.\nMore.",
             "no stop here\n\nLicensed under the GNU\nGeneral Public License, version 3.\n"]
    rows = make_docs(texts).select("doc_id", licences.found_licences(F.col("text"), model).alias("found")).orderBy("doc_id").collect()
    found = [[(f.paragraph, f.family) for f in r.found] for r in rows]
    assert found == [[], [], [], [], [(0, "mit")], [(1, "mit")], [(1, "mit")], [(1, "gpl")]]


def test_tables_with_odd_and_no_rows(spark, make_docs, tmp_path):
    texts = [None, "", "Licensed under CC BY 4.0.\nReleased under the MIT License.", *prose(50)]
    make_docs(texts).write.parquet(f"{tmp_path}/some/documents.parquet")
    make_docs(texts).limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    some = {r.doc_id: (r.licence, r.n_paragraphs) for r in licences.document_licences(spark, f"{tmp_path}/some").collect()}
    assert len(some) == len(texts) and some[2] == ("cc-by", 2)  # a tie goes to the first name
    assert all(v == ("unknown", 0) for k, v in some.items() if k != 2)
    assert licences.document_licences(spark, f"{tmp_path}/none").count() == 0
