import random
import textwrap

from groundtime.llm.licences import licence_notices, train


def prose(rng):
    """Made-up sentences without any licence wording."""
    words = "river stone walks under bright morning terms version work public free use all person file the of and to a in".split()
    return " ".join(rng.choice(words) for _ in range(rng.randint(6, 40)))


def test_notices_are_found_named_and_placed(spark):
    rng = random.Random(2)
    notices = {
        "Licensed under the Apache License, Version 2.0.": "apache",
        "Released under the MIT License.": "mit",
        "This work is licensed under the GNU General Public License, version 2.": "gpl",
        "licensed under CC BY-NC 4.0": "creative-commons",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "Licensed under the Harbour Town Sharing License, see the license file for permission.": "unknown",
    }
    rows, want = [], set()
    for i in range(400):
        lines = [prose(rng) for _ in range(rng.randint(1, 6))]
        if i % 4 == 0:
            notice = rng.choice(list(notices))
            at = rng.randint(0, len(lines))
            lines.insert(at, notice)
            want.add((i, at, notices[notice]))
        rows.append((i, "\n".join(lines)))
    frame = spark.createDataFrame([*rows, (900, None), (901, ""), (902, "\n\n")], "doc_id long, text string")
    model = train(frame)
    got = {(r.doc_id, r.paragraph, r.family) for r in licence_notices(frame, model).collect()}
    assert len(got & want) >= 0.97 * len(want)
    assert len(got - want) <= 0.03 * len(want)


def test_wrapped_headers_and_short_forms(spark):
    rng = random.Random(3)
    gpl = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    notices = {"\n".join(f"{mark}{line}" for line in textwrap.wrap(text, width)): family for text, family in ((gpl, "gpl"), (mit, "mit")) for width in (40, 70) for mark in ("", " * ")}
    notices |= {
        "SPDX-License-Identifier: MIT": "mit",
        "// SPDX-License-Identifier: Apache-2.0": "apache",
        "SPDX-License-Identifier: GPL-3.0": "gpl",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "SPDX-License-Identifier: Zlib": "unknown",
        "MIT License": "mit",
        "Licensed under MIT.": "mit",
        "GNU GENERAL PUBLIC LICENSE": "gpl",
    }
    plain = [(i, "\n".join(prose(rng) for _ in range(4))) for i in range(300)]
    rows = [(1000 + i, f"{prose(rng)}\n\n{notice}\n\n{prose(rng)}") for i, notice in enumerate(notices)]
    model = train(spark.createDataFrame(plain, "doc_id long, text string"))
    found = licence_notices(spark.createDataFrame(plain + rows, "doc_id long, text string"), model).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(1000 + i, 2, family) for i, family in enumerate(notices.values())]


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert licence_notices(frame, train(frame)).collect() == []
