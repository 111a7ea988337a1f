import random
import re

from pyspark.sql import functions as F

from tambo.llm.language import code_matrix, identify, train
from tambo.llm.licenses import find_licenses, scan_licenses
from tambo.llm.secret_scan import find_secrets, mask_secrets, scan_secrets, secret_summary

# All credentials below are made up for these tests.
KEY = "AKIA" + "Q7" * 8
HEX = "0123456789abcdef" * 2


def test_standalone_secrets_follow_their_patterns():
    texts = [
        f"token = '{HEX}' and {KEY}.", "password: short", "API_KEY=abcdefghijkl", "password: token: abcdefghijklmnop",
        "AKIASHORT", f"x{HEX}g", "ſecret=abcdefghijklmnop", "",
    ]
    patterns = (
        ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 1),
        ("access", "AKIA[A-Z0-9]+", 18, 0), ("hex", "[0-9a-f]+", 16, 0),
    )
    for text in texts:
        expected = [
            (*m.span(), kind) for kind, pattern, least, part in patterns
            for m in re.finditer(pattern, text, re.ASCII) if len(m[part]) >= least
        ]
        assert [s for s in find_secrets(text) if s[2] in ("assign", "access", "hex")] == sorted(expected)


def test_weak_parts_count_only_together():
    weak = "Zk3" * 8
    assert find_secrets(f"see {weak} there") == []
    assert find_secrets("username = alice") == []
    near = f"username = alice {weak} https://db.example.com/x"
    assert [k for _, _, k in find_secrets(near)] == ["identifier", "secret", "endpoint"]
    assert find_secrets("username = alice" + " far" * 200 + weak) == []


def test_secrets_of_odd_rows(documents):
    docs = documents([(1, None), (1, ""), (None, f"é {HEX}"), (2, f"a token={HEX} b")])
    found = {r.doc_id: r for r in secret_summary(scan_secrets(docs)).where("n_hex > 0").collect()}
    assert found[None].spans == "hex:2:34"
    assert found[2].spans == "assign:2:40,hex:8:40"
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    assert [r.text for r in masked.collect()] == [None, "", "é [secret]", "a [secret] b"]
    assert scan_secrets(documents([])).collect() == []


def test_languages_are_told_apart_on_unseen_texts(spark):
    rng = random.Random(1)
    syllables = {"aa": "ka to mi ru", "bb": "sch ein ung er", "cc": "eau oi ent le", "dd": "ing th ed wh",
                 "ee": "cion os ar la", "ff": "ski ow ze prz", "gg": "ij aa oe een"}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang].split(), k=3)) for _ in range(20))

    rows = [(lang, text(lang)) for lang in syllables for _ in range(12)]
    model = train(spark.createDataFrame([*rows, (None, "x"), ("aa", None)], "lang string, text string"))
    unseen = [(lang, text(lang)) for lang in syllables for _ in range(5)]
    odd = [("und", None), ("und", ""), ("und", "12 %$ 3")]
    found = identify(spark.createDataFrame([*unseen, *odd], "lang string, text string").withColumn("score", F.lit("old")), model)
    found = found.collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)
    nothing = train(spark.createDataFrame([], "lang string, text string"))
    assert {r.lang_pred for r in identify(spark.createDataFrame(unseen, "lang string, text string"), nothing).collect()} == {"und"}


def test_codewords_lie_apart():
    for languages in (2, 4, 5, 6, 12):
        code = code_matrix(languages)
        apart = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
        assert min(apart) >= (1 if languages == 2 else 2 if languages < 5 else 5)


def test_licenses_need_their_sentences_in_order(documents):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software to use it."
    condition = "The above copyright notice and this permission notice shall be included in all copies of it."
    as_is = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
    assert [x[0] for x in find_licenses(f"Intro.\n{grant}\n\n{condition}\n\n{as_is}\nEnd.")] == ["MIT"]
    assert find_licenses(f"{condition} {grant} {as_is}") == []
    notice = "Text.\nLicensed under the Apache License, Version 2.0."
    assert find_licenses(notice) == [("Apache-2.0", 6, 52)]
    assert [x[0] for x in find_licenses("Licensed under CC BY-NC 4.0.\nAll rights reserved.")] == ["CC-BY-NC-4.0", "All-Rights-Reserved"]
    assert find_licenses("He had a licence to drive. Their rights were reserved.") == []
    found = scan_licenses(documents([(1, None), (None, notice), (2, notice), (2, notice), (3, "")]))
    assert [r.doc_id for r in found.collect()] == [None, 2, 2]


# Standard licence texts, wrapped as they usually are.
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

    1. Redistributions of source code must retain the above copyright notice,
       this list of conditions and the following disclaimer.

    2. Redistributions in binary form must reproduce the above copyright notice,
       this list of conditions and the following disclaimer in the documentation
       and/or other materials provided with the distribution.
{names}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
BSD_NAMES = """
    3. Neither the name of the copyright holder nor the names of its contributors
       may be used to endorse or promote products derived from this software
       without specific prior written permission.
"""
NOTICES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "GPL-2.0": """This program is free software; you can redistribute it and/or
modify it under the terms of the GNU General Public License
as published by the Free Software Foundation; either version 2
of the License, or (at your option) any later version.""",
    "LGPL-2.1": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "AGPL-3.0": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published
by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "BSD-2-Clause": BSD.format(names=""),
    "BSD-3-Clause": BSD.format(names=BSD_NAMES),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "EPL-2.0": """This program and the accompanying materials are made
available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/""",
    "BSL-1.0": """Distributed under the Boost Software License, Version 1.0.
(See accompanying file LICENSE_1_0.txt)""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "Zlib": """Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:""",
    "CC-BY-SA-4.0": """This work is licensed under a Creative Commons
Attribution-ShareAlike 4.0 International License.""",
}


def test_standard_notices_are_found_however_they_are_wrapped():
    for name, notice in NOTICES.items():
        for sign in ("", "    ", "# ", " * ", "// ", ";; ", "-- "):
            text = "\n".join(f"{sign}{line}" for line in ["Copyright 2020 Some Author", "", *notice.split("\n"), "", "More text."])
            assert [x[0] for x in find_licenses(text)] == [name], (name, sign)


def test_licence_lines_without_a_full_stop_stand_alone():
    text = "Notes\nAll rights reserved\nLicensed under the MIT License\nNext heading\nTHE SOFTWARE IS PROVIDED AS IS\nReleased under the Apache License 2.0\nEnd"
    assert [x[0] for x in find_licenses(text)] == ["All-Rights-Reserved", "MIT", "Apache-2.0"]


def test_licences_named_in_headers_readmes_and_titles():
    named = {
        "// SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "# SPDX-License-Identifier: Apache-2.0\nimport os": "Apache-2.0", "License: BSD-3-Clause": "BSD-3-Clause",
        "This project is licensed under the MIT License - see the LICENSE file for details": "MIT",
        "This project is licensed under the Apache License 2.0 - see the [LICENSE.md](LICENSE.md) file for details.": "Apache-2.0",
        "License: MIT": "MIT", "name: x\nLicense: ISC\nversion: 1": "ISC", "/* SPDX-License-Identifier: MIT */\nint x;": "MIT", "## License\nMIT": "MIT",
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright": "GPL-3.0",
        "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999\n": "LGPL-2.1",
        "Mozilla Public License Version 2.0\n==================================\n": "MPL-2.0",
    }
    for text, name in named.items():
        assert [x[0] for x in find_licenses(text)] == [name], text
    assert find_licenses("Her driving license: mitigating facts were heard. The license: none.") == []


def test_parts_that_overlap_are_not_a_credential():
    for text in ("Account: alice. See https://example.com/Docs/Guides/Release2024Notes", "username = AliceFromAccounting2024Berlin",
                 "login: bob and username = AliceFromAccounting2024Berlin"):
        assert find_secrets(text) == []


def test_linked_parts_equal_a_comparison_of_all_pairs():
    rng = random.Random(3)
    parts = ["user: anna", "https://db.example.com/x", "Zk3" * 8, KEY, f"token={HEX}", "far " * 30, "plain words", "login=Qz9" + "Ab1" * 7]
    linked = 0
    for _ in range(300):
        text = " ".join(rng.choices(parts, k=8))
        spans = find_secrets(text)
        strong = [s for s in spans if s[2] in ("assign", "access", "hex")]
        names = [(*m.span(), "identifier") for m in re.finditer(r"\b(?:user: |login=)\w+", text)]
        hosts = [(*m.span(), "endpoint") for m in re.finditer(r"https://\S+", text)]
        tokens = [(*m.span(), "secret") for m in re.finditer(r"(?<!\S)(?:Zk3){8}(?!\S)", text)]

        def linked_to(spans, others):
            return [a for a in spans if any((b[1] <= a[0] or b[0] >= a[1]) and b[0] < a[1] + 200 and b[1] > a[0] - 200 for b in others)]

        secrets = linked_to([s for s in strong if s[2] != "access"] + tokens, [s for s in strong if s[2] == "access"] + names)
        identifiers = linked_to([s for s in strong if s[2] == "access"] + names, secrets)
        expected = secrets + identifiers + linked_to(linked_to(hosts, secrets), identifiers)
        expected = {s for s in expected if s[2] in ("identifier", "secret", "endpoint")}
        assert {s for s in spans if s not in strong} == expected
        linked += len(expected)
    assert linked
    assert len(find_secrets(f"user: anna {'Zk3' * 8} " * 50_000)) == 100_000
