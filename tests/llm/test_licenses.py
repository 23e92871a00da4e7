from deliverylens.llm.license_texts import LICENSES
from deliverylens.llm.licenses import find_licenses


def test_finds_every_notice_and_nothing_else(table, rnd):
    filler = lambda n: " ".join(f"w{rnd.randrange(10**6)}" for _ in range(n))
    notices = [(name, text) for name, texts in LICENSES.items() for text in texts]
    docs = [(i, f"{filler(rnd.randrange(40))} {text.upper()} {filler(rnd.randrange(40))}")
            for i, (_, text) in enumerate(notices * 4)]
    edited = notices[1][1].split()
    edited[30] = "changed"
    docs += [(1000, " ".join(edited)), (1001, None), (1002, ""), (1003, filler(5000)), (1004, "Released under the"),
             (1005, notices[0][1] + filler(50) + " " + notices[2][1])]
    found = {r.doc_id: r for r in find_licenses(table(docs)).collect()}
    for i, (name, _) in enumerate(notices * 4):
        assert name in found[i].licenses, docs[i]
    assert found[1000].licenses == ["MIT"] and found[1000].matches[0].containment < 1
    assert all(found[i].licenses == [] for i in (1001, 1002, 1003, 1004))
    assert len(found) == len(docs) and find_licenses(table([])).count() == 0


def test_tells_related_licenses_apart(table):
    full = {name: texts[-1] for name, texts in LICENSES.items()}
    gpl = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}
        Public License as published by the Free Software Foundation; either version {} of the License, or (at your
        option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
        WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
    docs = [(gpl.format("General", 2), ["GPL-2.0"]), (gpl.format("General", 3), ["GPL-3.0"]),
            (gpl.format("Lesser General", 2.1), ["LGPL-2.1"]), (gpl.format("Affero General", 3), ["AGPL-3.0"]),
            (full["BSD-3-Clause"].replace("the copyright holder nor", "Example Ltd nor"), ["BSD-3-Clause"]),
            ("SPDX-License-Identifier: GPL-2.0-only", ["GPL-2.0"]), ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"]),
            ("SPDX-License-Identifier: ISC", ["ISC"]), ("SPDX License Identifier", []),
            ("under version 2 of the GNU General Public License", ["GPL-2.0"]),
            ("licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License", ["CC-BY-SA-3.0"])]
    docs += [(full[name], [name]) for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0",
                                               "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0", "CC-BY-SA-4.0", "CC0-1.0")]
    found = {r.doc_id: r.licenses for r in find_licenses(table([(i, text) for i, (text, _) in enumerate(docs)])).collect()}
    assert [found[i] for i in range(len(docs))] == [names for _, names in docs]
