"""Notices planted in made-up texts."""

from callgrid.llm.license_scan import NOTICES, align, scan_licenses


def test_alignment_is_in_order_and_anchored():
    assert align([9, 1, 2, 8, 3, 2, 4, 7], [1, 2, 3, 2, 4]) == [(1, 0), (2, 1), (4, 2), (5, 3), (6, 4)]
    assert align([4, 3, 2, 1], [1, 2]) in ([(2, 1)], [(3, 0)])
    assert align([], [1]) == align([1], []) == []


def test_planted_notices(spark):
    filler = "the work of a person is under the sun and this is known " * 300
    rows = [(1, filler + NOTICES["GPL-3.0"] + " " + filler), (2, filler), (3, None), (4, ""), (5, (NOTICES["MIT"] + "\n") * 500),
            (6, NOTICES["MIT-text"].upper().replace("FREE OF CHARGE", "at no cost")), (7, "License Apache the under Licensed"), (8, NOTICES["Apache-2.0"]), (8, NOTICES["Apache-2.0"])]
    found = scan_licenses(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "GPL-3.0"), (5, "MIT"), (6, "MIT-text"), (8, "Apache-2.0"), (8, "Apache-2.0")]
    place = next(r for r in found if r.doc_id == 1)
    assert " ".join(rows[0][1].split()[place.first_word:place.end_word]) == NOTICES["GPL-3.0"]
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_related_notices_are_told_apart(spark):
    texts = {"Licensed under CC BY-NC 4.0.": {"CC-BY-NC-4.0"}, "Licensed under CC BY 4.0.": {"CC-BY-4.0"}, "Licensed under CC BY NC 4.0.": set(),
             "Released under the BSD License.": set(), "Licensed under the Apache License, Version 1.1.": set(),
             "This work is licensed under the GNU General Public License, version 2.": set(),
             "This work is licensed under the GNU Lesser General Public License, version 3.": set(),
             "This work is licensed under the GNU General Public License, v3.0.": {"GPL-3.0"}}
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [{r.license for r in found if r.doc_id == i} for i in range(len(texts))] == list(texts.values())


def test_headers_and_whole_texts(spark):
    filler = "the work of a person is under the sun and this is known " * 50
    names = [n for n in NOTICES if n.endswith(("-header", "-text"))]
    assert {"GPL-2.0-header", "LGPL-2.1-header", "AGPL-3.0-header", "MPL-2.0-header", "GPL-3.0-text", "Apache-2.0-text"} <= set(names)
    found = scan_licenses(spark.createDataFrame([(n, filler + NOTICES[n] + " " + filler) for n in names], "doc_id string, text string")).collect()
    hits = {n: {r.license for r in found if r.doc_id == n} for n in names}
    assert all(n in hits[n] for n in names)
    assert all(hits[n] == {n} for n in names if n.endswith("-header") and n != "Apache-2.0-header")
    versions = [("GPL-1.0-text", "GPL-2.0-text"), ("LGPL-2.0-text", "LGPL-2.1-text"), ("GFDL-1.2-text", "GFDL-1.3-text"), ("BSD-2-Clause-text", "BSD-3-Clause-text")]
    assert all(a not in hits[b] and b not in hits[a] for a, b in versions)
