"""Licences are found in other spellings, and only then; the names in them are made up."""

from __future__ import annotations

from cohortkit.llm.license_scan import scan
from cohortkit.llm.license_texts import KNOWN_TEXTS, full_texts


def test_variants_match_and_others_do_not(spark):
    mit = KNOWN_TEXTS[0][1]
    texts = {
        0: ("MIT", [], mit), 1: ("MIT", [], "Copyright (c) 2020 Jane Example\nAll rights reserved.\n" + mit.upper().replace(",", " ;")),
        2: ("MIT", [], mit.replace("\n", "\r\n  ").replace("License", "Licence")), 3: (None, [], mit + " Except on Sundays."),
        4: (None, ["MIT"], "Some text.\n\n  * released under the MIT licence\nMore."), 5: (None, [], None), 6: (None, [], " \n"),
        7: ("CC-BY-NC-4.0", ["CC-BY-NC-4.0"], "licensed under CC BY-NC 4.0"), 8: (None, [], "© 2021 Example"),
    }
    rows = [(i, t, "x") for i, (_, _, t) in texts.items()] + [(None, mit, "x"), (0, mit, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, license string")
    got = scan(df).collect()
    assert len(got) == len(rows) and {r.license for r in got if r.doc_id is None} == {"MIT"}
    for r in got:
        if r.doc_id is not None:
            assert (r.license, r.line_licenses) == texts[r.doc_id][:2], r.doc_id
    assert len({r.text_digest for r in got if r.doc_id in (0, 1, 2)}) == 1
    assert scan(df.where("false")).count() == 0


def test_full_texts_are_found(spark):
    texts = full_texts()
    assert {name for name, _ in texts} == {"Apache-2.0", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only",
                                           "MPL-2.0", "Unlicense", "Zlib"}
    df = spark.createDataFrame([(i, text.upper()) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.license for r in scan(df).collect()} == {i: name for i, (name, _) in enumerate(texts)}
