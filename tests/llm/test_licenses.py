import re

from eodlens.llm.licenses import NAMES, scan_licenses
from odd_rows import corpus, frame


def brute(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [(i, label) for phrase, label in NAMES.items() for i in range(len(words))
             if words[i:i + phrase.count(" ") + 1] == phrase.split(" ")]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


TEXTS = [
    "Released under the MIT License.\nMIT license, mit-license; MIT licence", "GNU General Public License",
    "the gnu general public gnu general public license version 3", "cc by cc by-nc CC_BY-sa", "cc", "by cc",
    "Licensed under the Apache License, Version 2.0.", "apache 2 license", "license mit license apache license",
]


def test_places_equal_a_word_by_word_search(spark):
    rows = corpus(20) + [(1000 + i, t, None, None, None, None, None, None) for i, t in enumerate(TEXTS)]
    got = scan_licenses(frame(spark, rows)).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    want = sorted([(r[0], *brute(r[1])) for r in rows], key=lambda r: (str(r[0]), r[1]))
    assert sorted([tuple(r)[:6] for r in got], key=lambda r: (str(r[0]), r[1])) == want
    assert all(0 <= r.score <= 1 and (r.score > 0) == bool(r.labels) for r in got)
    labels = {r.doc_id: r.labels for r in got}
    assert labels[1003] == "cc-by,cc-by-nc,cc-by-sa" and labels[1006] == "apache,apache-2.0"


def test_notice_needs_all_its_phrases(spark):
    half = "Redistribution and use in source and binary forms, with or without modification"
    rest = "redistributions of source code must retain the above copyright notice"
    rows = [(1, half, *[None] * 6), (2, f"{half}: {rest}", *[None] * 6)]
    assert {r.doc_id: r.labels for r in scan_licenses(frame(spark, rows)).collect()} == {1: "", 2: "bsd"}


def test_no_rows(spark):
    assert scan_licenses(frame(spark, [])).count() == 0
