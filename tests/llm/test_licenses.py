import re
import time

from idstitch.llm.licenses import scan_licenses
from tests.llm.helpers import ODD_TEXTS, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BASE = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}


def _brute(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lowered)
    places = [
        (i, label) for label, phrase in BASE.items() for p in [phrase.split()]
        for i in range(len(words)) if words[i : i + len(p)] == p
    ]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))


TEXTS = ODD_TEXTS + [
    "Released under the MIT License.", "(under the mit-license) and UNDER THE MIT LICENSE; cc BY/nc", "under the mit  licenses",
    "Licensed under the Apache License, Version 2.0.", "apache license version 20", "mit license under the", "é under the mit license é",
    "cc by cc by nc cc by nc", "Known under the mİt license", "This is under the GNU General Public License, version 3.",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
]


def test_places_equal_brute_force(spark):
    df = documents(spark, TEXTS, score=["clash"] * len(TEXTS))
    rows = sorted(scan_licenses(df).collect())
    assert [r[1:6] for r in rows] == [_brute(t) for t in TEXTS]
    assert all(0 <= r.score <= 1 and (r.score > 0) == (r.labels != "") for r in rows)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in rows)
    assert [r.labels for r in rows[-2:]] == ["gpl-3", "mit"]


def test_gpl_file_headers(spark):
    header = """ * This program is free software{} you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation{} {}version {} of the License, or
 * (at your option) any later version."""
    texts = [
        header.format(";", "", ";", "either ", 3), header.format(",", "", ",", "either ", 2),
        header.format(":", "", ";", "", 2), header.format(";", "Lesser ", ";", "either ", 3),
        header.format(";", "", ";", "either ", 1),
    ]
    rows = sorted(scan_licenses(documents(spark, texts)).collect())
    assert [r.labels for r in rows] == ["gpl-3", "gpl-2", "gpl-2", "lgpl", ""]
    assert all(r.n_base == 0 for r in rows)


def test_long_text_full_of_notices(spark):
    df = documents(spark, ["Released under the MIT license. " * 30_000])  # a megabyte
    start = time.monotonic()
    row = scan_licenses(df).collect()[0]
    assert (row.n_base, row.first_word, row.last_word, row.labels, row.score) == (30_000, 1, 149_996, "mit", 1.0)
    assert time.monotonic() - start < 60


def test_empty_table(spark):
    assert scan_licenses(documents(spark, TEXTS).where("false")).count() == 0
