from __future__ import annotations

from cohortlens.llm.licenses import BANDS, TEMPLATES, find_licenses, telling_words


def test_every_notice_is_found_anywhere(corpus):
    filler = "some words that say nothing of note and go on "
    rows = [(i, filler * (i % 5) + text.upper() + " " + filler * (i % 3)) for i, (_, text) in enumerate(TEMPLATES)]
    rows += [(100, filler * 50), (101, None), (102, ""), (103, "License license LICENSE software"), (None, TEMPLATES[0][1])]
    got = {(r["doc_id"], r["license"]) for r in find_licenses(corpus(rows)).collect()}
    assert got == {(i, name) for i, (name, _) in enumerate(TEMPLATES)} | {(None, "MIT")}


def test_similar_notices_get_their_own_license(corpus):
    header = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    notices = {
        "GPL-2.0": header.format("program", "General Public License", "2"),
        "LGPL-2.1": header.format("library", "Lesser General Public License", "2.1"),
        "LGPL-3.0": header.format("program", "Lesser General Public License", "3"),
        "AGPL-3.0": header.format("program", "Affero General Public License", "3"),
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "MIT": "This project is licensed under the MIT License.",
    }
    rows = [(i, text) for i, text in enumerate(notices.values())]
    rows += [(100, "This work is licensed under the GNU General Public License, version 2."), (101, f"{notices['GPL-2.0']} {notices['GPL-3.0']}")]
    got = {(r["doc_id"], r["license"]) for r in find_licenses(corpus(rows)).collect()}
    assert got == set(enumerate(notices)) | {(100, "GPL-2.0"), (101, "GPL-2.0"), (101, "GPL-3.0")}


def test_a_changed_word_leaves_a_long_notice_and_half_of_it_does_not(corpus):
    words = TEMPLATES[1][1].split()
    rows = [(1, " ".join([*words[:2], "happily", *words[2:]])), (2, " ".join(words[: len(words) // 2]))]
    (row,) = find_licenses(corpus(rows)).collect()
    assert row["doc_id"] == 1 and 0.8 <= row["containment"] < 1


def test_texts_without_a_telling_word_hold_no_notice():
    chosen = set(telling_words([("a", "one two three four five six seven")], 0.8))
    assert chosen and chosen <= {"one", "two", "three", "four", "five", "six", "seven"}


def test_bands_meet_notices_in_the_widest_windows():
    length, held = 8, 0.8 * 8
    window = 2 * 2 ** length.bit_length()  # four times the length, as for every power of two
    assert (1 - held / (window + length - held)) ** BANDS < 1e-4
