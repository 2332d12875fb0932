"""License rules on real license wording, long addresses and many detections at once."""

from __future__ import annotations

import re

import pytest

from coldvault.llm.licenses import KEYWORDS, SENTENCES, detect, rules


def labels(text):
    return {rule.label for *_, rule in detect(text.lower().encode())}


@pytest.mark.parametrize("text,label", [
    ("This program is free software: you can redistribute it\n and/or modify it", "gpl"),
    ("This library is free software; you can redistribute it and/or modify", "lgpl"),
    ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse", "bsd"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mpl"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("Unauthorized copying of this file, via any medium is strictly prohibited", "proprietary"),
    ("see https://docs.python.org/" + "a/" * 2000 + "license.html for details", "psf"),
    ("x" * 5000 + " spdx-license-identifier: MIT", "mit"),
])
def test_wording_of_real_licenses(text, label):
    assert labels(text) == {label}


def test_every_sentence_holds_a_keyword():
    assert len(rules()) > 200
    for label, pattern, *_ in SENTENCES:
        words = re.split(r"\W+", re.sub(r"\(\?:([^|)]*)[^)]*\)\??|\\.|\{.*?\}|\[(.)[^]]*\]\??", r"\1\2", pattern))
        assert any(k.decode() in w for k in KEYWORDS for w in words), pattern


def test_a_detection_is_suppressed_by_any_longer_one_around_it():
    inside = "gpl-2.0 " * 80
    found = detect(f"https://www.gnu.org/licenses/gpl-3.0 {inside}".encode())
    assert len(found) == 1 + sum(rule.label == "gpl" for *_, rule in found[1:])
    kept = [(start, end) for start, end, _ in found]
    assert not [a for a in kept for b in kept if a != b and b[0] <= a[0] and a[1] <= b[1]]
