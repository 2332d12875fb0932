"""License statements found by ordered signature rules.

A license family has a name pattern and is recognised in several forms: an
SPDX tag, a grant ("released under the ..."), a web address or the bare name.
Every family and form makes one rule.  Rules run only around keywords, since
few texts mention licenses at all.  Where detections overlap, one that lies
within another of the same or a higher priority is suppressed, so "lesser
general public license" is not also reported as its shorter neighbour.

Three plain phrases are reported wherever their words follow each other,
whatever the rules make of the place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coldvault.llm.tables import read_table, small_batches, utf8

# Words are runs of letters, digits and anything beyond ASCII, in lower case.
_GAP = rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = rb"[\x30-\x39\x61-\x7A\x80-\xFF]"
_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label, SPDX identifiers, name, web address.  Names are matched in lower case
# with any white space between words; V stands for an optional version.
FAMILIES = (
    ("0bsd", r"0bsd", r"zero[- ]clause bsd|0bsd", r"opensource\.org/licenses?/0bsd"),
    ("afl", r"afl-[\d.]+", r"academic free licen[sc]eV", r"opensource\.org/licenses?/afl"),
    ("agpl", r"agpl-[\d.]+[\w.-]*", r"(?:gnu )?affero general public licen[sc]eV|(?:gnu )?agplV", r"gnu\.org/licenses/agpl"),
    ("apache", r"apache-[\d.]+", r"apache (?:software )?licen[sc]eV|apache-?[12]\.\d", r"apache\.org/licenses"),
    ("artistic", r"artistic-[\d.]+[\w-]*", r"artistic licen[sc]eV", r"opensource\.org/licenses?/artistic"),
    ("blueoak", r"blueoak-[\d.]+", r"blue oak model licen[sc]eV", r"blueoakcouncil\.org/license"),
    ("boost", r"bsl-1\.0", r"boost software licen[sc]eV", r"boost\.org/license"),
    ("bsd", r"bsd-[\d]-clause[\w-]*", r"(?:\w+[- ]clause |new |simplified |modified |revised )?bsd[- ](?:style )?licen[sc]eV", r"opensource\.org/licenses?/bsd"),
    ("busl", r"busl-1\.1", r"business source licen[sc]eV", r"mariadb\.com/bsl"),
    ("cc-by", r"cc-by-[\d.]+", r"(?:cc|creative commons)[- ](?:by|attribution)(?: [\d.]+)?(?: international)?(?: licen[sc]e)?", r"creativecommons\.org/licenses/by/"),
    ("cc-by-nc", r"cc-by-nc-[\d.]+", r"(?:cc|creative commons)[- ](?:by-nc|attribution-non-?commercial)(?: [\d.]+)?(?: international)?(?: licen[sc]e)?", r"creativecommons\.org/licenses/by-nc/"),
    ("cc-by-nc-nd", r"cc-by-nc-nd-[\d.]+", r"(?:cc|creative commons)[- ](?:by-nc-nd|attribution-non-?commercial-no-?deriv\w+)(?: [\d.]+)?(?: international)?(?: licen[sc]e)?", r"creativecommons\.org/licenses/by-nc-nd/"),
    ("cc-by-nc-sa", r"cc-by-nc-sa-[\d.]+", r"(?:cc|creative commons)[- ](?:by-nc-sa|attribution-non-?commercial-share-?alike)(?: [\d.]+)?(?: international)?(?: licen[sc]e)?", r"creativecommons\.org/licenses/by-nc-sa/"),
    ("cc-by-nd", r"cc-by-nd-[\d.]+", r"(?:cc|creative commons)[- ](?:by-nd|attribution-no-?deriv\w+)(?: [\d.]+)?(?: international)?(?: licen[sc]e)?", r"creativecommons\.org/licenses/by-nd/"),
    ("cc-by-sa", r"cc-by-sa-[\d.]+", r"(?:cc|creative commons)[- ](?:by-sa|attribution-share-?alike)(?: [\d.]+)?(?: international)?(?: licen[sc]e)?", r"creativecommons\.org/licenses/by-sa/"),
    ("cc0", r"cc0-[\d.]+", r"cc0(?: [\d.]+)?(?: universal)?|creative commons zeroV", r"creativecommons\.org/publicdomain/zero"),
    ("cddl", r"cddl-[\d.]+", r"common development and distribution licen[sc]eV|cddlV", r"opensource\.org/licenses?/cddl"),
    ("cecill", r"cecill-[\w.]+", r"cecill(?:-[bc])? licen[sc]eV", r"cecill\.info/licen"),
    ("ecl", r"ecl-[\d.]+", r"educational community licen[sc]eV", r"opensource\.org/licenses?/ecl"),
    ("epl", r"epl-[\d.]+", r"eclipse public licen[sc]eV", r"eclipse\.org/legal/epl"),
    ("eupl", r"eupl-[\d.]+", r"european union public licen[sc]eV|euplV", r"joinup\.ec\.europa\.eu/\S*eupl"),
    ("gfdl", r"gfdl-[\d.]+[\w-]*", r"(?:gnu )?free documentation licen[sc]eV|gfdlV", r"gnu\.org/licenses/fdl"),
    ("gpl", r"gpl-[\d.]+[\w.-]*", r"(?:gnu )?general public licen[sc]eV|(?:gnu )?gplV", r"gnu\.org/licenses/(?:old-licenses/)?gpl"),
    ("isc", r"isc", r"isc licen[sc]e", r"opensource\.org/licenses?/isc"),
    ("lgpl", r"lgpl-[\d.]+[\w.-]*", r"(?:gnu )?(?:lesser|library) general public licen[sc]eV|(?:gnu )?lgplV", r"gnu\.org/licenses/(?:old-licenses/)?lgpl"),
    ("mit", r"mit(?:-0)?", r"mit[- ](?:style )?licen[sc]e|expat licen[sc]e", r"opensource\.org/licenses?/mit"),
    ("mpl", r"mpl-[\d.]+[\w-]*", r"mozilla public licen[sc]eV", r"mozilla\.org/(?:\w+/)*mpl"),
    ("ms-pl", r"ms-pl", r"microsoft public licen[sc]e|ms-pl", r"opensource\.org/licenses?/ms-pl"),
    ("ncsa", r"ncsa", r"(?:university of illinois/)?ncsa open source licen[sc]e", r"opensource\.org/licenses?/ncsa"),
    ("odbl", r"odbl-[\d.]+", r"open (?:data commons open )?database licen[sc]eV|odblV", r"opendatacommons\.org/licenses/odbl"),
    ("ofl", r"ofl-[\d.]+[\w-]*", r"(?:sil )?open font licen[sc]eV", r"scripts\.sil\.org/ofl|openfontlicense\.org"),
    ("openssl", r"openssl", r"openssl licen[sc]e", r"openssl\.org/source/license"),
    ("osl", r"osl-[\d.]+", r"open software licen[sc]eV", r"opensource\.org/licenses?/osl"),
    ("php", r"php-[\d.]+", r"php licen[sc]eV", r"php\.net/license"),
    ("postgresql", r"postgresql", r"postgresql licen[sc]e", r"postgresql\.org/about/licen"),
    ("psf", r"psf-[\d.]+|python-[\d.]+", r"python software foundation licen[sc]eV|psf licen[sc]eV", r"docs\.python\.org/\S*license"),
    ("sspl", r"sspl-[\d.]+", r"server side public licen[sc]eV", r"mongodb\.com/licensing/server-side-public"),
    ("unlicense", r"unlicense", r"the unlicense", r"unlicense\.org"),
    ("upl", r"upl-[\d.]+", r"universal permissive licen[sc]eV", r"opensource\.org/licenses?/upl"),
    ("wtfpl", r"wtfpl", r"wtfplV", r"wtfpl\.net"),
    ("zlib", r"zlib", r"zlib(?:/libpng)? licen[sc]e", r"opensource\.org/licenses?/zlib"),
)

# Form, what surrounds the name, priority, confidence.
FORMS = (
    ("tag", r"spdx-license-identifier: ?{spdx}", 4, 1.0),
    ("grant", r"(?:licen[sc]ed|released|distributed|available|published|provided|covered) (?:under|by)(?: the)?(?: terms of)?(?: the)?(?: terms of the)? (?:{name})", 3, 0.95),
    ("address", r"(?:{address})", 2, 0.9),
    ("name", r"(?:{name})", 1, 0.8),
)

# Sentences of the licenses themselves and of the notices that they ask for.
SENTENCES = (
    ("0bsd", r"permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted\. the software is provided", 3, 0.95),
    ("agpl", r"remote network interaction; use with the gnu general public license", 3, 0.95),
    ("apache", r"unless required by applicable law or agreed to in writing, software distributed under the license", 3, 0.95),
    ("apache", r"licensed to the apache software foundation \(asf\) under one or more contributor license agreements", 3, 0.95),
    ("artistic", r"the intent of this document is to state the conditions under which a package may be copied", 3, 0.95),
    ("beerware", r"you can buy me a beer in return", 3, 0.9),
    ("boost", r"permission is hereby granted, free of charge, to any person or organization obtaining a copy", 3, 0.95),
    ("bsd", r"redistribution and use in source and binary forms, with or without modification", 3, 0.95),
    ("bsd", r"neither the name of .{1,80} nor the names of its contributors may be used to endorse", 3, 0.95),
    ("busl", r"redistribute, and make non-production use of the licensed work", 3, 0.95),
    ("cc0", r"the person who associated a work with this deed has dedicated the work to the public domain", 3, 0.95),
    ("cddl", r"subject to the terms of the common development and distribution license", 3, 0.95),
    ("cecill", r"this software is governed by the cecill", 3, 0.95),
    ("commons-clause", r"the license does not grant to you,? the right to sell the software", 3, 0.95),
    ("elastic", r"you may not provide the software to third parties as a hosted or managed service", 3, 0.95),
    ("epl", r"the accompanying program is provided under the terms of this eclipse public license", 3, 0.95),
    ("epl", r"this program and the accompanying materials are made available under the terms of the eclipse public license", 3, 0.95),
    ("gfdl", r"copy, distribute and/or modify this document under the terms of the gnu free documentation license", 3, 0.95),
    ("gpl", r"this program is free software[:;] you can redistribute it and/or modify", 3, 0.9),
    ("gpl", r"this program comes with absolutely no warranty", 2, 0.8),
    ("isc", r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose", 3, 0.95),
    ("json", r"the software shall be used for good, not evil", 3, 0.95),
    ("lgpl", r"this library is free software[:;] you can redistribute it and/or modify", 3, 0.95),
    ("llama", r"llama \d(?:\.\d)? community license agreement", 3, 0.95),
    ("mit", r"permission is hereby granted, free of charge, to any person obtaining a copy", 3, 0.95),
    ("mit", r"this permission notice shall be included in all copies or substantial portions of the software", 3, 0.95),
    ("mpl", r"this source code form is subject to the terms of the mozilla public license", 3, 0.95),
    ("ms-pl", r"this license governs use of the accompanying software\. if you use the software, you accept this license", 3, 0.95),
    ("ofl", r"this font software is licensed under the sil open font license", 3, 0.95),
    ("openrail", r"open ?rail(?:-?[a-z]+)? licen[sc]e", 2, 0.9),
    ("openssl", r"this product includes software developed by the openssl project", 3, 0.95),
    ("php", r"this product includes php software, freely available from", 3, 0.95),
    ("postgresql", r"without fee, and without a written agreement is hereby granted, provided that the above copyright notice", 3, 0.95),
    ("proprietary", r"all rights reserved", 1, 0.5),
    ("proprietary", r"unauthorized copying of this file, via any medium,? is strictly prohibited", 3, 0.95),
    ("proprietary", r"may not (?:copy, modify, )?reverse engineer, decompile,? or disassemble", 2, 0.8),
    ("proprietary", r"no part of this (?:publication|book|work) may be reproduced", 3, 0.9),
    ("proprietary", r"(?:confidential and proprietary|proprietary and confidential)", 2, 0.8),
    ("psf", r"this license agreement is between the python software foundation", 3, 0.95),
    ("public-domain", r"(?:released|dedicated|placed) (?:in )?(?:in)?to the public domain", 3, 0.9),
    ("sspl", r"functionality of the program or a modified version available to third parties as a service", 3, 0.95),
    ("unlicense", r"this is free and unencumbered software released into the public domain", 4, 0.95),
    ("upl", r"to any person obtaining a copy of this software, associated documentation and/or data", 3, 0.95),
    ("vim", r"vim is charityware", 3, 0.95),
    ("wtfpl", r"you just do what the fuck you want to", 3, 0.95),
    ("zlib", r"altered source versions must be plainly marked as such", 3, 0.95),
)

_VERSION = r"(?:,? ?(?:v|version|v\.)? ?\d+(?:\.\d+)*)?"
# Every match of a rule holds one of these.  None spans two words, as a line may break between them.
KEYWORDS = (
    b"licen", b"spdx", b"gpl", b"gfdl", b"cddl", b"eupl", b"odbl", b"wtfpl", b"cc0", b"0bsd", b"ms-pl",
    b"cc-", b"cc ", b"cc\t", b"cc\n", b"cc\v", b"cc\f", b"cc\r",
    b"commons", b"apache-", b"apache1", b"apache2", b"bsd", b"mozilla.org", b"mariadb.com/bsl",
    b"sil.org/ofl", b"eclipse.org", b"domain", b"reserved", b"permission", b"redistribut",
    b"warranty", b"endorse", b"beer", b"evil", b"charityware", b"proprietary", b"disassemble", b"unauthorized", b"reproduced",
    b"openssl", b"php", b"cecill", b"unencumbered", b"fuck", b"altered", b"functionality", b"hosted", b"documentation", b"agreement", b"copied",
)
# A rule's match lies within so many bytes of a keyword, or in the word around it.
REACH = 240


@dataclass(frozen=True)
class Rule:
    label: str
    pattern: re.Pattern
    priority: int
    confidence: float


@cache
def rules() -> tuple[Rule, ...]:
    """All rules: every form of every family, then the sentences."""

    def compiled(pattern: str) -> re.Pattern:
        spaced = pattern.replace("V", _VERSION).replace(" ", r"\s{1,4}").replace(r"\s{1,4}?", r"\s{0,4}")
        return re.compile(rb"(?<!" + _WORD + rb")(?:" + spaced.encode() + rb")(?!" + _WORD + rb")")

    made = [
        Rule(label, compiled(form.format(spdx=f"(?:{spdx})", name=name, address=address)), priority, confidence)
        for label, spdx, name, address in FAMILIES for _, form, priority, confidence in FORMS
    ]
    return (*made, *(Rule(label, compiled(text), priority, confidence) for label, text, priority, confidence in SENTENCES))


@cache
def _phrases() -> tuple[tuple[str, re.Pattern], ...]:
    return tuple(
        (label, re.compile(rb"(?<!" + _WORD + rb")" + _GAP.join(p.encode().split()) + rb"(?!" + _WORD + rb")"))
        for p, label in PHRASES.items()
    )


def _windows(text: bytes) -> list[tuple[int, int]]:
    """Parts of ``text`` around keywords, overlapping ones merged."""
    places = []
    for keyword in KEYWORDS:
        at = text.find(keyword)
        while at >= 0:
            places.append(at)
            at = text.find(keyword, at + len(keyword))
    merged: list[tuple[int, int]] = []
    for at in sorted(places):
        if merged and at + REACH <= merged[-1][1]:
            continue
        # Addresses can be long: a window ends between words.
        low = max(text.rfind(space, 0, max(0, at - REACH)) for space in (b" ", b"\n", b"\t")) + 1
        end = _SPACE.search(text, at + REACH)
        high = end.start() if end else len(text)
        if merged and low <= merged[-1][1]:
            merged[-1] = (merged[-1][0], high)
        else:
            merged.append((low, high))
    return merged


_SPACE = re.compile(rb"\s")


def detect(text: bytes) -> list[tuple[int, int, Rule]]:
    """Start, end and rule of the detections in a lower-cased text that no other suppresses."""
    found = [
        (match.start(), match.end(), rule)
        for low, high in _windows(text) for rule in rules() for match in rule.pattern.finditer(text, low, high)
    ]
    # Longest first at each start, so whatever contains a detection precedes it.
    found.sort(key=lambda d: (d[0], -d[1], -d[2].priority, d[2].label))
    kept: list[tuple[int, int, Rule]] = []
    ends: dict[int, int] = {}  # how far the kept detections of each priority reach
    for start, end, rule in found:
        if all(reach < end for priority, reach in ends.items() if priority >= rule.priority):
            kept.append((start, end, rule))
            ends[rule.priority] = max(end, ends.get(rule.priority, 0))
    return kept


SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, detections array<struct<label: string, start: long, end: long, confidence: double>>"
)
_DETECTIONS = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("confidence", pa.float64())]))


def scan(docs: DataFrame) -> DataFrame:
    """License detections in every row of ``docs`` (``doc_id``, ``text``).

    ``n_words``, and for the plain phrases the number of places, the first and
    last starting word (null without one) and their labels.  ``labels`` adds
    those of the rules, ``score`` is the highest confidence and ``detections``
    lists the rules' finds by byte position.  Null texts count as empty.
    """
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, starts = utf8(batch.column(1))
            inside = _WORD_BYTES[raw]
            opens = inside.copy()
            opens[1:] &= ~inside[:-1]
            first = starts[:-1][starts[:-1] < starts[1:]]
            opens[first] = inside[first]
            upto = np.concatenate([[0], np.cumsum(opens)])
            lowered = raw.tobytes().lower()
            rows = []
            for low, high in zip(starts[:-1].tolist(), starts[1:].tolist()):
                text = lowered[low:high]
                n_words = int(upto[high] - upto[low])
                if not any(k in text for k in KEYWORDS):
                    rows.append((n_words, 0, None, None, "", "", 0.0, []))
                    continue
                places = [(m.start(), label) for label, phrase in _phrases() for m in phrase.finditer(text)]
                words = [int(upto[low + at] - upto[low]) for at, _ in places]
                base = {label for _, label in places}
                finds = detect(text)
                rows.append((
                    n_words, len(places), min(words, default=None), max(words, default=None), ",".join(sorted(base)),
                    ",".join(sorted(base | {r.label for _, _, r in finds})),
                    max([r.confidence for _, _, r in finds] + [0.8] * bool(places), default=0.0),
                    [{"label": r.label, "start": s, "end": e, "confidence": r.confidence} for s, e, r in finds],
                ))
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), _DETECTIONS]
            columns = list(zip(*rows)) or [()] * len(types)
            names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "detections"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(list(c), t) for c, t in zip(columns, types))], names)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document."""
    return scan(read_table(spark, folder, "documents"))
