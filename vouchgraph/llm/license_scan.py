"""Find license notices in documents by conditional compression.

Passages that speak of licensing are compressed alone and with the wording of each known notice as a
dictionary. The notices are ranked by the bytes that their wording saves. The first of them whose words the
passage really has, up to a few that tell no license from another, is the one found. Line breaks and comment
marks don't matter.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from vouchgraph.llm.textbatch import text_slices

GNU_NOTICE = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public"
              " License as published by the Free Software Foundation, either version {} of the License, or (at your option)"
              " any later version.")
BSD_NOTICE = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
              " following conditions are met: Redistributions of source code must retain the above copyright notice, this list"
              " of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright"
              " notice, this list of conditions and the following disclaimer in the documentation and/or other materials"
              " provided with the distribution.")
GNU_TERMS = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License"
CC_KINDS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
            "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
# SPDX identifiers and usual wordings of the notices that point to the licenses.
NOTICES = (
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("MIT", "MIT License"),
    ("MIT", "Distributed under the terms of the MIT license."),
    ("ISC", "ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
            " granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,"
                  " publish, use, compile, sell, or distribute this software, either in source code form or as a compiled"
                  " binary, for any purpose, commercial or non-commercial, and by any means."),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("GPL-2.0", GNU_TERMS + " version 2 as published by the Free Software Foundation."),
    ("GPL-2.0", GNU_TERMS + " as published by the Free Software Foundation; version 2 of the License."),
    *[(f"{name}-{version}.0", f"{start}{name}v{version}") for name in ("GPL", "LGPL", "AGPL") for version in (2, 3)
      for start in ("under ", "under the ", "License: ") if (name, version) in (("GPL", 2), ("GPL", 3), ("LGPL", 3), ("AGPL", 3))],
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
                   " compliance with the License. You may obtain a copy of the License at"
                   " http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
            " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
            " Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", GNU_NOTICE.format("program", "", "2")),
    ("GPL-3.0", GNU_NOTICE.format("program", "", "3")),
    ("LGPL-2.1", GNU_NOTICE.format("library", "Lesser ", "2.1")),
    ("LGPL-3.0", GNU_NOTICE.format("library", "Lesser ", "3")),
    ("AGPL-3.0", GNU_NOTICE.format("program", "Affero ", "3")),
    ("BSD-2-Clause", BSD_NOTICE),
    ("BSD-3-Clause", BSD_NOTICE + " Neither the name of the copyright holder nor the names of its contributors may be used to"
                     " endorse or promote products derived from this software without specific prior written permission."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    *[(f"CC-{kind}-{version}", wording.format(kind, name, version, scope))
      for version, scope in (("4.0", "International"), ("3.0", "Unported")) for kind, name in CC_KINDS.items()
      for wording in ("Licensed under CC {0} {2}.", "CC {0} {2}", "Creative Commons {1} {2} {3} License")],
)
# Words that tell one license from another; a difference in them rules a notice out. So does one in
# numbers, if the notice has any.
TELLING = frozenset("""apache mit isc bsd gnu lesser affero mozilla eclipse gplv2 gplv3 lgplv3 agplv3 cc cc0 by sa nc nd
                    sharealike noncommercial noderivatives advertising""".split())
ANCHORS = frozenset("permission redistribution unencumbered cc cc0 gplv2 gplv3 lgplv3 agplv3".split())
CANDIDATE = re.compile(r"licen[sc]|permission|redistribution|unencumbered|\bcc|gplv[23]", re.IGNORECASE)
WORD = re.compile(r"\w+")
LINE_START = re.compile(r"\s*\n[\s/*#;%!<>-]*")
LATER_VERSION = re.compile(r"\.[1-9]")
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+:() \t-]+)", re.IGNORECASE)
TAG_NAME = re.compile(r"(?<!\S)\(*(?!(?:AND|OR|WITH)\b)([\w.+:-]*\w\+?)", re.IGNORECASE)


def spelled(word: str) -> str:
    return word.lower().replace("licenc", "licens")


def anchor(word: str) -> str | None:
    """What a word that speaks of licensing has in common with its other forms; None for other words."""
    return "licens" if "licens" in word else word if word in ANCHORS else None


ALONE = zstandard.ZstdCompressor(level=3)


def compressed_size(passage: str, compressor: zstandard.ZstdCompressor = ALONE) -> int:
    return len(compressor.compress(passage.encode()))


class Notice:
    """The wording of a notice, and a compressor that knows it."""

    def __init__(self, name: str, text: str):
        self.name, self.words = name, [spelled(w) for w in WORD.findall(text)]
        self.numbered = any(w.isdigit() for w in self.words)
        self.anchors = [(anchor(w), k) for k, w in enumerate(self.words) if anchor(w)]
        # Line breaks in front, because a dictionary of a few bytes isn't searched.
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
            b"\n" * 8 + text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
        self.saves = compressed_size(text) - compressed_size(text, self.compressor)

    def tells(self, words: list[str]) -> bool:
        return any(w in TELLING or self.numbered and w.isdigit() for w in words)


def saved_share(passage: str, notice: Notice) -> float:
    """The share of a passage's compressed size that the notice's wording saves."""
    passage = LINE_START.sub(" ", passage)
    return round(1 - compressed_size(passage, notice.compressor) / compressed_size(passage), 4)


class NoticeScanner:
    """Compares passages of text with the known notices."""

    def __init__(self, notices: tuple[tuple[str, str], ...], least_cover: float = 0.8):
        self.least_cover = least_cover
        self.wordings: dict[str, list[tuple[Notice, int]]] = {}
        for notice in (Notice(*n) for n in notices):
            for kind, at in notice.anchors:
                self.wordings.setdefault(kind, []).append((notice, at))

    def ranked(self, text: str, spots: list[re.Match], at: int, kind: str, free: int) -> list[tuple[int, Notice, int, int]]:
        """The notices that have a word like the one ``at``, by the bytes that they save on the passage
        around it, most first: bytes, notice, first and last word of the passage.

        A notice takes part if it saves half of what it saves on its own wording.
        """
        found, alone = [], {}
        for notice, k in self.wordings.get(kind, ()):
            slack = len(notice.words) // 4 + 1
            low, high = max(free, at - k - slack), min(len(spots), at - k + len(notice.words) + slack)
            passage = LINE_START.sub(" ", text[spots[low].start():spots[high - 1].end()])
            if (low, high) not in alone:
                alone[low, high] = compressed_size(passage)
            saved = alone[low, high] - compressed_size(passage, notice.compressor)
            if 2 * saved >= notice.saves:
                found.append((saved, notice, low, high))
        return sorted(found, key=lambda f: -f[0])

    def _confirm(self, notice: Notice, words: list[str], at: int) -> tuple | None:
        """First and last word, missing and added words of the notice around the word ``at``."""
        wording, best = notice.words, None
        same = SequenceMatcher(None, wording, words, autojunk=False).get_matching_blocks()[:-1]
        # Words beside the notice can match by chance, so outer matches may be left out.
        for i in range(len(same)):
            for j in range(i, len(same)):
                first, last = same[i].b, same[j].b + same[j].size
                if not first <= at < last or sum(m.size for m in same[i:j + 1]) < self.least_cover * len(wording):
                    continue
                used = {k for m in same[i:j + 1] for k in range(m.a, m.a + m.size)}
                met = {k for m in same[i:j + 1] for k in range(m.b, m.b + m.size)}
                missing = [w for k, w in enumerate(wording) if k not in used]
                added = [words[k] for k in range(first, last) if k not in met]
                if len(added) <= len(wording) / 4 and not notice.tells(missing + added):
                    if best is None or len(missing) + len(added) < len(best[2]) + len(best[3]):
                        best = first, last - 1, missing, added
        return best

    def _notice_at(self, text: str, spots: list[re.Match], words: list[str], at: int, free: int) -> tuple | None:
        """The notice around the word ``at`` that saves most and is confirmed, from the word ``free`` on."""
        for _, notice, low, high in self.ranked(text, spots, at, anchor(words[at]), free):
            found = self._confirm(notice, words[low:high], at - low)
            if not found:
                continue
            first, last, missing, added = found
            start, end = spots[low + first].start(), spots[low + last].end()
            if notice.numbered and words[low + last].isdigit() and LATER_VERSION.match(text, end):
                continue
            return low + last, (notice.name, start, end, saved_share(text[start:end], notice), missing, added)
        return None

    def scan(self, text: str) -> list[tuple]:
        """(license, start, end, saved, missing, added) of each notice found in a text."""
        if not CANDIDATE.search(text):
            return []
        found = []
        for tag in TAG.finditer(text):
            # An exception that follows WITH isn't a license.
            expression = re.sub(r"(?i)(?<=\sWITH\s)\s*[\w.-]+", lambda m: " " * len(m[0]), tag[1])
            for name in TAG_NAME.finditer(expression):
                wording = Notice(name[1], f"SPDX-License-Identifier: {name[1]}")
                found.append((name[1], tag.start(1) + name.start(1), tag.start(1) + name.end(1),
                              saved_share(tag[0], wording), [], []))
        spots = list(WORD.finditer(text))
        words, free = [spelled(m[0]) for m in spots], 0
        for at, word in enumerate(words):
            if at >= free and anchor(word) and (notice := self._notice_at(text, spots, words, at, free)):
                free = notice[0] + 1
                found.append(notice[1])
        return sorted(found, key=lambda f: f[1])


def find_licenses(documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """One row for each known license notice and each license that an SPDX tag names.

    Returns doc_id, license, start and end (characters of the notice), saved (the share of its
    compressed size that the notice's wording saves), and the words of the wording that are missing
    from it or added to it. Null and empty texts have no rows; repeated rows are scanned each.
    """
    names = ["doc_id", "license", "start", "end", "saved", "missing", "added"]
    kinds = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.float64(), *[pa.list_(pa.string())] * 2]

    def run(batches):
        scanner = NoticeScanner(notices)
        for part in text_slices(batches):
            rows = [(i, *found) for i, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())
                    for found in scanner.scan(text or "")]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, license string, start int, end int, saved double, missing array<string>, added array<string>")
