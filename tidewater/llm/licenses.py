"""Licence notices in texts: MinHash bands find templates, exact containment verifies them.

Texts are read in overlapping windows of as many words as a template has. The
words of a window that copies a template share its shingles, so that with many
bands of one or two rows the two almost surely agree in a band: at the
similarity ``SURE`` the probability of a miss is below ``MISS``. What the bands
retrieve is verified by the exact share of the template's shingles in the window.
Words of punctuation only, such as the marks that start comment lines, do not count.
Licence tags of source files (``SPDX-License-Identifier``) are read by a pattern, as
they are too short to have shingles.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import table
from tidewater.llm.words import mix, slices, split_words, windows
from tidewater.session import ship_package

FREE = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, "
LATER = FREE + "either version {} of the License, or (at your option) any later version."
ONLY = FREE.replace("GNU {}", "GNU {}, version {},")
SHORT = "licensed under the GNU {}, version {}"
TITLE = "GNU {} Version {}"
VERSION_FIRST = "version {1} of the GNU {0}"
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution."""
CREATIVE = "This work is licensed under a Creative Commons {} 4.0 International License"
CREATIVE_TEXT = "You accept and agree to be bound by the terms and conditions of this Creative Commons {} 4.0 International Public License"


def _gnu(name: str, version: str) -> tuple[str, ...]:
    return tuple(form.format(name, version) for form in (SHORT, TITLE, VERSION_FIRST, LATER, ONLY))


# Public licence notices: the short forms that documents carry, the standard file headers and the grants of licence texts.
NOTICES = {
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
        You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", BSD),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        BSD + """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission.""",
        "BSD 3-Clause License",
        "3-Clause BSD License",
    ),
    "BSL-1.0": """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying
        documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software""",
    "CC-BY-4.0": ("Licensed under CC BY 4.0", CREATIVE.format("Attribution"), CREATIVE_TEXT.format("Attribution")),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", CREATIVE.format("Attribution-NonCommercial"), CREATIVE_TEXT.format("Attribution-NonCommercial")),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", CREATIVE.format("Attribution-ShareAlike"), CREATIVE_TEXT.format("Attribution-ShareAlike")),
    "CC0-1.0": (
        "CC0 1.0 Universal",
        "Creative Commons Zero v1.0 Universal",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    ),
    "EPL-2.0": (
        "Eclipse Public License v2.0",
        "Eclipse Public License v 2.0",
        "Eclipse Public License 2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    "GPL-1.0": _gnu("General Public License", "1"),
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies.""",
    "LGPL-2.0": _gnu("Library General Public License", "2"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": (
        *_gnu("Lesser General Public License", "3"),
        """This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the
        GNU General Public License, supplemented by the additional permissions listed below.""",
    ),
    "MIT": (
        "Released under the MIT License",
        "The MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
        (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with
        this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ),
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile,
        sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial,
        and by any means.""",
    "Zlib": """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and
        redistribute it freely, subject to the following restrictions""",
    "reserved": "All rights reserved",
}
SHINGLE = 3
CONTAINED = 0.8
SURE, MISS, ROWS = 0.5, 1e-6, 2
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TAG = "SPDX-License-Identifier:"
# Names joined by AND or OR, each perhaps with an exception after WITH.
NAME = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
TAGGED = re.compile(rf"{TAG}[ \t]*({NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{NAME})*)")
TAG_NAME = re.compile(r"(WITH[ \t]+)?\(*\b(?!(?:AND|OR|WITH)\b)([A-Za-z0-9][A-Za-z0-9.-]*)")
# How many windows get signatures at a time.
AT_ONCE = 4096


def bands(similarity: float = SURE, miss: float = MISS, rows: int = ROWS) -> int:
    """How many bands keep the probability of a missed pair of that similarity below ``miss``."""
    return math.ceil(math.log(miss) / math.log(1 - similarity**rows))


def _bare(word: str) -> str:
    """A word without its outer punctuation and capitals."""
    return word.strip(string.punctuation).lower()


def _hashes(words: list[str]) -> np.ndarray:
    """Hashes of bare words."""
    return pd.util.hash_array(np.array(words, object), categorize=False)


def tags(text: str) -> list[tuple[str, int, int, float]]:
    """The licences named in a text's licence tags, as :meth:`Templates.find` gives notices.

    Names lose the endings that say whether later versions are allowed, so that
    a tag and a notice of one licence have one name.
    """
    found = []
    for tag in TAGGED.finditer(text):
        for name in TAG_NAME.finditer(text, *tag.span(1)):
            if not name[1]:  # what follows WITH is an exception, not a licence
                found.append((re.sub(r"-(only|or-later)$", "", name[2]), *name.span(2), 1.0))
    return found


class Templates:
    """Templates by their MinHash bands."""

    def __init__(self, notices: dict[str, str | tuple[str, ...]]):
        self.n_bands = bands()
        self.seeds = np.random.default_rng(11).integers(1, 2**63, self.n_bands * ROWS, dtype=np.uint64) | np.uint64(1)
        self.sets: list[tuple[str, int, np.ndarray]] = []
        self.index: dict[tuple[int, int, int], set[int]] = {}
        for name, notice in sorted((k, n) for k, v in notices.items() for n in ([v] if isinstance(v, str) else v)):
            words = [w for w in map(_bare, WORD.findall(notice)) if w]
            shingles = np.unique(windows(_hashes(words), SHINGLE))
            self.sets.append((name, len(words), shingles))
            for band, key in enumerate(self.keys(shingles[None, :])[0].tolist()):
                self.index.setdefault((len(words), band, key), set()).add(len(self.sets) - 1)
        self.vocabulary = np.unique(np.concatenate([s for _, _, s in self.sets]))
        # By template length: how many known shingles a window needs at least to hold one of them.
        self.needed = {n: min(math.ceil(CONTAINED * len(s)) for _, m, s in self.sets if m == n) for _, n, _ in self.sets}

    def may_hold(self, texts: pa.Array) -> np.ndarray:
        """Whether each text has any shingle of any template; without one it has no window to look at."""
        found = [np.zeros(0, bool)]
        for _, part in slices(texts):
            words, starts = split_words(part, lower=False)
            hashes = np.zeros(0, np.uint64)
            if len(words):
                bare, at = [_bare(w) for w in words.dictionary.to_pylist()], words.indices.to_numpy()
                filled = np.array([w != "" for w in bare])[at]
                hashes, starts = _hashes(bare)[at][filled], np.concatenate(([0], np.cumsum(filled)))[starts]
            hits = np.concatenate(([0], np.cumsum(np.isin(windows(hashes, SHINGLE), self.vocabulary))))
            last = np.maximum(starts[1:] - SHINGLE + 1, starts[:-1])
            found.append(hits[np.minimum(last, len(hits) - 1)] > hits[np.minimum(starts[:-1], len(hits) - 1)])
        return np.concatenate(found)

    def keys(self, runs: np.ndarray) -> np.ndarray:
        """The band keys of each row of shingles."""
        with np.errstate(over="ignore"):
            low = np.stack([mix(runs * s).min(axis=1) for s in self.seeds], axis=1).reshape(len(runs), self.n_bands, ROWS)
            return mix(low[:, :, 0] * np.uint64(31) + low[:, :, 1])

    def find(self, text: str) -> list[tuple[str, int, int, float]]:
        """(template, start, end, containment) of each notice in a text.

        Where several overlap, the one with the most shingles in the text is taken,
        so that a licence's header or grant goes before a short form within it. Only windows with as many template shingles as a match needs get
        signatures.
        """
        words = [(w, m.span()) for m in WORD.finditer(text) if (w := _bare(m.group()))]
        places = [at for _, at in words]
        shingles = windows(_hashes([w for w, _ in words]), SHINGLE)
        known = np.concatenate(([0], np.cumsum(np.isin(shingles, self.vocabulary))))
        found = []
        for n, needed in sorted(self.needed.items()):
            width = min(n - SHINGLE + 1, len(shingles))
            starts = np.flatnonzero(known[width:] - known[: len(known) - width] >= needed) if width else []
            for some in (starts[i : i + AT_ONCE] for i in range(0, len(starts), AT_ONCE)):
                runs = shingles[some[:, None] + np.arange(width)]
                for start, run, keys in zip(some.tolist(), runs, self.keys(runs).tolist(), strict=True):
                    for t in set().union(*(self.index.get((n, band, key), ()) for band, key in enumerate(keys))):
                        name, _, wanted = self.sets[t]
                        both = len(np.intersect1d(wanted, run))
                        if both >= CONTAINED * len(wanted):
                            # The notice is what lies between its first and last shingle, so that its neighbours do not overlap it.
                            hits = start + np.flatnonzero(np.isin(run, wanted))
                            found.append((-both, -both / len(wanted), start, name, places[hits[0]][0], places[hits[-1] + SHINGLE - 1][1]))
        kept: list[tuple[str, int, int, float]] = []
        for _, share, _, name, a, b in sorted(found):
            if all(b <= x or y <= a for _, x, y, _ in kept):
                kept.append((name, a, b, -share))
        return sorted(kept, key=lambda k: k[1])


def license_notices(docs: DataFrame, notices: dict[str, str | tuple[str, ...]] | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per notice or licence tag found: doc_id, license, start, end (code points), containment.

    Null and empty texts have none, repeated rows each have their own. ``notices`` maps names to one or several
    template texts of at least three words.
    """
    ship_package(docs.sparkSession)
    notices = NOTICES if notices is None else notices

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(notices)
        for batch in batches:
            tagged = pc.fill_null(pc.match_substring(batch.column(1), TAG), False)
            batch = batch.filter(pc.or_(pa.array(templates.may_hold(batch.column(1)), pa.bool_()), tagged))
            texts = zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
            rows = [(key, *hit) for key, value in texts for hit in templates.find(value.as_py()) + tags(value.as_py())]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "license", "start", "end", "containment"])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(scan, "doc_id long, license string, start long, end long, containment double")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(table(spark, tables_dir, "documents"))
