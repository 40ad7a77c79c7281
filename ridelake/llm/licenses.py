"""Finding licence notices in texts by winnowed fingerprints and banded alignment.

Of every few successive word runs of a template the one with the smallest hash
is a fingerprint (Schleimer, Wilkerson and Aiken, 2003).  An index from
fingerprints to templates picks candidates, and an alignment that may leave the
diagonal by a few words measures how much of the template a text has, and where.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from importlib import resources

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.shingles import shingle_hashes, word_hashes
from ridelake.llm.workspace import send_package

#: Words of a run, and runs of which one is kept: any shared passage of RUN + WINDOW - 1 words has a common fingerprint.
RUN, WINDOW = 3, 2
#: Words by which a copy may be shifted against its template.
BAND = 8
#: Share of a template's words that a text must have in order.
COVERAGE = 0.8

#: Templates of more words are aligned only where this share of their words begins a fingerprint that the text has.
LONG, LEAST_HITS = 100, 0.02

_GRANT = (
    "{kind} is free software: you can redistribute it and/or modify it under the terms of the <<GNU {name} License>> as "
    "published by the Free Software Foundation, "
)
_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. "
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the Software without restriction"
)
#: Notices by which texts and files state their licence, and short licences in full.  Parts in << >> tell variants apart.
NOTICES = {
    "Apache-2.0": "Licensed under the <<Apache License, Version 2.0>>.",
    "MIT": "Released under the <<MIT>> License.",
    "MIT-permission": _MIT_GRANT,
    "MIT-text": _MIT_GRANT + (
        ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, "
        "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
        "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
        "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
        "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
    "ISC": "Released under the <<ISC>> License.",
    "ISC-permission": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
    "BSD-2-Clause-text": _BSD_2 + _DISCLAIMER,
    "BSD-3-Clause-text": _BSD_2 + (
        "3. <<Neither the name of>> the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission. "
    ) + _DISCLAIMER,
    "MPL-2.0": "This Source Code Form is subject to the terms of the <<Mozilla Public License, v. 2.0>>.",
    "CC0-1.0": "Released under <<CC0 1.0>> Universal.",
}
for _id, _kind, _name, _version in (
    ("GPL-2.0", "This program", "General Public", "2"), ("GPL-3.0", "This program", "General Public", "3"),
    ("LGPL-2.1", "This library", "Lesser General Public", "2.1"), ("LGPL-3.0", "This library", "Lesser General Public", "3"),
    ("AGPL-3.0", "This program", "Affero General Public", "3"),
):
    NOTICES[_id] = f"This work is licensed under the <<GNU {_name} License, version {_version}>>."
    _grant = _GRANT.format(kind=_kind, name=_name)
    NOTICES[f"{_id}-only"] = f"{_grant}<<version {_version}>> of the License."
    NOTICES[f"{_id}-or-later"] = f"{_grant}either <<version {_version}>> of the License, or <<any later version>>."
for _terms, _words in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NOTICES[f"CC-{_terms}-{_version}"] = f"Licensed under <<CC {_terms} {_version}>>."
        NOTICES[f"CC-{_terms}-{_version}-notice"] = f"This work is licensed under a Creative Commons <<{_words} {_version}>> International License."

#: Titles of the long licences in the folder ``license_texts``; a text without its title may be that of another version.
TITLES = {
    "Apache-2.0": "Apache License Version 2.0",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "CC0-1.0": "CC0 1.0 Universal",
}


def common_templates() -> dict[str, str]:
    """The notices, and the long licences in full under names that end in ``-text``."""
    folder = resources.files(__package__) / "license_texts"
    full = {f"{name}-text": f"<<{title}>> " + (folder / f"{name}.txt").read_text("utf-8") for name, title in TITLES.items()}
    return NOTICES | {name: re.sub(r"(?s)^(<<.*?>>) .*?" + r"\W+".join(re.findall(r"\w+", text[: text.index(">>")])), r"\1", text) for name, text in full.items()}


_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def winnow(runs: np.ndarray) -> dict[int, int]:
    """The kept hashes of successive word runs, with the place of the first run that has each."""
    width = min(WINDOW, len(runs))
    if not width:
        return {}
    windows = np.lib.stride_tricks.sliding_window_view(runs, width)
    places = np.unique(np.arange(len(windows)) + np.argmin(windows, axis=1))
    return {int(runs[i]): int(i) for i in places[::-1]}


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Most words of ``template`` found in order in ``words``, and the first and last place of such words.

    A template word at ``i`` is looked for at ``i + shift`` and up to ``band`` words beside it.
    """
    width = 2 * band + 1
    # per place in the band: words matched so far, less the length of what they cover, first and last place
    best = [(0, 0, -1, -1)] * width
    for i, wanted in enumerate(template):
        new = []
        for k in range(width):
            at = i + shift + k - band
            above = best[k + 1] if k + 1 < width else (0, 0, -1, -1)
            choice = max(above, new[-1] if new else above)
            if 0 <= at < len(words) and words[at] == wanted:
                matched, _, first, _ = best[k]
                first = at if first < 0 else first
                choice = max(choice, (matched + 1, first - at, first, at))
            new.append(choice)
        best = new
    matched, _, first, last = max(best)
    return matched, first, last


def find_licenses(docs: DataFrame, templates: Mapping[str, str] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """One row for each notice in each document: ``doc_id``, ``license``, ``coverage`` and its span ``start``, ``end``.

    A notice counts when at least ``coverage`` of its template's words stand in
    the text in order, those between << and >> without a gap or change.  Without
    ``templates`` the common licences are looked for.  Of notices that overlap, the one with the most matched
    words is reported, then the one covered best, then the first by name.  Case
    and punctuation do not matter.  Spans count characters, the end excluded.
    Texts that are NULL or have no notice give no row.  Repeated rows are
    reported repeatedly.  Rows without a ``doc_id`` are searched like
    others.  Only ``doc_id`` and ``text`` are read.
    """
    send_package(docs.sparkSession)
    templates = common_templates() if templates is None else templates
    names = list(templates)
    needed = {name: [word_hashes([part])[0].tobytes() for part in re.findall("<<(.*?)>>", templates[name])] for name in names}
    known = {name: word_hashes([templates[name]])[0] for name in names}
    index = defaultdict(list)
    for name in names:
        for run, place in winnow(shingle_hashes([templates[name]], RUN)[0]).items():
            index[run].append((name, place))
    fingerprints = np.array(sorted(index), np.uint64)

    def long_shifts(hits: Counter) -> set[tuple[str, int]]:
        """Where long templates may lie: the shift with most hits of each band that has enough of them."""
        chosen, bands = set(), Counter()
        for (name, shift), count in hits.items():
            if len(known[name]) > LONG:
                bands[name, shift // BAND] += count
        for (name, shift), _ in hits.most_common():
            around = sum(bands[name, shift // BAND + step] for step in (-1, 0, 1))
            if around >= LEAST_HITS * len(known[name]) and all(n != name or abs(s - shift) > BAND for n, s in chosen):
                chosen.add((name, shift))
        return chosen

    def notices(text: str, runs: np.ndarray, places: np.ndarray) -> list[tuple]:
        words = word_hashes([text])[0]
        hits = Counter((name, int(at) - place) for at in places for name, place in index[int(runs[at])])
        shifts = {key for key in hits if len(known[key[0]]) <= LONG} | long_shifts(hits)
        found, tried = [], set()
        for name, shift in sorted(shifts):
            # neighbouring shifts lie in one band
            if (name, shift - 1) in tried:
                tried.add((name, shift))
                continue
            tried.add((name, shift))
            near = words[max(0, shift - 2 * BAND) : max(0, shift + len(known[name]) + 2 * BAND)].tobytes()
            if not all(part in near for part in needed[name]):
                continue
            matched, first, last = align(known[name], words, shift)
            inside = words[first : last + 1].tobytes()
            if matched >= coverage * len(known[name]) and all(part in inside for part in needed[name]):
                found.append((-matched, -matched / len(known[name]), name, first, last))
        kept = []
        for notice in sorted(found):
            if all(notice[3] > other[4] or notice[4] < other[3] for other in kept):
                kept.append(notice)
        spans = [m.span() for m in _WORD.finditer(text)] if kept else []
        return [(name, -share, spans[first][0], spans[last][1]) for _, share, name, first, last in sorted(kept, key=lambda n: n[3])]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            runs, counts = shingle_hashes(batch["text"].tolist(), RUN)
            # every run of a text is looked up, so a fingerprint of a template is met wherever its run stands
            hits = np.flatnonzero(np.isin(runs, fingerprints))
            ends = np.cumsum(counts)
            owners = np.searchsorted(ends, hits, side="right")
            for owner in np.unique(owners):
                start = ends[owner] - counts[owner]
                places = hits[owners == owner] - start
                doc = batch.iloc[owner]
                rows += [(doc["doc_id"], *notice) for notice in notices(doc["text"], runs[start : ends[owner]], places)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "start", "end"])

    # ids travel as text, since pandas would turn those beside a NULL into floating-point numbers
    found = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        scan, "doc_id string, license string, coverage double, start long, end long"
    )
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
