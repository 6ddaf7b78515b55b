"""Licence scan with a positional index of licence notices.

Notices are the standard headers and main clauses of common licences, their full
names, and their SPDX identifiers.  A notice counts as found where at least
MIN_SHARE of its words stand in their places and its mandatory phrase stands
somewhere in the text.

For each notice whose mandatory phrase a text contains, those of its words that
are rarest in the whole corpus (highest inverse document frequency) are looked
up in the text.  Each one votes for the place where the notice would have to
begin.  More words are looked up than may differ, so the right place gets
several votes: only where that many postings meet are all words compared.
Every notice has its own rarest words, so none can displace another.  Four short
phrases name a licence family on their own, wherever they stand.

Words are runs of ASCII letters, digits and non-ASCII characters, compared in
lower case.  Results for odd rows: a NULL text has no words, no labels and the
score 0; repeated rows come out repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm import words

#: Phrases that name a licence family wherever they stand.
FAMILY_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Licence, mandatory phrase and wording of common notices.
NOTICES = [
    ("apache-2.0", "apache license version 2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "apache license version 2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
     "http://www.apache.org/licenses/LICENSE-2.0"),
    ("apache-2.0", "distributed on an as is basis", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
     "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
     "governing permissions and limitations under the License."),
    ("mit", "mit license", "Released under the MIT License"),
    ("mit", "without restriction", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("mit", "without restriction", "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
     "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
     "conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("gpl-3.0", "general public license version 3", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-3.0", "either version 3", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the "
     "License, or (at your option) any later version"),
    ("gpl-2.0", "either version 2", "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the "
     "License, or (at your option) any later version"),
    ("gpl", "terms of the gnu general public license", "it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "gnu lesser general public license", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("lgpl", "gnu lesser general public license", "GNU Lesser General Public License"),
    ("agpl", "gnu affero general public license", "GNU Affero General Public License"),
    ("cc-by-nc", "cc by nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "cc by sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "creative commons attribution 4 0 international", "Creative Commons Attribution 4.0 International"),
    ("cc-by-sa", "creative commons attribution sharealike", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-nc", "creative commons attribution noncommercial", "Creative Commons Attribution-NonCommercial"),
    ("cc0-1.0", "cc0 1 0 universal", "CC0 1.0 Universal"),
    ("bsd", "redistribution and use in source and binary forms", "Redistribution and use in source and binary forms, with or without modification, "
     "are permitted provided that the following conditions are met"),
    ("bsd-3-clause", "endorse or promote products", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("mpl-2.0", "mozilla public license", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("epl", "eclipse public license", "Eclipse Public License"),
    ("isc", "use copy modify and or distribute", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
     "is hereby granted"),
    ("zlib", "must not be misrepresented", "The origin of this software must not be misrepresented; you must not claim that you wrote the original software"),
    ("bsl-1.0", "boost software license", "Boost Software License - Version 1.0"),
    ("unlicense", "released into the public domain", "This is free and unencumbered software released into the public domain"),
]
#: Identifiers of the SPDX licence list that a file may name after "SPDX-License-Identifier:"; the label is the identifier in lower case.
SPDX_IDENTIFIERS = [
    "0BSD", "AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "Artistic-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0",
    "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "EUPL-1.2", "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only",
    "GPL-3.0-or-later", "ISC", "LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MIT-0",
    "MPL-2.0", "Unlicense", "Zlib",
]
MIN_SHARE = 0.8
#: So many postings of a notice must meet at a place before its words are compared there, or all that are sure to if they are fewer.
MIN_VOTES = 4

IS_GAP = np.zeros(256, bool)
IS_GAP[:128] = [not chr(b).isalnum() for b in range(128)]


def _hashes(phrase: str) -> np.ndarray:
    (texts,) = words.pieces(pa.array([phrase]))
    starts, ends, _ = texts.runs(IS_GAP)
    return texts.hashes(starts, ends, lower=True)


def _places(hashes: np.ndarray, owner: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of a phrase stand consecutively in one text."""
    found = np.flatnonzero(hashes[:max(len(hashes) - len(phrase) + 1, 0)] == phrase[0])
    for step, word in enumerate(phrase[1:], 1):
        found = found[(hashes[found + step] == word) & (owner[found + step] == owner[found])]
    return found


def _all_notices() -> list[tuple[str, str, str]]:
    named = ((name.lower(), f"SPDX-License-Identifier: {name}") for name in SPDX_IDENTIFIERS)
    return NOTICES + [(label, text, text) for label, text in named]


class NoticeIndex:
    """The words of all notices by position, and their rarity in the corpus."""

    def __init__(self, frequency: dict[int, int]) -> None:
        self.notices = [(label, _hashes(phrase), _hashes(text)) for label, phrase, text in _all_notices()]
        self.families = [(label, _hashes(phrase)) for phrase, label in FAMILY_PHRASES.items()]
        self.vocabulary = np.unique(np.concatenate([text for _, _, text in self.notices]))
        #: Positions of each notice, that of its rarest word first.
        self.rarest = [np.array(sorted(range(len(text)), key=lambda at: (frequency.get(int(text[at]), 0), at))) for _, _, text in self.notices]

    def begins(self, text: np.ndarray, number: int) -> np.ndarray:
        """Where a notice can begin: places at which enough postings of its rarest words meet."""
        notice, rarest = self.notices[number][2], self.rarest[number]
        present = rarest[np.isin(notice[rarest], text)]
        # Words that the text lacks differ everywhere; so many others may differ as well.
        may_differ = len(notice) - int(np.ceil(MIN_SHARE * len(notice))) - (len(notice) - len(present))
        if may_differ < 0:
            return np.zeros(0, np.int64)
        looked_up = present[:may_differ + MIN_VOTES]
        places = np.flatnonzero(np.isin(text, notice[looked_up]))
        places = places[np.argsort(text[places], kind="stable")]
        here = text[places]
        low, high = np.searchsorted(here, notice[looked_up]), np.searchsorted(here, notice[looked_up], "right")
        begins, votes = np.unique(np.concatenate([places[a:b] - at for a, b, at in zip(low, high, looked_up)]), return_counts=True)
        return begins[votes >= len(looked_up) - may_differ]

    def match(self, text: np.ndarray, allowed: set[int]) -> dict[str, float]:
        """Labels of the allowed notices found in a text, each with the share of words in place."""
        found: dict[str, float] = {}
        for number in allowed:
            label, _, notice = self.notices[number]
            for begin in self.begins(text, number).tolist():
                low, high = max(begin, 0), min(begin + len(notice), len(text))
                share = np.count_nonzero(text[low:high] == notice[low - begin:high - begin]) / len(notice)
                if share >= MIN_SHARE:
                    found[label] = max(found.get(label, 0.0), share)
        return found

    def scan(self, texts: words.Texts) -> pd.DataFrame:
        starts, ends, owner = texts.runs(IS_GAP)
        hashes = texts.hashes(starts, ends, lower=True)
        n, begins = len(texts), np.searchsorted(owner, np.arange(len(texts) + 1))
        labels: dict[int, set[str]] = {}
        base: dict[int, set[str]] = {}
        places = [np.zeros(0, np.int64)]
        for label, phrase in self.families:
            places.append(_places(hashes, owner, phrase))
            for text in set(owner[places[-1]].tolist()):
                base.setdefault(text, set()).add(label)
        allowed: dict[int, set[int]] = {}
        for number, (_, phrase, _) in enumerate(self.notices):
            for text in set(owner[_places(hashes, owner, phrase)].tolist()):
                allowed.setdefault(text, set()).add(number)
        scores = np.zeros(n)
        for text, numbers in allowed.items():
            found = self.match(hashes[begins[text]:begins[text + 1]], numbers)
            labels[text] = set(found)
            scores[text] = max(found.values(), default=0.0)
        all_places = np.sort(np.concatenate(places))
        owners = owner[all_places]
        n_base = np.bincount(owners, minlength=n)
        low, high = np.searchsorted(owners, np.arange(n)), np.searchsorted(owners, np.arange(n), "right") - 1
        word = pd.array([pd.NA] * n, "Int64")
        first, last = word.copy(), word.copy()
        some = np.flatnonzero(n_base)
        first[some], last[some] = all_places[low[some]] - begins[some], all_places[high[some]] - begins[some]
        joined = [",".join(sorted(base.get(i, set()))) for i in range(n)]
        return pd.DataFrame({"n_words": np.diff(begins), "n_base": n_base, "first_word": first, "last_word": last, "base_labels": joined,
                             "labels": [",".join(sorted(base.get(i, set()) | labels.get(i, set()))) for i in range(n)], "score": scores})


def _licence_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch: in how many texts each licence word stands."""
    vocabulary = NoticeIndex({}).vocabulary
    for batch in batches:
        total = np.zeros(len(vocabulary), np.int64)
        for texts in words.pieces(batch.column(0)):
            starts, ends, owner = texts.runs(IS_GAP)
            hashes = texts.hashes(starts, ends, lower=True)
            known = np.isin(hashes, vocabulary)
            pairs = np.unique(np.stack([owner[known], np.searchsorted(vocabulary, hashes[known])]), axis=1)
            total += np.bincount(pairs[1], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary.view(np.int64)), pa.array(total)], ["word", "texts"])


def _scanned(frequency: dict[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(frequency)
        for batch in batches:
            for texts in words.pieces(batch.column(1)):
                found = pa.RecordBatch.from_pandas(index.scan(texts), preserve_index=False)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), *found.columns], ["id", *found.schema.names])

    return run


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the places and labels of family phrases, all labels found, and the best notice's share of words in place."""
    text = F.col(text_col).alias("text")
    # One row per word of the notices comes back: a few hundred.
    frequency = {r.word % 2**64: r.texts for r in docs.select(text).mapInArrow(_licence_words, "word long, texts long")
                 .groupBy("word").agg(F.sum("texts").alias("texts")).collect()}
    schema = ("id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    return docs.select(F.col(id_col).cast("long").alias("id"), text).mapInArrow(_scanned(frequency), schema).withColumnRenamed("id", id_col)
