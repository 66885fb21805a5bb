"""Finds licence notices by matching texts against notice templates.

A template is wording with markup: ``<<optional>>...<</optional>>`` regions may be
missing, and ``<<any N>>`` stands for up to N words of the reader's own, such as a
name or a version. Everything else is mandatory. Each template is compiled into an
automaton over words, and a notice is accepted only where its mandatory wording
matches exactly. Plain phrases are templates without markup.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.words import ALPHANUMERIC, group_ids, span_hashes, text_slices, word_spans

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
_MIT_OPENING = ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                "documentation files")
_BSD_OPENING = ("redistribution and use in source and binary forms with or without modification are permitted provided that the "
                "following conditions are met")
# How whole licence texts begin. The terms that follow may have been changed, so these prove no licence.
OPENINGS = {
    _MIT_OPENING: "mit-opening",
    _BSD_OPENING: "bsd-opening",
    "apache license version 2 0 january 2004": "apache-2.0-opening",
    "gnu general public license version 2 june 1991": "gpl-2.0-opening",
    "gnu general public license version 3 29 june 2007": "gpl-3.0-opening",
    "gnu lesser general public license version 2 1 february 1999": "lgpl-2.1-opening",
    "gnu lesser general public license version 3 29 june 2007": "lgpl-3.0-opening",
    "gnu affero general public license version 3 19 november 2007": "agpl-3.0-opening",
}
_MIT = _MIT_OPENING + (
    " the software to deal in the software without restriction including without limitation the rights to use copy modify "
    "merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is "
    "furnished to do so subject to the following conditions the above copyright notice and this permission notice "
    "<<optional>>including the next paragraph<</optional>> shall be included in all copies or substantial portions of the "
    "software the software is provided as is without warranty of any kind express or implied including but not limited to "
    "the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall <<any 12>> be "
    "liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of "
    "or in connection with the software or the use or other dealings in the software")
_BSD_TERMS = _BSD_OPENING + (
    " <<any 1>> redistributions of source code must retain the above copyright notice this list of conditions and the "
    "following disclaimer <<any 1>> redistributions in binary form must reproduce the above copyright notice this list of "
    "conditions and the following disclaimer in the documentation and or other materials provided with the distribution ")
_BSD_ADVERTISING = (
    "<<any 1>> all advertising materials mentioning features or use of this software must display the following "
    "acknowledgement this product includes software developed by <<any 20>> ")
_BSD_ENDORSEMENT = (
    "<<any 1>> neither the name of <<any 12>> nor the names of <<any 3>> contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission ")
_BSD_DISCLAIMER = (
    "this software is provided by <<any 12>> as is and any express or implied warranties including but not limited to the "
    "implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall <<any 12>> "
    "be liable for any direct indirect incidental special exemplary or consequential damages including but not limited to "
    "procurement of substitute goods or services loss of use data or profits or business interruption however caused and on "
    "any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any "
    "way out of the use of this software even if advised of the possibility of such damage")
_ISC = (
    "permission to use copy modify and <<optional>>or<</optional>> distribute this software for any purpose with or without fee "
    "is hereby granted provided that the above copyright notice and this permission notice appear in all copies the software "
    "is provided as is and <<any 12>> disclaims all warranties with regard to this software including all implied warranties "
    "of merchantability and fitness in no event shall <<any 12>> be liable for any special direct indirect or consequential "
    "damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract negligence "
    "or other tortious action arising out of or in connection with the use or performance of this software")
_FSF = "license as published by the free software foundation <<optional>>either<</optional>> version"
# Notices as they are written in practice, and whole licence texts, each with the label it proves.
TEMPLATES = {
    "licensed under the apache license <<optional>>version<</optional>> 2 0 <<optional>>the license<</optional>>": "apache-2.0",
    "licensed under <<optional>>the<</optional>> gnu general public license <<optional>>as published by the free software "
    "foundation either<</optional>> version 2": "gpl-2.0",
    "licensed under <<optional>>the<</optional>> gnu general public license <<optional>>as published by the free software "
    "foundation either<</optional>> version 3": "gpl-3.0",
    f"gnu general public {_FSF} 2": "gpl-2.0",
    f"gnu general public {_FSF} 3": "gpl-3.0",
    f"gnu lesser general public {_FSF} 2 1": "lgpl-2.1",
    f"gnu lesser general public {_FSF} 3": "lgpl-3.0",
    f"gnu affero general public {_FSF} 3": "agpl-3.0",
    "mozilla public license <<any 1>> 2 0": "mpl-2.0",
    "released under the <<optional>>terms of the<</optional>> mit license": "mit-notice",
    _MIT: "mit-text",
    "licensed under <<optional>>a creative commons<</optional>> cc by 4 0": "cc-by-4.0",
    "licensed under <<optional>>a creative commons<</optional>> cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under <<optional>>a creative commons<</optional>> cc by nc 4 0": "cc-by-nc-4.0",
    "creative commons attribution 4 0": "cc-by-4.0",
    "creative commons attribution sharealike 4 0": "cc-by-sa-4.0",
    "creative commons attribution share alike 4 0": "cc-by-sa-4.0",
    "creative commons attribution noncommercial 4 0": "cc-by-nc-4.0",
    "creative commons attribution non commercial 4 0": "cc-by-nc-4.0",
    _ISC: "isc",
    _BSD_TERMS + _BSD_DISCLAIMER: "bsd-2-clause",
    _BSD_TERMS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER: "bsd-3-clause",
    _BSD_TERMS + _BSD_ADVERTISING + _BSD_ENDORSEMENT + _BSD_DISCLAIMER: "bsd-4-clause",
    "spdx license identifier apache 2 0": "apache-2.0",
    "spdx license identifier gpl 2 0": "gpl-2.0",
    "spdx license identifier gpl 3 0": "gpl-3.0",
    "spdx license identifier mit": "mit-notice",
    "spdx license identifier mpl 2 0": "mpl-2.0",
    "spdx license identifier bsd 2 clause": "bsd-2-clause",
    "spdx license identifier bsd 3 clause": "bsd-3-clause",
    "spdx license identifier isc": "isc",
    "copyright <<optional>>c<</optional>> <<any 8>> all rights reserved": "all-rights-reserved",
}
_WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
_PLACES = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))
_MARKUP = re.compile(r"<<\s*(/?optional|any\s+\d+)\s*>>|([^<]+)")


def _words(text: str) -> list[str]:
    return _WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))


def _hash_words(words: list[str]) -> np.ndarray:
    raw = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, ends, _ = word_spans(raw, np.array([0, len(raw)]), ALPHANUMERIC)
    return span_hashes(raw, starts, ends)


@dataclass
class Automaton:
    """States over words: ``steps[s]`` maps a word hash to the next state, ``skips[s]`` lists states reached for free."""

    steps: list[dict[int, int]] = field(default_factory=lambda: [{}])
    skips: list[list[int]] = field(default_factory=lambda: [[]])
    any_word: dict[int, int] = field(default_factory=dict)

    def _state(self) -> int:
        self.steps.append({})
        self.skips.append([])
        return len(self.steps) - 1

    @classmethod
    def compile(cls, template: str) -> Automaton:
        out, at, opened = cls(), 0, []
        for markup, wording in _MARKUP.findall(template):
            if markup == "optional":
                opened.append(at)
            elif markup == "/optional":
                out.skips[opened.pop()].append(at)
            elif markup:
                passed = []
                for _ in range(int(markup.split()[1])):
                    passed.append(at)
                    at, before = out._state(), at
                    out.any_word[before] = at
                for s in passed:
                    out.skips[s].append(at)
            else:
                for word in _hash_words(_words(wording)):
                    at, before = out._state(), at
                    out.steps[before][int(word)] = at
        if opened:
            raise ValueError(f"an optional region is not closed: {template!r}")
        return out

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for s in self.skips[todo.pop()]:
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return states

    def match(self, words: np.ndarray) -> int:
        """Length of the shortest accepted run at the start of ``words``, or 0."""
        states, final = self._reach({0}), len(self.steps) - 1
        for n, word in enumerate(words, 1):
            states = self._reach({t for s in states for t in (self.steps[s].get(int(word)), self.any_word.get(s)) if t})
            if final in states:
                return n
            if not states:
                return 0
        return 0

    def opening(self) -> int:
        """The word that every notice of this template begins with."""
        if self.skips[0] or not self.steps[0]:
            raise ValueError("a template must begin with a mandatory word")
        return next(iter(self.steps[0]))


def scan_licences(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES,
                  openings: Mapping[str, str] = OPENINGS) -> DataFrame:
    """(id_col, n_words, phrases, notices, openings) per document.

    ``phrases``, ``notices`` and ``openings`` are arrays of (label, first_word,
    n_words) in the order of the text, one for each place where a phrase, a
    template's notice or the opening of a licence text stands; words count from 0. Words are letters and digits with A-Z
    lower-cased. A null or empty text has no words and no matches. Other columns
    are not read, and repeated rows are scanned each by itself.
    """
    kinds = [[(Automaton.compile(t), label) for t, label in given.items()] for given in (phrases, templates, openings)]
    by_word: dict[int, list[tuple[int, Automaton, str]]] = {}
    for kind, automata in enumerate(kinds):
        for automaton, label in automata:
            by_word.setdefault(automaton.opening(), []).append((kind, automaton, label))
    first_words = np.array(list(by_word), np.uint64)
    longest = max([len(a.steps) for automata in kinds for a, _ in automata], default=1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, raw, offsets in text_slices(batch.column("text")):
                starts, ends, bounds = word_spans(raw, offsets, ALPHANUMERIC)
                words, doc = span_hashes(raw, starts, ends), group_ids(bounds)
                found = [[[] for _ in range(len(bounds) - 1)] for _ in kinds]
                for at in np.flatnonzero(np.isin(words, first_words)):
                    first, stop = bounds[doc[at]], bounds[doc[at] + 1]
                    for kind, automaton, label in by_word[int(words[at])]:
                        length = automaton.match(words[at:min(stop, at + longest)])
                        if length:
                            found[kind][doc[at]].append({"label": label, "first_word": int(at - first), "n_words": length})
                yield pa.record_batch([batch.column("id").slice(row, len(bounds) - 1), pa.array(np.diff(bounds), pa.int64()),
                                       *[pa.array(f, _PLACES) for f in found]], ["id", "n_words", "phrases", "notices", "openings"])

    places = "array<struct<label:string,first_word:bigint,n_words:bigint>>"
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(scan, f"id {id_type}, n_words long, phrases {places}, notices {places}, openings {places}")
            .withColumnRenamed("id", id_col))
