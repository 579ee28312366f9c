"""Licence notices found by templates with optional and replaceable wording.

A template is written in words with three kinds of markup: ``[words]`` may be
missing, ``{a|b}`` is one of the listed wordings, and ``<n>`` stands for up to
n words of any kind (a name, a year). It compiles to a token automaton, which
accepts a place in a text only where all other words stand exactly as
written. Case, punctuation and line breaks don't matter.

One pass over the texts, no shuffle. A null or empty text has no words and no
labels; repeated rows are each scanned; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from storepulse.llm.text import text_slices

#: Short wordings that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def _gnu(name: str, version: str) -> str:
    """The notice of a GNU licence, as a program's or library's files carry it."""
    by = "as published by the free software foundation"
    return ("[this program is] [this library is] free software you can redistribute it and or modify it under the terms"
            f" [and conditions] of the gnu {name} public license"
            f" {{{by} either version {version}|{by} version {version}|version {version} {by}}}")


#: Licence texts. What must stand as written is whole clauses, since several licences begin alike.
_MIT = (
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files the software to deal in the software without restriction including without limitation the"
    " rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit"
    " persons to whom the software is furnished to do so subject to the following conditions the above copyright notice"
    " and this permission notice [including the next paragraph] shall be included in all copies or substantial portions"
    " of the software the software is provided as is without warranty of any kind")
_BSD_CLAUSES = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met [1] redistributions of source code must retain the above copyright notice this list of"
    " conditions and the following disclaimer [2] redistributions in binary form must reproduce the above copyright notice"
    " this list of conditions and the following disclaimer in the documentation and or other materials provided with the"
    " distribution ")
_BSD_THIRD_CLAUSE = (
    "[3] neither the name of <12> nor the names of {its|their|the|any} contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission ")
_BSD_DISCLAIMER = "this software is provided by <10> as is and any express or implied warranties"
_APACHE_1 = (
    "[3] the end user documentation included with the redistribution if any must include the following {acknowledgment|"
    "acknowledgement} this product includes software developed by the apache software foundation")

#: Notices as projects write them, and the licence each one grants.
TEMPLATES = (
    (_MIT, "mit"),
    (_BSD_CLAUSES + _BSD_DISCLAIMER, "bsd-2"),
    (_BSD_CLAUSES + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER, "bsd-3"),
    (_BSD_CLAUSES + _APACHE_1, "apache-1.1"),
    ("{licensed|released|distributed} under the [terms of the] mit license", "mit"),
    ("licensed under the apache license version 2 0 [the license]", "apache-2"),
    ("this <4> is {licensed|released|distributed} under the [terms of the] gnu general public license"
     " [as published by the free software foundation] [either] version 3", "gpl-3"),
    ("this <4> is {licensed|released|distributed} under the [terms of the] gnu general public license"
     " [as published by the free software foundation] [either] version 2", "gpl-2"),
    (_gnu("general", "3"), "gpl-3"),
    (_gnu("general", "2"), "gpl-2"),
    (_gnu("lesser general", "3"), "lgpl-3"),
    (_gnu("lesser general", "2 1"), "lgpl-2.1"),
    (_gnu("lesser general", "2 of the license"), "lgpl-2"),
    (_gnu("library general", "2"), "lgpl-2"),
    (_gnu("affero general", "3"), "agpl-3"),
    ("permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby"
     " granted provided that the above copyright notice and this permission notice appear in all copies", "isc"),
    ("to the extent possible under law <8> {has|have} {waived|dedicated} all copyright and related {or|and}"
     " neighboring rights to", "cc0"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    ("distributed under the boost software license version 1 0", "bsl-1"),
    ("made available under the terms of the eclipse public license {v1 0|v 1 0|1 0|version 1 0}", "epl-1"),
    ("made available under the terms of the eclipse public license {v2 0|v 2 0|2 0|version 2 0}", "epl-2"),
    ("this software is provided as is without any express or implied warranty in no event will the authors be held"
     " liable for any damages arising from the use of this software", "zlib"),
    ("licensed under {a|the} creative commons attribution {4 0|3 0|2 5|2 0} <2> {license|licence}", "cc-by"),
    ("licensed under {a|the} creative commons attribution {sharealike|share alike} <4> {license|licence}", "cc-by-sa"),
    ("{licensed|released|distributed} under [a] [the] [creative commons] cc by nc [4 0]", "cc-by-nc"),
    ("{licensed|released|distributed} under [a] [the] [creative commons] cc by sa [4 0]", "cc-by-sa"),
    ("licensed under {a|the} creative commons attribution noncommercial <4> {license|licence}", "cc-by-nc"),
    ("{licensed|released|distributed} under [the terms of] {the|a} [new] [modified] bsd {2 clause|3 clause} {license|licence}", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2"),
)

SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double")
#: ASCII capitals to small letters, everything else in ASCII but letters and digits to a space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_MARKUP = re.compile(r"\[([^\]]*)\]|\{([^}]*)\}|<(\d+)>|([^\s\[{<]+)")


class TokenAutomaton:
    """The states of one template: for each, the words it reads and the states they lead to."""

    def __init__(self, template: str):
        self.reads: list[dict[bytes | None, int]] = [{}]  # the key None reads any word
        self.skips: list[set[int]] = [set()]
        state = 0
        for optional, choice, free, word in _MARKUP.findall(template):
            if free:
                stop = self._state()
                for _ in range(int(free)):
                    self.skips[state].add(stop)
                    after = self._state()
                    self.reads[state][None] = after
                    state = after
                self.skips[state].add(stop)
                state = stop
            else:
                stop = self._state()
                for wording in choice.split("|") if choice else [optional or word]:
                    self._words(state, wording.split(), stop)
                if optional:
                    self.skips[state].add(stop)
                state = stop
        self.accepts = state
        self.heads = {w for s in self._reach({0}) for w in self.reads[s] if w is not None}

    def _state(self) -> int:
        self.reads.append({})
        self.skips.append(set())
        return len(self.reads) - 1

    def _words(self, state: int, wording: list[str], stop: int) -> None:
        for word in wording:
            # Wordings that begin alike share their first states.
            after = self.reads[state].get(word.encode()) or self._state()
            self.reads[state][word.encode()] = after
            state = after
        self.skips[state].add(stop)

    def _reach(self, states: set[int]) -> set[int]:
        found, todo = set(states), list(states)
        while todo:
            new = self.skips[todo.pop()] - found
            found |= new
            todo += new
        return found

    def match(self, words: list[bytes], at: int) -> int:
        """End of the longest accepted run of words that begins at ``at``, or -1."""
        states, end = self._reach({0}), -1
        while states:
            if self.accepts in states:
                end = at
            if at == len(words):
                break
            word = words[at]
            states = self._reach({to for s in states for key in (word, None) if (to := self.reads[s].get(key))})
            at += 1
        return end


@cache
def _compiled(templates: tuple[tuple[str, str], ...]) -> list[tuple[TokenAutomaton, str]]:
    return [(TokenAutomaton(template), label) for template, label in templates]


def scan(text: bytes | None, templates=TEMPLATES, phrases=PHRASES) -> tuple:
    """Words, phrase places, their first and last word, phrase labels, all labels, and
    the share of the text's words that stand in accepted notices."""
    words = (text or b"").translate(_PLAIN).split()
    plain = None
    places, base, labels, inside = [], set(), set(), set()
    known = set(words)
    for phrase, label in phrases.items():
        wording = phrase.encode().split()
        if not known.issuperset(wording):
            continue
        plain = plain or b" " + b" ".join(words) + b" "
        key, found, before, at = b" " + b" ".join(wording) + b" ", -1, 0, 0
        while (found := plain.find(key, found + 1)) >= 0:
            at += plain.count(b" ", before, found)
            before = found
            places.append(at)
            inside.update(range(at, at + len(wording)))
            base.add(label)
    for automaton, label in _compiled(tuple(templates)):
        if automaton.heads & known:
            for at, word in enumerate(words):
                if word in automaton.heads and (end := automaton.match(words, at)) > at:
                    labels.add(label)
                    inside.update(range(at, end))
    join = lambda x: ",".join(sorted(x))
    return (len(words), len(places), min(places, default=None), max(places, default=None), join(base),
            join(base | labels), len(inside) / max(1, len(words)))


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, where licence phrases stand and the licences it names."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    types = [pa.string() if "string" in x else pa.float64() if "double" in x else pa.int64() for x in SCHEMA.split(", ")]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            columns = zip(*map(scan, texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, types))], names=["id", *names])

    return docs.mapInArrow(find, f"id {docs.schema['id'].dataType.simpleString()}, {SCHEMA}").withColumnRenamed("id", id_col)
