"""Removes passages that a text shares with an earlier one, word by word.

1. In every run of ``WINDOW`` words the phrase of ``PHRASE`` words with the
   least hash is marked. Texts that share a run mark the same phrase in it, so
   phrases marked in one text only can't belong to a shared run.
2. Runs around recurring phrases are confirmed: the corpus answers which text
   with the smallest id holds each of them.
3. Each block of texts compiles the confirmed runs that cover its repeated
   passages into Aho-Corasick automata over words, each with the text that
   holds it first, and streams all its texts through them. Wherever a run
   occurs in a later text than that one, its words are removed.

An automaton holds at most ``SHARD_RUNS`` runs of one block of a few megabytes,
so its size is bounded however large the corpus or a group of copies is. Runs
are confirmed by 64-bit hashes.

Ids are integers; a null id counts as larger than any other. Rows with equal
ids are not earlier than one another and keep what they share. Null, empty
and short texts have no runs and stay as they are (null becomes empty).
"""

from __future__ import annotations

from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute  # gives pa.compute
from pyspark.sql import DataFrame, functions as F, types as T

from storepulse.llm.blocks import (PACKED, in_blocks, joined, look_up, pack_keys, packed, segment_bits, text_bytes,
                                   texts_of, unpack)
from storepulse.llm.text import Words, covered, find_words

WINDOW = 13
PHRASE = 5
LETTERS = 4  # characters that spell a word for the automaton
SHARD_RUNS = 1 << 14  # compiled into one automaton
NO_ID = 2**63 - 1


def _sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        x = pick(x[:-span], x[span:])
        span *= 2
    return pick(x[:len(x) - (width - span)], x[width - span:]) if span < width else x


class MarkedPhrases:
    """The phrases that stand for the runs of some texts."""

    def __init__(self, words: Words):
        n, reach = len(words.hash), WINDOW - PHRASE + 1
        self.words, self.at, self.keys = words, np.zeros(0, np.int64), np.zeros(0, np.uint64)
        self.runs = words.windows(WINDOW)[0] if n >= WINDOW else self.at
        if not len(self.runs):
            return
        at, hashes = words.windows(PHRASE)
        self.all = np.full(n, 2**64 - 1, np.uint64)
        self.all[at] = hashes & ~np.uint64(1)  # the last bit is free for a flag
        least = np.zeros(n + reach - 1, np.uint64)
        least[self.runs + reach - 1] = _sliding(self.all, reach, np.minimum)[self.runs]
        self.at = np.flatnonzero(_sliding(least, reach, np.maximum)[:n] == self.all)
        self.keys = self.all[self.at]

    def runs_with(self, wanted: np.ndarray) -> np.ndarray:
        """First words of the runs whose phrase is among ``wanted`` (sorted)."""
        if not len(self.runs) or not len(wanted):
            return np.zeros(0, np.int64)
        flagged = self.all.copy()
        flagged[self.at[look_up(wanted, self.keys) == len(wanted)]] |= np.uint64(1)
        return self.runs[_sliding(flagged, WINDOW - PHRASE + 1, np.minimum)[self.runs] & np.uint64(1) == 0]


def _grouped(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the least id of each, and whether it has several ids."""
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    if not len(first):
        return keys, ids, np.zeros(0, bool)
    least = np.minimum.reduceat(ids, first)
    return keys[first], least, np.maximum.reduceat(ids, first) > least


def _ids(table: pa.Table) -> np.ndarray:
    return pa.compute.fill_null(table.column("id").cast(pa.int64()), NO_ID).to_numpy()


def _block(table: pa.Table) -> int:
    return table.column("block")[0].as_py()


def _recurring(table: pa.Table) -> pa.Table:
    """Of a segment's phrases, those in several texts, sent back to the blocks that hold them."""
    keys = list(unpack(table, "keys", "<u8"))
    together = np.sort(joined(keys, "<u8"))
    several = [k[f != 0] for k, f in zip(keys, unpack(table, "first", "u1"))]
    recurring = np.unique(joined([together[1:][together[1:] == together[:-1]], *several], "<u8"))
    answers = [k[look_up(recurring, k) < len(recurring)].tobytes() for k in keys]
    return packed([0] * len(keys), table.column("block"), answers)


def _owners(table: pa.Table) -> pa.Table:
    """Of a segment's runs, those that an earlier text holds, with the smallest id of all."""
    keys, ids = list(unpack(table, "keys", "<u8")), list(unpack(table, "first", "<i8"))
    known, least, _ = _grouped(joined(keys, "<u8"), joined(ids, "<i8"))
    answers, owners = [], []
    for k, own, several in zip(keys, ids, unpack(table, "second", "u1")):
        of = least[np.searchsorted(known, k)]
        told = (of < own) | (several != 0)
        answers.append(k[told].tobytes())
        owners.append(of[told].tobytes())
    return packed([1] * len(keys), table.column("block"), answers, owners)


def _answer(table: pa.Table, kind: int, column: str, dtype: str) -> np.ndarray:
    return joined(list(unpack(table.filter(pa.compute.equal(table.column("segment"), kind)), column, dtype)), dtype)


def _spelled(words: Words) -> str:
    """The texts with each word as ``LETTERS`` characters made of its hash. An
    automaton looks through a state's characters one by one, so there must be few;
    a word's first one is of another range, so that phrases match at words only."""
    parts = (words.hash[:, None] >> np.arange(64 - 6 * LETTERS, 64, 6, dtype=np.uint64)).astype(np.uint8) & 63
    parts[:, 0] |= 64
    return parts.tobytes().decode("ascii")


def run_places(words: Words, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words of every occurrence of the runs that begin at the words ``runs``, and which
    of them each is."""
    text, patterns = _spelled(words), {}
    for k, at in enumerate((LETTERS * runs).tolist()):
        patterns.setdefault(text[at:at + LETTERS * WINDOW], k)
    patterns, found = list(patterns.items()), []
    for lo in range(0, len(patterns), SHARD_RUNS):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern, k in patterns[lo:lo + SHARD_RUNS]:
            automaton.add_word(pattern, k)
        automaton.make_automaton()
        found += automaton.iter(text)
    ends, which = np.array(found, np.int64).reshape(-1, 2).T
    places = (ends + 1) // LETTERS - WINDOW
    inside = places + WINDOW <= words.first[np.searchsorted(words.first, places, "right")]  # not across two texts
    return places[inside], which[inside]


def repeated_words(words: Words, ids: np.ndarray, recurring: np.ndarray, runs: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Which words lie in a run that a text with a smaller id holds. ``recurring`` are the recurring
    phrases' keys, ``runs`` and ``owners`` the confirmed runs and the least ids that hold them."""
    order = np.argsort(runs)
    runs, owners = runs[order], owners[order]
    id_at = lambda at: ids[np.searchsorted(words.first, at, "right") - 1]
    at = MarkedPhrases(words).runs_with(recurring)
    every, hashes = words.windows(WINDOW) if len(at) else (at, np.zeros(0, np.uint64))
    found = look_up(runs, hashes[np.searchsorted(every, at)])
    at, found = at[found < len(runs)], found[found < len(runs)]
    later = owners[found] < id_at(at)
    at, found = at[later], found[later]
    # Of a passage of many runs, those that together cover it are enough.
    begins = np.concatenate([[True], np.diff(at) != 1])[:len(at)]
    ends = np.concatenate([begins[1:], [True]])[:len(at)]
    steps = np.arange(len(at)) - np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
    cover = (steps % WINDOW == 0) | ends
    places, which = run_places(words, at[cover])
    return covered(len(words.hash), places[owners[found[cover]][which] < id_at(places)], WINDOW)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = (),
                    keep_spacing: bool = False) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_removed``, the text that is
    left, and the columns named in ``carry``. Kept words are joined by one space, or
    with ``keep_spacing`` by the white space that followed them."""
    total = text_bytes(docs, text_col)
    bits, blocked = segment_bits(total), in_blocks(docs, total, id_col, text_col, carry)

    def ask_phrases(table: pa.Table) -> pa.Table:
        marked = MarkedPhrases(find_words(texts_of(table)))
        owner = np.searchsorted(marked.words.first, marked.at, "right") - 1
        keys, _, several = _grouped(marked.keys, owner)
        return pack_keys(_block(table), bits, keys, several.view(np.uint8))

    def ask_runs(texts: pa.Table, answers: pa.Table) -> pa.Table:
        recurring = np.sort(_answer(answers, 0, "keys", "<u8"))
        if not len(recurring) or not texts.num_rows:
            return packed([], [], [])
        words = find_words(texts_of(texts))
        at = MarkedPhrases(words).runs_with(recurring)
        every, hashes = words.windows(WINDOW)
        hashes = hashes[np.searchsorted(every, at)]
        keys, least, several = _grouped(hashes, _ids(texts)[np.searchsorted(words.first, at, "right") - 1])
        return pack_keys(_block(texts), bits, keys, least, several.view(np.uint8))

    def remove(texts: pa.Table, answers: pa.Table) -> pa.Table:
        raw = texts_of(texts)
        words = find_words(raw)
        removed = repeated_words(words, _ids(texts), np.sort(_answer(answers, 0, "keys", "<u8")),
                                 _answer(answers, 1, "keys", "<u8"), _answer(answers, 1, "first", "<i8"))
        counts = np.diff(np.concatenate([[0], np.cumsum(removed)])[words.first])
        left = []
        for i, text in enumerate(raw):
            if not keep_spacing:
                kept = (text or b"").split()
                if counts[i]:
                    kept = [w for w, gone in zip(kept, removed[words.first[i]:words.first[i + 1]].tolist()) if not gone]
                left.append(b" ".join(kept))
            elif counts[i]:
                lo, hi = words.first[i], words.first[i + 1]
                starts = np.append(words.start[lo:hi], words.begin[i + 1] - 1) - words.begin[i]
                left.append(b"".join(text[a:b] for a, b, gone in zip(starts, starts[1:], removed[lo:hi]) if not gone))
            else:
                left.append(text or b"")
        columns = {"id": texts.column("id"), "n_words": pa.array(words.counts), "n_removed": pa.array(counts),
                   "left": pa.array(left, pa.binary()).cast(pa.string())}
        return pa.table(columns | ({"row": texts.column("row")} if carry else {}))

    schema = blocked.schema
    phrases = (blocked.groupBy("block").applyInArrow(ask_phrases, PACKED)
               .groupBy("segment").applyInArrow(_recurring, PACKED))
    runs = (blocked.groupBy("block").cogroup(phrases.groupBy("block")).applyInArrow(ask_runs, PACKED)
            .groupBy("segment").applyInArrow(_owners, PACKED))
    returned = T.StructType([T.StructField("id", schema["id"].dataType), T.StructField("n_words", T.LongType()),
                             T.StructField("n_removed", T.LongType()), T.StructField("left", T.StringType()),
                             *([schema["row"]] if carry else [])])
    result = blocked.groupBy("block").cogroup(phrases.union(runs).groupBy("block")).applyInArrow(remove, returned)
    return result.select(F.col("id").alias(id_col), "n_words", "n_removed", F.col("left").alias("kept"),
                         *[F.col("row")[c].alias(c) for c in carry])
