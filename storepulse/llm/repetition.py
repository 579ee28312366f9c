"""Quality rules from how much of a text repeats itself.

For several lengths, every run of that many words is hashed and the share of
characters inside runs that occur again in the same text is measured, and
likewise the characters of lines that repeat an earlier line. Boilerplate,
loops and list spam repeat far more than prose.

One pass over the texts, no shuffle. A null or empty text has no words and
fails. Repeated rows are each judged; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from storepulse.llm.text import Words, covered, equal_groups, find_words, mix, record, text_slices

MIN_WORDS = 20
WINDOW = 8                # words of the run that the basic rule counts
MAX_REPEATED_WORDS = 30   # percent of a text's words
MAX_SYMBOLS = 0.1         # symbols for each word
MAX_LINE_SHARE = 0.2      # of characters in lines seen before
MAX_STUTTER = 0.2         # of characters in words equal to the word before
#: Largest share of characters in repeated runs, by the run's words. A short
#: text that quotes one boilerplate line twice stays below it.
MAX_RUN_SHARE = {5: 0.35, 6: 0.33, 8: 0.3, 10: 0.3}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "line_share double, run_share double, base_failed boolean, kept boolean")


def repeated_words(words: Words, size: int) -> np.ndarray:
    """Words inside a run of ``size`` words that its text holds twice or more."""
    at, runs = words.windows(size)
    if not len(at):
        return np.zeros(len(words.hash), bool)
    owner = np.searchsorted(words.first, at, "right").astype(np.uint64)
    order, same = equal_groups(mix(runs + owner * np.uint64(0x9E3779B97F4A7C15)))
    again = np.flatnonzero(same)
    return covered(len(words.hash), at[np.concatenate([order[again], order[again - 1]])], size)


def _repeated_lines(text: bytes | None) -> tuple[int, int]:
    """Number of lines equal to an earlier one, and their characters; blank lines don't count."""
    lines = [x for x in (text or b"").split(b"\n") if x and not x.isspace()]
    again = len(lines) - len(set(lines))
    if not again:
        return 0, 0
    seen: set[bytes] = set()
    chars = 0
    for line in lines:
        if line in seen:
            chars += sum(len(w.decode("utf-8", "replace")) for w in line.split())
        seen.add(line)
    return again, chars


def measure(texts: list[bytes | None]) -> dict[str, np.ndarray]:
    """The statistics and the verdict of each text."""
    words = find_words(texts)
    n = words.counts
    total = lambda per_byte: np.diff(np.concatenate([[0], np.cumsum(per_byte)])[words.begin])
    letters = np.concatenate([[0], np.cumsum((words.raw & 0xC0) != 0x80)])  # code points, not bytes
    chars = letters[words.end] - letters[words.start]
    by_text = lambda per_word: np.diff(np.concatenate([[0], np.cumsum(per_word)])[words.first])
    word_chars, symbols = by_text(chars), total(_SYMBOL[words.raw])
    lines = np.array([_repeated_lines(t) for t in texts], np.int64).reshape(-1, 2)
    most = np.maximum(word_chars, 1)
    line_share, over, run_share = lines[:, 1] / most, np.zeros(len(n), bool), np.zeros(len(n))
    repeats = np.zeros(len(n), np.int64)
    stutter = np.concatenate([[False], words.hash[1:] == words.hash[:-1]])[:len(words.hash)]
    stutter[words.first[:-1][n > 0]] = False
    over |= by_text(chars * stutter) / most > MAX_STUTTER
    for size, limit in MAX_RUN_SHARE.items():
        inside = repeated_words(words, size)
        share = by_text(chars * inside) / most
        over |= share > limit
        run_share = np.maximum(run_share, share)
        if size == WINDOW:
            repeats = by_text(inside)
    failed = (n < MIN_WORDS) | (100 * repeats > MAX_REPEATED_WORDS * n)
    kept = ~failed & ~over & (line_share <= MAX_LINE_SHARE) & (symbols <= MAX_SYMBOLS * n)
    return {"n_words": n, "word_chars": word_chars, "n_symbols": symbols, "n_dup_lines": lines[:, 0],
            "n_repeat_words": repeats, "line_share": line_share, "run_share": run_share,
            "base_failed": failed, "kept": kept}


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the repetition statistics and ``kept``."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            found = measure(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *map(pa.array, found.values())], names=["id", *found])

    return docs.mapInArrow(judge, f"id {id_type}, {STATISTICS}").withColumnRenamed("id", id_col)


def keep_unrepetitive(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, unchanged, judged in the same pass."""
    schema = docs.schema

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, text_col):
            yield batch.filter(pa.array(measure(texts)["kept"]))

    return docs.mapInArrow(judge, schema)
