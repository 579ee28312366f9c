"""Language of a text by a recurrent network over its bytes.

A bidirectional gated recurrent network reads windows of ``WINDOW`` bytes and
gives every byte a probability for each language; a text's probabilities are
the means over its letters. The network is small and written in numpy, and it
learns by backpropagation through time from a bounded sample: at most
``SAMPLE_ROWS`` texts of each language, ``SAMPLE_WINDOWS`` windows of each.

Whole texts are read, in windows side by side. Null texts and texts without a
letter are ``und`` with score 0, and so is every text if there was nothing to
learn from. Repeated rows are each labelled; of equal probabilities the first
language by name wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from storepulse.llm.text import text_slices

WINDOW = 64
HIDDEN = 8
SAMPLE_ROWS, SAMPLE_WINDOWS = 500, 4
EPOCHS, BATCH, RATE = 6, 128, 0.02
TOGETHER = 4096  # windows read side by side
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_LETTER = np.array([97 <= c <= 122 or c >= 128 for c in range(256)])


def _gru(data: np.ndarray, inputs: np.ndarray, state: np.ndarray, kept: list | None = None) -> np.ndarray:
    """Hidden states (time, unit, window) of a gated recurrent unit over bytes (time, window).

    ``inputs`` holds each byte's part of the two gates and the new state, and
    ``state`` that of the last hidden state."""
    h = np.zeros((HIDDEN, data.shape[1]), np.float32)
    out = np.empty((len(data), *h.shape), np.float32)
    x, u = np.empty((2, 3 * HIDDEN, data.shape[1]), np.float32)
    gates, update, reset, new, inner = x[:2 * HIDDEN], x[:HIDDEN], x[HIDDEN:2 * HIDDEN], x[2 * HIDDEN:], u[2 * HIDDEN:]
    for t, row in enumerate(data):
        np.take(inputs, row, axis=1, out=x, mode="clip")
        np.matmul(state, h, out=u)
        gates += u[:2 * HIDDEN]
        gates *= 0.5  # the logistic function by way of tanh
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        if kept is not None:
            kept.append([h.copy(), update.copy(), reset.copy(), inner.copy()])
        inner *= reset
        new += inner
        np.tanh(new, out=new)
        if kept is not None:
            kept[-1].append(new.copy())
        h -= new
        h *= update
        h += new
        out[t] = h
    return out


def _gru_gradients(data: np.ndarray, state: np.ndarray, kept: list, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``inputs`` and ``state``, given those of the hidden states."""
    for_state, through_inputs = np.zeros_like(state), np.empty((3 * HIDDEN, *data.shape), np.float32)
    carried = np.zeros_like(errors[0])
    for t in range(len(data) - 1, -1, -1):
        h, update, reset, inner, new = kept[t]
        down = errors[t] + carried
        d_new = down * (1 - update) * (1 - new**2)
        d_update = down * (h - new) * update * (1 - update)
        d_reset = d_new * inner * reset * (1 - reset)
        through_inputs[:, t] = np.concatenate([d_update, d_reset, d_new])
        through = np.concatenate([d_update, d_reset, d_new * reset])
        for_state += through @ h.T
        carried = down * update + state.T @ through
    return np.array([np.bincount(data.ravel(), x.ravel(), 256) for x in through_inputs]), for_state


@dataclass
class ByteTagger:
    """``weights``: inputs and state of the forward and the backward unit, output, bias."""

    languages: list[str]
    weights: list[np.ndarray]

    def positions(self, data: np.ndarray, kept: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities (time, language, window) of bytes (time, window), and both units' hidden states."""
        inputs, state, back_inputs, back_state, out, bias = self.weights
        ahead = _gru(data, inputs, state, kept and kept[0])
        back = _gru(data[::-1], back_inputs, back_state, kept and kept[1])[::-1]
        odds = out[:, :HIDDEN] @ ahead
        odds += out[:, HIDDEN:] @ back
        odds += bias[:, None]
        odds -= odds.max(axis=1, keepdims=True)
        np.exp(odds, out=odds)
        odds /= odds.sum(axis=1, keepdims=True)
        return odds, ahead, back

    def classify(self, texts: list[bytes | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its mean probability."""
        counts = np.array([-(-len(t or b"") // WINDOW) for t in texts])
        raw = b"".join([t.translate(_LOWER).ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist()) if t])
        windows, sums = np.frombuffer(raw, np.uint8).reshape(-1, WINDOW), []
        for at in range(0, len(windows), TOGETHER):
            data = np.ascontiguousarray(windows[at:at + TOGETHER].T)
            letters = _LETTER[data].astype(np.float32)
            odds = self.positions(data)[0]
            odds *= letters[:, None]
            sums.append(np.vstack([odds.sum(axis=0), letters.sum(axis=0)]).T)
        total = np.zeros((len(texts), len(self.languages) + 1))
        np.add.at(total, np.repeat(np.arange(len(texts)), counts), np.concatenate([np.zeros((0, total.shape[1])), *sums]))
        share = total[:, :-1] / np.maximum(total[:, -1:], 1)
        known = np.array([bool(n) and any(map(str.isalpha, t.decode("utf-8", "replace"))) for t, n in zip(texts, total[:, -1])], bool)
        best = share.argmax(axis=1)
        return ([self.languages[k] if ok else "und" for k, ok in zip(best, known)],
                np.where(known, np.clip(share[np.arange(len(texts)), best], 0, 1), 0.0))


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 7) -> ByteTagger:
    """Learn from windows of bytes and the number of each one's language."""
    random = np.random.default_rng(seed)
    shapes = [(3 * HIDDEN, 256), (3 * HIDDEN, HIDDEN)] * 2 + [(len(languages), 2 * HIDDEN), (len(languages),)]
    tagger = ByteTagger(languages, [(random.normal(size=s) * 0.3).astype(np.float32) for s in shapes])
    means, squares, step = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes], 0
    rounds = EPOCHS * -(-len(labels) // BATCH)
    for _ in range(EPOCHS):
        order = random.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            chosen, kept = order[at:at + BATCH], ([], [])
            data = np.ascontiguousarray(windows[chosen].T)
            errors, ahead, back = tagger.positions(data, kept)
            errors[:, labels[chosen], np.arange(len(chosen))] -= 1
            errors *= (_LETTER[data] / np.float32(max(1, _LETTER[data].sum())))[:, None].astype(np.float32)
            down = tagger.weights[4].T @ errors
            gradients = [*_gru_gradients(data, tagger.weights[1], kept[0], down[:, :HIDDEN]),
                         *_gru_gradients(data[::-1], tagger.weights[3], kept[1], down[::-1, HIDDEN:]),
                         np.hstack([np.einsum("tkn,thn->kh", errors, h, optimize=True) for h in (ahead, back)]), errors.sum(axis=(0, 2))]
            step += 1
            rate = RATE * (1 - 0.9 * step / rounds)
            for k, g in enumerate(gradients):  # Adam
                means[k] = 0.9 * means[k] + 0.1 * g
                squares[k] = 0.99 * squares[k] + 0.01 * g**2
                change = means[k] / (1 - 0.9**step) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)
                tagger.weights[k] = (tagger.weights[k] - rate * change).astype(np.float32)
    return tagger


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ByteTagger:
    """A network trained on a sample of ``docs`` with a language; the sample is that with the least hashed ids."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).cast("string").alias("text"))
    usable = docs.where(F.col("lang").isNotNull() & (F.octet_length("text") > 0)).select("id", "lang")
    # Of a language with many texts only those with hashes so low that there are about four times enough are ranked.
    rank = F.xxhash64("id") / F.lit(2.0**64) + 0.5
    low = (usable.join(F.broadcast(usable.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))), "lang")
           .where(rank * F.col("texts") <= 4 * SAMPLE_ROWS).select("id", "lang"))
    least = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = low.withColumn("n", F.row_number().over(least)).where(F.col("n") <= SAMPLE_ROWS).select("id", "lang").distinct()
    rows = docs.select("id", "text").join(F.broadcast(chosen), "id")  # at most SAMPLE_ROWS ids a language

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            held = []
            for lang, text in zip(batch.column("lang").to_pylist(), texts):
                starts = np.linspace(0, max(0, len(text or b"") - WINDOW), SAMPLE_WINDOWS).astype(int)
                held += [(lang, (text or b"").translate(_LOWER)[a:a + WINDOW].ljust(WINDOW, b"\0")) for a in sorted(set(starts.tolist()))]
            langs, windows = zip(*held)
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(windows, pa.binary())], names=["lang", "window"])

    found = sorted((r["lang"], bytes(r["window"])) for r in rows.select("lang", "text").mapInArrow(cut, "lang string, window binary").collect())
    languages = sorted({lang for lang, _ in found})
    windows = np.frombuffer(b"".join(w for _, w in found), np.uint8).reshape(-1, WINDOW)
    return train(windows, np.array([languages.index(lang) for lang, _ in found], np.int64), languages)


def label_languages(docs: DataFrame, tagger: ByteTagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``lang_pred`` and ``score``."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            names, scores = tagger.classify(texts) if tagger.languages else (["und"] * len(texts), np.zeros(len(texts)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names, pa.string()), pa.array(scores)], names=["id", "lang_pred", "score"])

    return docs.mapInArrow(label, f"id {docs.schema['id'].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("id", id_col)
