"""Packs token sequences into windows of several context sizes.

A text longer than the longest window first fills whole windows; what is left
of it, and every shorter text, goes to the smallest tier that holds it. Tiers
are packed from the longest down. A window's gap is filled with whole texts
of shorter tiers, largest first, and at last with the beginning of one text
cut to the exact length, whose rest goes back to its tier. So every window is
full. Only the last few tokens of a task end in windows of smaller powers of
two. Windows of a tier form step groups of equal token counts.

One pass over the texts, no shuffle; a task holds the texts of a few
megabytes. A null or empty text is one end token. Repeated rows are packed
each; other columns are ignored. ``sequence_id`` is unique in the result.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from storepulse.llm.text import text_slices

TIERS = (2048, 1024, 512, 256)
END_ID = 1
STEP_TOKENS = 16 * 2048
CACHED_CHUNKS = 1_000_000  # entries of the chunk cache of a Python worker, about 200 bytes each

_CHUNK = re.compile(rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+$")
#: White space outside ASCII, in UTF-8: U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
_OTHER_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


class ChunkTokenizer:
    """Byte-level BPE ids as little-endian 32-bit bytes, through a cache of words.

    The tokenizer never joins a character and white space that follows it, so
    a text's ids are those of its words, each taken with the space before it.
    Texts with other white space or with an added token such as
    ``<|endoftext|>`` are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.sizes = np.zeros(max(vocabulary.values()) + 2, np.int64)
        for token, k in vocabulary.items():
            self.sizes[k] = len(token)  # one character stands for one byte
        self.cache: dict[bytes, bytes] = {}

    def _encode(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids, "<u4")

    def _learn(self, chunks: set[bytes]) -> None:
        spaced = [c for c in chunks if c[0] <= 32 and c[-1] > 32 and c[0] in b" \t\n\r\x0b\x0c"]
        for at in range(0, len(spaced), 20_000):
            part = spaced[at:at + 20_000]
            ids = self._encode(b"".join(part))
            stops = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(c) for c in part])) + 1
            data, start = ids.tobytes(), 0
            for chunk, stop in zip(part, (4 * stops).tolist()):
                self.cache[chunk] = data[start:stop]
                start = stop
        for chunk in chunks.difference(spaced):  # at the beginning or end of a text
            self.cache[chunk] = self._encode(chunk).tobytes()

    def _whole(self, text: bytes) -> bool:
        return any(a in text for a in self.added) or not text.isascii() and _OTHER_SPACE.search(text) is not None

    def encode(self, texts: list[bytes | None]) -> Iterator[bytes]:
        chunks = [None if t and self._whole(t) else _CHUNK.findall(t or b"") for t in texts]
        if len(self.cache) > CACHED_CHUNKS:
            self.cache.clear()
        self._learn(set().union(*filter(None, chunks)).difference(self.cache))
        known = self.cache.__getitem__
        for text, found in zip(texts, chunks):
            yield self._encode(text).tobytes() if found is None else b"".join(map(known, found))


_tokenizers: dict[str, ChunkTokenizer] = {}


def _tokenizer(path: str) -> ChunkTokenizer:
    if path not in _tokenizers:
        _tokenizers[path] = ChunkTokenizer(path)
    return _tokenizers[path]


@dataclass
class Piece:
    """A run of tokens of one text: ``ids`` holds 4 bytes a token."""

    doc: object
    ids: bytes
    start: int
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def part(self, first: int, stop: int) -> Piece:
        return Piece(self.doc, self.ids[4 * first:4 * stop], self.start + first, self.doc_tokens)

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self.part(0, length), self.part(length, len(self))


@dataclass
class Packer:
    """Packs the pieces that it is given, tier by tier."""

    tiers: tuple[int, ...] = TIERS
    pools: dict[int, list[Piece]] = field(init=False)

    def __post_init__(self):
        self.pools = {t: [] for t in self.tiers}

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Route a text's tokens; yields the whole windows that it fills alone."""
        size, whole = self.tiers[0], len(piece) - len(piece) % self.tiers[0]
        for at in range(0, whole, size):
            yield [piece.part(at, at + size)]
        self._route(piece.part(whole, len(piece)))

    def _route(self, piece: Piece) -> None:
        if len(piece):
            self.pools[min(t for t in self.tiers if t >= len(piece))].append(piece)

    def _filler(self, gap: int) -> Piece | None:
        """The largest waiting piece sure to fit, else the beginning of a longer one."""
        for tier in self.tiers:
            if tier <= gap and self.pools[tier]:
                return self.pools[tier].pop()
        for tier in reversed(self.tiers):
            if self.pools[tier]:
                piece = self.pools[tier].pop()
                if len(piece) > gap:
                    piece, rest = piece.cut(gap)
                    self._route(rest)
                return piece
        return None

    def pack(self) -> Iterator[list[Piece]]:
        """Full windows from what waits; what can't fill one goes on waiting."""
        for tier in self.tiers:
            while self.pools[tier]:
                window = [self.pools[tier].pop()]
                gap = tier - len(window[0])
                while gap and (piece := self._filler(gap)):
                    window.append(piece)
                    gap -= len(piece)
                if gap:
                    for piece in window:
                        self._route(piece)
                    return
                yield window

    def finish(self) -> Iterator[list[Piece]]:
        """The rest, in windows of ever smaller powers of two, all full."""
        yield from self.pack()
        rest = [p for pool in self.pools.values() for p in pool]
        self.__post_init__()
        size = self.tiers[0]
        while rest:
            left = sum(map(len, rest))
            while size > left:
                size //= 2
            window, gap = [], size
            while gap:
                piece = rest.pop()
                if len(piece) > gap:
                    piece, more = piece.cut(gap)
                    rest.append(more)
                window.append(piece)
                gap -= len(piece)
            yield window


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece of a text: where it lies in its text and in its sequence, and
    the sequence's window size and step group. ``tiers`` are powers of two, longest first."""
    if list(tiers) != sorted(tiers, reverse=True) or any(t & (t - 1) or t < 1 for t in tiers):
        raise ValueError("tiers must be powers of two, longest first")
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    end = END_ID.to_bytes(4, "little")
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step"]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = _tokenizer(path), Packer(tuple(tiers))
        sequence = TaskContext.get().partitionId() << 33
        first, used = sequence, {}
        id_type = pa.int64()

        def rows(windows: Iterable[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for window in windows:
                offset, size = 0, sum(map(len, window))
                step = first + (used.get(size, 0) // step_tokens) * len(bin(tiers[0])) + size.bit_length()
                used[size] = used.get(size, 0) + size
                for p in window:
                    out.append((p.doc, p.start, len(p), zlib.crc32(p.ids), p.doc_tokens, sequence, offset, size, step))
                    offset += len(p)
                sequence += 1
            columns = list(zip(*out)) or [()] * len(names)
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:])], names=names)

        for batch, texts in text_slices(batches):
            id_type = batch.schema.field("id").type
            windows = []
            for doc, ids in zip(batch.column("id").to_pylist(), tokenizer.encode(texts)):
                ids += end
                windows += packer.add(Piece(doc, ids, 0, len(ids) // 4))
            windows += packer.pack()
            yield rows(windows)
        yield rows(packer.finish())

    types = ", ".join(f"{n} long" for n in names[1:])
    return docs.mapInArrow(pack, f"id {docs.schema['id'].dataType.simpleString()}, {types}").withColumnRenamed("id", id_col)
