"""Packing tokenised documents into training sequences of one length.

Overlong documents are first cut into full windows.  What remains of each document goes, longest
first, into the open window with the least room that still takes it.  A segment tree over the
amounts of room finds that window.  Every Spark task packs its own documents, so no text moves.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wattwise.llm.text import map_texts

# Split pattern that belongs to the byte-level vocabulary's merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Tokens added to the vocabulary: their text is never split.
ADDED = {"<|endoftext|>": 50256}
CACHED_WORDS = 500_000


class _Words(dict):
    """Token ids (little-endian bytes) of text pieces, encoded on first use."""

    def __init__(self, ranks_path: str):
        super().__init__()
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=ADDED)

    def encode(self, text: str) -> list[int]:
        if any(token in text for token in ADDED):
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.encode(piece)).tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(piece) < 64:
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def _words(ranks_path: str) -> _Words:
    return _Words(ranks_path)


def token_ids(text: str, ranks_path: str) -> np.ndarray:
    """Ids of ``text`` under the byte-level vocabulary, added tokens included, the same as encoding it in one go.

    A single space between two other signs always begins a new token, so the pieces between such
    spaces are encoded on their own and remembered.
    """
    words = _words(ranks_path)
    pieces = text.split(" ")
    pieces[1:] = [" " + piece for piece in pieces[1:]]
    if any(piece == " " or piece[-1:].isspace() or piece[1:2].isspace() for piece in pieces[1:]) or pieces[0][-1:].isspace() or not pieces[0]:
        return np.array(words.encode(text), "<u4")
    return np.frombuffer(b"".join(map(words.__getitem__, pieces)), "<u4")


class OpenWindows:
    """Open windows by the room they have left: a segment tree of which amounts of room exist."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]
        self.tree = bytearray(2 * self.leaves)

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        node = self.leaves + room
        while node and not self.tree[node]:
            self.tree[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``length``, with that room."""
        node = self.leaves + length
        if not self.tree[node]:
            while node > 1 and (node & 1 or not self.tree[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        window = self.windows[room].pop()
        if not self.windows[room]:
            self.tree[node] = 0
            while node > 1 and not self.tree[node ^ 1]:
                node >>= 1
                self.tree[node] = 0
        return window, room


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Indexes of ``lengths`` (each at most ``size``) by window, longest first into the tightest."""
    windows: list[list[int]] = []
    tree = OpenWindows(size)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        if found := tree.take(lengths[item]):
            window, room = found
            windows[window].append(item)
        else:
            window, room = len(windows), size
            windows.append([item])
        if room > lengths[item]:
            tree.add(window, room - lengths[item])
    return windows


def _sequences(pieces: list[tuple[int, int, int]], size: int, waste: float) -> list[list[tuple[int, int, int]]]:
    """Pieces ``(document, start, length)`` by sequence.

    Windows left emptier than ``waste`` are joined and cut anew: into full ones, then into powers of
    two, which need no padding.
    """
    packed, loose = [], []
    for window in best_fit([length for _, _, length in pieces], size):
        window = [pieces[i] for i in window]
        if sum(p[2] for p in window) < (1 - waste) * size:
            loose += window
        else:
            packed.append(window)
    left = sum(p[2] for p in loose)
    room, sequence = 0, []
    for doc, start, length in loose:
        while length:
            if not room:
                room = size if left >= size else 1 << (left.bit_length() - 1)
                packed.append(sequence := [])
            part = min(room, length)
            sequence.append((doc, start, part))
            start, length, room, left = start + part, length - part, room - part, left - part
    return packed


def pack_documents(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   size: int = 2048, end_id: int = 1, task_tokens: int = 20_000_000, waste: float = 0.01) -> DataFrame:
    """Pieces of tokenised documents with their places in sequences of at most ``size`` tokens.

    Args:
        ranks_path: rank file of the byte-level vocabulary, readable by every executor;
            ``byte_bpe_50k.tiktoken`` in the folder named by ``TOKENIZER_DIR`` by default.
        end_id: token put after each document.
        task_tokens: tokens that a task holds before it packs them and goes on.

    Returns ``id, start, length, ids, doc_tokens, sequence_id, offset``; ``ids`` holds the piece's
    tokens as little-endian unsigned 32-bit numbers.  Null and empty texts have the end token alone.
    Repeated rows are packed each time.  An empty table gives no rows.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        sequence_id = TaskContext.get().partitionId() << 32
        held: list[tuple[object, np.ndarray]] = []
        count = 0

        def flush() -> Iterator[pd.DataFrame]:
            nonlocal sequence_id
            full = [[(d, s, size)] for d, (_, ids) in enumerate(held) for s in range(0, len(ids) - size + 1, size)]
            rest = [(d, len(ids) - len(ids) % size, len(ids) % size) for d, (_, ids) in enumerate(held) if len(ids) % size]
            out = []
            for sequence in full + _sequences(rest, size, waste):
                offset = 0
                for doc, start, length in sequence:
                    key, ids = held[doc]
                    out.append((key, start, length, ids[start:start + length].tobytes(), len(ids), sequence_id, offset))
                    offset += length
                sequence_id += 1
                if len(out) >= 5000:
                    yield frame(out)
                    out = []
            if out:
                yield frame(out)
            held.clear()

        def frame(out: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(out, columns=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for key, text in zip(batch["id"], batch["text"]):
                ids = np.append(token_ids(text, path), np.uint32(end_id)).astype("<u4")
                held.append((key, ids))
                count += len(ids)
                if count >= task_tokens:
                    yield from flush()
                    count = 0
        yield from flush()

    return map_texts(docs, id_col, text_col, pack, "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
