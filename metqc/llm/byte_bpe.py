"""Byte-level BPE as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes exactly if every two neighbours would also
stay apart on their own. So the encoding of a longer prefix follows from that of shorter ones,
and a transducer can read a piece byte by byte. Its state is the last settled token and the
bytes after it. A token is emitted once every token that may still grow agrees on it, which
takes a bounded lookahead. States and transitions are built when a text first needs them.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_STATES = 300_000
MAX_WORDS = 200_000
_ROWS_AT_ONCE = 256
_NEVER = 1 << 60
_NONE = -1


_PIECE_START = re.compile(r" (?=\S)")


class Transducer:
    """Encodes pieces of bytes with the ranks ``{token bytes: id}``; lower ids merge first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.growing = {t[:k] for t in ranks for k in range(1, len(t))}
        self.edges: dict[int, dict[bytes, tuple[tuple[bytes, int], ...]]] = {0: {}, -1: {}}
        self._reset()

    def _reset(self) -> None:
        # A state is the token before its pending bytes, these bytes, and for each prefix of them
        # the last token and where that starts. Moves are keyed by state * 256 + byte.
        self.states = [(_NONE, b"", (_NONE,), b"\0")]
        self.numbers = {(_NONE, b""): 0}
        self.moves: dict[int, int] = {}
        self.emits: dict[int, tuple[int, ...]] = {}
        self.apart: dict[int, bool] = {}

    def _merge_to(self, piece: bytes, size: int) -> list[bytes]:
        """Merge single bytes in rank order until ``size`` parts are left or nothing merges."""
        parts = [piece[k : k + 1] for k in range(len(piece))]
        while len(parts) > size:
            ranks = [self.ranks.get(x + y, _NEVER) for x, y in zip(parts, parts[1:])]
            low = min(ranks)
            if low == _NEVER:
                break
            k = ranks.index(low)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _edge(self, token: bytes, side: int) -> tuple[tuple[bytes, int], ...]:
        """What stands at one end (0 left, -1 right) while ``token`` is merged, and the rank that ends each."""
        known = self.edges[side].get(token)
        if known is None:
            known = ()
            if len(token) > 1:
                part = self._merge_to(token, 2)[side]
                known = (*self._edge(part, side)[:-1], (part, self.ranks[token]))
            known = self.edges[side][token] = (*known, (token, _NEVER))
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens in rank order ends in these two tokens."""
        pair = left << 32 | right
        known = self.apart.get(pair)
        if known is None:
            ending, starting = self._edge(self.tokens[left], -1), self._edge(self.tokens[right], 0)
            i = j = 0
            while True:
                (x, x_until), (y, y_until) = ending[i], starting[j]
                across = self.ranks.get(x + y, _NEVER)
                if across < x_until and across <= y_until and across != _NEVER:
                    known = False
                    break
                if x_until == y_until == _NEVER:
                    known = True
                    break
                if x_until <= y_until:
                    i += 1
                else:
                    j += 1
            self.apart[pair] = known
        return known

    def _settled(self, pending: bytes, start: bytes) -> int:
        """End of the first pending token if nothing that follows can change it, else 0."""
        if pending in self.growing:
            return 0
        size, cut = len(pending), 0
        for end in range(1, size + 1):
            if end == size or pending[end:] in self.growing:
                while start[end]:
                    end = start[end]
                if cut and cut != end:
                    return 0
                cut = end
        return cut

    def _move(self, number: int, byte: int) -> int:
        """Build the transition of a state on a byte."""
        before, pending, last, start = self.states[number]
        pending += bytes((byte,))
        for begin in range(len(pending)):
            token = self.ranks.get(pending[begin:])
            if token is not None and (last[begin] == _NONE or self._stay_apart(last[begin], token)):
                break
        last, start, emitted = (*last, token), start + bytes((begin,)), ()
        while pending and (cut := self._settled(pending, start)):
            before = last[cut]
            emitted += (before,)
            pending, last, start = pending[cut:], last[cut:], bytes(max(0, k - cut) for k in start[cut:])
        key = (before, pending)
        target = self.numbers.get(key)
        if target is None:
            target = self.numbers[key] = len(self.states)
            self.states.append((before, pending, last, start))
        if emitted:
            self.emits[number << 8 | byte] = emitted
        self.moves[number << 8 | byte] = target
        return target

    def encode(self, piece: bytes) -> list[int]:
        if len(self.states) > MAX_STATES:
            self._reset()
        state, out, moves, emits = 0, [], self.moves, self.emits
        for byte in piece:
            move = state << 8 | byte
            state = moves.get(move)
            if state is None:
                state = self._move(move >> 8, byte)
            if move in emits:
                out += emits[move]
        _, pending, last, start = self.states[state]
        tail, end = [], len(pending)
        while end:
            tail.append(last[end])
            end = start[end]
        return out + tail[::-1]


class _Recent(dict):
    """Results of ``make`` for strings seen lately, in two generations: frequent ones stay, memory is bounded."""

    def __init__(self, make: Callable[[str], bytes]):
        self.make = make
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= 64:
            if len(self) >= MAX_WORDS:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class _Words:
    """Token ids of texts as little-endian bytes."""

    def __init__(self, transducer: Transducer):
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.pieces = _Recent(lambda piece: struct.pack(f"<{len(ids := transducer.encode(piece.encode('utf-8')))}I", *ids))
        self.words = _Recent(lambda word: self.whole(" " + word))

    def whole(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def text(self, text: str) -> bytes:
        """Ids of a whole text. A space before a visible character always starts a new piece."""
        first, *rest = _PIECE_START.split(text)
        return self.whole(first) + b"".join(map(self.words.__getitem__, rest))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a rank file: one base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}


def decode_stream(chunks: Iterable[np.ndarray], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text of token ids that arrive in chunks; characters split between chunks wait for their rest."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in chunks:
        yield machine.decode(b"".join(map(tokens.__getitem__, chunk.tolist())))
    yield machine.decode(b"", final=True)


_loaded: dict[str, tuple] = {}


def _codec(path_key: str, ranks: dict[bytes, int]) -> tuple:
    """The task process's transducer; it is built once and keeps its states between batches."""
    if path_key not in _loaded:
        transducer = Transducer(ranks)
        _loaded.clear()
        _loaded[path_key] = (_Words(transducer), transducer.tokens)
    return _loaded[path_key]


def _encoded(batches: Iterator[pa.RecordBatch], words: _Words) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for first in range(0, whole.num_rows, _ROWS_AT_ONCE):
            batch = whole.slice(first, _ROWS_AT_ONCE)
            rows = [words.text(text.as_py() or "") for text in batch.column("text")]
            ends = np.cumsum([0, *(len(r) // 4 for r in rows)]).astype(np.int32)
            ids = pa.array(np.frombuffer(b"".join(rows), "<i4"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(ends, ids)], ["doc_id", "tokens"])


def _decoded(batches: Iterator[pa.RecordBatch], tokens: dict[int, bytes], chunk: int = 4096) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for first in range(0, whole.num_rows, _ROWS_AT_ONCE):
            batch = whole.slice(first, _ROWS_AT_ONCE)
            texts = []
            for ids in batch.column("tokens"):
                ids = np.asarray(ids.values) if ids.is_valid else np.zeros(0, np.int32)
                texts.append("".join(decode_stream((ids[k : k + chunk] for k in range(0, len(ids), chunk)), tokens)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("tokens"), pa.array(texts, pa.string())], ["doc_id", "tokens", "text"])


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [np.asarray(x.values, "<u4") for x in batch.column("tokens")]
        columns = [
            batch.column("doc_id"),
            pa.array([len(x) for x in ids], pa.int64()),
            pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids], pa.string()),
            pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in batch.column("text")], pa.string()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def _rank_path(rank_file: str | None) -> str:
    return rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def encode_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Token ids of every whole text: ``doc_id, tokens`` (array of int), one row per input row.

    ``rank_file`` defaults to ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``; it is
    read once and sent to the tasks. Null and empty texts have no tokens. Strings that look like
    special tokens are ordinary text. Other columns are ignored.
    """
    path = _rank_path(rank_file)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path))
    return _texts(docs).mapInArrow(lambda batches: _encoded(batches, _codec(path, ranks.value)[0]), "doc_id long, tokens array<int>")


def decode_documents(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Decode ``doc_id, tokens`` back to text: ``doc_id, tokens, text``; null tokens read as empty."""
    path = _rank_path(rank_file)
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(path))
    return encoded.select("doc_id", "tokens").mapInArrow(lambda batches: _decoded(batches, _codec(path, ranks.value)[1]), "doc_id long, tokens array<int>, text string")


def encode_and_decode(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``doc_id, tokens, text``: both steps in one pass, so each task holds one transducer in one process."""
    path = _rank_path(rank_file)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path))

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, tokens = _codec(path, ranks.value)
        return _decoded(_encoded(batches, words), tokens)

    return _texts(docs).mapInArrow(both, "doc_id long, tokens array<int>, text string")


def token_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of documents that are encoded and decoded again.

    The first digest covers the ids as little-endian unsigned 32-bit integers, the second the
    decoded text in UTF-8.
    """
    path = _rank_path(rank_file)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, tokens = _codec(path, ranks.value)
        return _digested(_decoded(_encoded(batches, words), tokens))

    return _texts(docs).mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
