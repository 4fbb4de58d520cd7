"""Byte-level BPE with a lazily built finite-state transducer.

A sequence of tokens is the BPE encoding of its bytes if each pair of
neighbours is, so the encoding of a text can be followed from left to right.
After each byte, the transducer's state holds every way in which the current
bytes may still become part of a longer token.  A token leaves as soon as all
of them agree on it, which takes no more bytes of lookahead than the longest
token has.  States and steps are built when first met and then kept while there
is room; later ones are worked out anew each time, so memory is bounded.

Decoding runs the bytes of the tokens through an incremental UTF-8 decoder, so
a stream of ids gives text as soon as characters are complete.
"""

from __future__ import annotations

import base64
import codecs
import functools
import gc
import hashlib
import os
import struct
import sys
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardrisk.llm.tokens import slices

#: Endings that stay together after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")

#: Pieces and steps kept in each process.  Frequent ones come early; when so many times more were met in vain, both start afresh.
MAX_PIECES = 200_000
MAX_STEPS = 150_000
STALE = 20
NEVER = 1 << 62


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and ranks of a vocabulary file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


@functools.cache
def _kinds() -> np.ndarray:
    """0 for white space, 1 for letters, 2 for numbers and 3 for the rest, by code point."""
    kind = np.array([{"L": 1, "N": 2}.get(unicodedata.category(chr(c))[0], 3) for c in range(sys.maxunicode + 1)], np.uint8)
    kind[[0x20, *range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = 0
    return kind


def pieces(text: str) -> list[str]:
    """The parts of a text that are encoded separately.

    Runs of letters, of numbers and of other characters, each with one space
    before it if there is one; endings like 's; and the rest of the white space.
    """
    if not text:
        return []
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _kinds()[codes]
    start = np.ones(len(codes) + 1, bool)
    start[1:-1] = kind[1:] != kind[:-1]
    last_white = np.flatnonzero((kind[:-1] == 0) & (kind[1:] != 0))
    start[last_white] = True
    start[last_white[codes[last_white] == 0x20] + 1] = False
    for at in np.flatnonzero((codes == 0x27) & start[:-1]).tolist():
        ending = next((e for e in ENDINGS if text.startswith(e, at + 1)), None)
        if ending:
            start[at + 1] = False
            start[at + 1 + len(ending)] = True
    places = np.flatnonzero(start).tolist()
    return [text[a:b] for a, b in zip(places, places[1:])]


class Transducer:
    """Byte strings to BPE tokens, one byte at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        #: Beginnings of tokens as numbers: what a byte makes of one, and its rank, or -1 if it is no token itself.
        self.longer: dict[int, int] = {}
        self.rank = [-1]
        for token, rank in ranks.items():
            at = 0
            for byte in token:
                at = self.longer.setdefault(at << 8 | byte, len(self.rank))
                if at == len(self.rank):
                    self.rank.append(-1)
            self.rank[at] = rank
        self.edges: tuple[dict, dict] = ({}, {})
        self.whole: dict[int, bool] = {}
        self.forget()

    def forget(self) -> None:
        """Drop the states built so far; they are built again when needed."""
        #: A state: the tails that may grow, and for each the tokens before it; the first of these has left already.
        start = ((0,), ((-1,),))
        self.states, self.number = [start], {start: 0}
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}
        self.unkept = 0

    def merge(self, piece: bytes, parts_left: int = 1) -> list[bytes]:
        """BPE by its definition: join the neighbours of lowest rank while there are more than ``parts_left``."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > parts_left:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """What stands at one end of a token while it is built: each part, and the rank at which it grows."""
        edges = self.edges[side]
        if token not in edges:
            text, rank, out = self.token[token], NEVER, []
            while True:
                out.append((text, rank))
                if len(text) == 1:
                    break
                rank, text = self.ranks[text], self.merge(text, 2)[side]
            edges[token] = out[::-1]
        return edges[token]

    def _follows(self, before: int, token: int) -> bool:
        """Whether BPE leaves the two tokens as they are when they meet, so that no join crosses their border."""
        if token not in self.whole:
            self.whole[token] = len(self.merge(self.token[token])) == 1
        if before < 0 or not self.whole[token]:
            return self.whole[token]
        left, right = iter(self.edges[1].get(before) or self._edge(before, 1)), iter(self.edges[0].get(token) or self._edge(token, 0))
        (a, a_grows), (b, b_grows), rank = next(left), next(right), self.ranks.get
        while True:
            across = rank(a + b, NEVER)
            if across < a_grows and across <= b_grows:
                return False
            if a_grows <= b_grows:
                if a_grows == NEVER:
                    return True
                a, a_grows = next(left)
            else:
                b, b_grows = next(right)

    def _step(self, state: tuple, byte: int) -> tuple[tuple, tuple[int, ...]]:
        """The state after one more byte, and the tokens that leave."""
        tails, before, done = [], [], None
        longer, rank = self.longer.get, self.rank
        for tail, tokens in zip(*state):
            tail = longer(tail << 8 | byte)
            if tail is None:
                continue
            tails.append(tail)
            before.append(tokens)
            if done is None and rank[tail] >= 0 and self._follows(tokens[-1], rank[tail]):
                done = (*tokens, rank[tail])
        tails.append(0)
        before.append(done)
        first, same = before[0], 0
        if len(before) == 1:
            same = len(done) - 1
        else:
            shortest = min(map(len, before)) - 1
            while same < shortest and all([t[same + 1] == first[same + 1] for t in before]):
                same += 1
        return (tuple(tails), tuple([t[same:] for t in before] if same else before)), first[1 : same + 1]

    def _keep(self, number: int, byte: int, state: tuple, ready: tuple[int, ...]) -> int | None:
        """Number of the state that a new step leads to; None if it is new and there is no room."""
        if len(self.steps) >= MAX_STEPS:
            self.unkept += 1
            return self.number.get(state)
        to = self.number.setdefault(state, len(self.states))
        if to == len(self.states):
            self.states.append(state)
        self.steps[number << 8 | byte] = to, ready
        return to

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        if self.unkept > STALE * MAX_STEPS:
            self.forget()
        number, state, out = 0, None, []
        steps, states = self.steps.get, self.states
        for byte in piece:
            step = steps(number << 8 | byte) if number is not None else None
            if step:
                number, ready = step
                state = None
            else:
                state, ready = self._step(state or states[number], byte)
                number = self._keep(number, byte, state, ready) if number is not None else self.number.get(state)
            if ready:
                out += ready
        state = state or states[number]
        return out + list(state[1][-1][1:])


class Encoder(dict):
    """Texts to ids as little-endian 32-bit numbers; the dictionary keeps pieces met before."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        self.transducer = Transducer(read_ranks(vocabulary))
        self.unkept = 0

    def __missing__(self, piece: str) -> bytes:
        ids = self.transducer.encode(piece.encode())
        ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) > 64:
            return ids
        if len(self) < MAX_PIECES:
            self[piece] = ids
        else:
            self.unkept += 1
            if self.unkept > STALE * MAX_PIECES:
                self.clear()
                self.unkept = 0
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, pieces(text)))


class StreamingDecoder:
    """Ids to text, where a character may be spread over several calls."""

    def __init__(self, token: dict[int, bytes]):
        self.token = token
        self.utf8 = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        return self.utf8.decode(b"".join(map(self.token.__getitem__, ids)), last)


_encoders: dict[bytes, Encoder] = {}


def encoder(vocabulary: bytes) -> Encoder:
    """The encoder of a vocabulary, built once in each Python process."""
    key = hashlib.sha256(vocabulary).digest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(vocabulary)
    return _encoders[key]


def _encode(vocabulary, decoded: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary.value)
        for batch in slices(batches):
            gc.disable()  # nothing made here has cycles, so the collector needn't look through it again and again
            try:
                ids = [bpe.encode(t or "") for t in batch.column("text").to_pylist()]
            finally:
                gc.enable()
            gc.freeze()
            columns = {c: batch.column(c) for c in batch.schema.names if c not in ("ids", "decoded")}
            columns["ids"] = pa.array(ids, pa.binary())
            if decoded:
                columns["decoded"] = pa.array([decode(x, bpe.transducer.token) for x in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return run


def decode(ids: bytes, token: dict[int, bytes], at_once: int = 65536) -> str:
    numbers = np.frombuffer(ids, "<u4")
    stream = StreamingDecoder(token)
    parts = [stream.feed(numbers[k : k + at_once].tolist()) for k in range(0, len(numbers), at_once)]
    return "".join([*parts, stream.feed([], last=True)])


def encode_documents(docs: DataFrame, vocabulary_path: str | None = None, decoded: bool = False) -> DataFrame:
    """``docs`` with a binary column ``ids``: the tokens of each whole text as little-endian unsigned 32-bit numbers.

    ``vocabulary_path`` is a file of base64 tokens and ranks, by default
    byte_bpe_multi_50k.tiktoken in the folder TOKENIZER_DIR; the driver
    reads it.  ``decoded`` adds the text that the ids decode to.  Null texts are
    encoded as empty ones.  Columns named ids or decoded are replaced.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name not in ("ids", "decoded")]
    return docs.mapInArrow(_encode(vocabulary, decoded), ", ".join([*fields, "ids binary", *["decoded string"] * decoded]))
