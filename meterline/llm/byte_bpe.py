"""Byte-level BPE: whole texts to token ids, and ids back to bytes.

A text is first cut into pieces, such as a word with the blank before it, and each
piece is merged into tokens by itself.  The cuts are those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

but no regular expression runs.  Every code point is looked up in an array of
classes, and each class is a function from the state of a small automaton to its
next state.  These functions form a set that is closed under composition, so a
composition is one more lookup, and because it is associative, thousands of
stretches of a batch are scanned side by side before their results are joined.

The ids of pieces are remembered.  Beside its ids a text keeps where each token
ends, so tokens can be put back, all at once or in part, without going through
those before them.

Odd rows: a null or empty text has no tokens and decodes to nothing.  Strings that
look like special tokens are ordinary text.  Repeated rows are encoded alike.  Other columns
go along, unless they have the name of a new one.  An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import heapq
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What a code point means where it stands: a letter, a number, an apostrophe before s, t, m, d
#: or before re, ve, ll, any other sign; white space before more of it, a blank or other white
#: space before text, and the end of a text.
LETTER, NUMBER, SHORT, LONG, OTHER, WHITE, BLANK, LAST, END = range(9)
#: What the automaton is in: a run of one class, a blank that joins what follows, the last one
#: or two letters of an ending such as 'll, or nothing, so that the next piece starts anyway.
LETTERS, NUMBERS, OTHERS, WHITES, JOINED, ONE, TWO, NOTHING = range(8)
#: Stands for the end of a text among code points.
BORDER = 0x110000
#: Code points that are white space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

#: Bytes that are worked on together (some ten times as much in arrays); a longer text is by itself.
TOGETHER = 1 << 20
#: Pieces remembered by a process before it starts afresh, and their most bytes (about 200 MB in all).
REMEMBERED, LONGEST = 1_000_000, 64


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """For every symbol and state: the next state, and whether a piece starts."""
    opens = {LETTER: LETTERS, NUMBER: NUMBERS, SHORT: ONE, LONG: TWO, OTHER: OTHERS, WHITE: WHITES, BLANK: JOINED,
             LAST: NOTHING, END: NOTHING}
    goes_on = {(LETTER, LETTERS): LETTERS, (LETTER, JOINED): LETTERS, (LETTER, ONE): NOTHING, (LETTER, TWO): ONE,
               (NUMBER, NUMBERS): NUMBERS, (NUMBER, JOINED): NUMBERS, (WHITE, WHITES): WHITES}
    for sign in (SHORT, LONG, OTHER):  # an apostrophe within other signs is one of them
        goes_on |= {(sign, OTHERS): OTHERS, (sign, JOINED): OTHERS}
    following = np.array([[goes_on.get((symbol, state), opens[symbol]) for state in range(8)] for symbol in range(9)], np.uint8)
    starts = np.array([[(symbol, state) not in goes_on for state in range(8)] for symbol in range(9)])
    return following, starts


@cache
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All compositions of the symbols' functions: their values by state, the number of
    the composition of any two (first, then second), and where pieces start."""
    following, starts = _automaton()
    known = {tuple(row): number for number, row in enumerate(following.tolist())}
    assert len(known) == len(following) - 1  # LAST and END do the same
    values = [tuple(row) for row in following.tolist()]
    for first in values:  # grows while it is read
        for symbol in following:
            both = tuple(int(symbol[state]) for state in first)
            if both not in known:
                known[both] = len(values)
                values.append(both)
    composed = np.array([[known[tuple(second[state] for state in first)] for second in values] for first in values], np.uint8)
    return np.array(values, np.uint8), composed, starts


@cache
def _classes() -> np.ndarray:
    """The class of every code point, without what follows it."""
    general = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((general.get(unicodedata.category(chr(c))[0], OTHER) for c in range(BORDER)), np.uint8, BORDER)
    table[WHITE_SPACE] = WHITE
    return np.append(table, np.uint8(END))


def symbols(points: np.ndarray) -> np.ndarray:
    """The symbol of each code point; the last one must be a BORDER."""
    found = _classes()[points]
    white = np.flatnonzero(found[:-1] == WHITE)
    before_text = white[~np.isin(found[white + 1], (WHITE, END))]
    found[before_text] = np.where(points[before_text] == 32, BLANK, LAST)
    quotes = np.flatnonzero(points == ord("'"))
    first, second = points[quotes + 1], points[np.minimum(quotes + 2, len(points) - 1)]
    found[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT
    found[quotes[np.isin(first << 32 | second, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    return found


def piece_starts(points: np.ndarray) -> np.ndarray:
    """Where pieces start among the code points of texts that each end with a BORDER;
    the borders count as pieces."""
    values, composed, starts = _functions()
    found = symbols(points.astype(np.int64))
    width = int(len(found) ** 0.5) + 1
    grid = np.full(width * -(-len(found) // width), END, np.uint8)
    grid[:len(found)] = found
    grid = np.ascontiguousarray(grid.reshape(-1, width).T)  # a stretch of the text in each column
    upto = np.empty_like(grid)
    upto[0] = grid[0]
    for k in range(1, width):
        upto[k] = composed[upto[k - 1], grid[k]]
    entered = np.empty(grid.shape[1], np.uint8)
    state = NOTHING
    for column, whole in enumerate(upto[-1].tolist()):
        entered[column] = state
        state = values[whole, state]
    before = np.vstack([entered, values[upto[:-1], entered]])
    return np.flatnonzero(starts[grid, before].T.ravel()[:len(found)])


class ByteVocabulary:
    """Tokens and their ranks, read from a file of base64 tokens and ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(t) for t in tokens])
        self.places = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.seen: dict[bytes, bytes] = {}

    def merged(self, piece: bytes) -> list[int]:
        """The ids of one piece: the pair with the lowest rank is merged first, the leftmost of equals."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        size = len(piece)
        ends, before = list(range(1, size + 1)), list(range(-1, size - 1))  # of the part that starts here
        rank_at = lambda a: self.ranks.get(piece[a:ends[ends[a]]]) if ends[a] < size else None
        waiting = [(rank, a) for a in range(size) if (rank := rank_at(a)) is not None]
        heapq.heapify(waiting)
        while waiting:
            rank, a = heapq.heappop(waiting)
            if not ends[a] or rank_at(a) != rank:
                continue  # one of the two has become part of another
            gone = ends[a]
            ends[a], ends[gone] = ends[gone], 0
            if ends[a] < size:
                before[ends[a]] = a
            for b in (before[a], a):
                if b >= 0 and (rank := rank_at(b)) is not None:
                    heapq.heappush(waiting, (rank, b))
        return [self.ranks[piece[a:b]] for a, b in enumerate(ends) if b]

    def _ids(self, piece: bytes) -> bytes:
        ids = self.merged(piece)
        ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= LONGEST:
            if len(self.seen) >= REMEMBERED:
                self.seen.clear()
            self.seen[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not texts:
            return []
        joined = "\n".join([*texts, ""])
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4").copy()
        data = joined.encode()
        borders = np.cumsum([len(t) + 1 for t in texts]) - 1
        at = None
        if len(data) > len(points):
            at = np.cumsum(1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000))
            at = np.concatenate([[0], at[:-1]])
        points[borders] = BORDER
        starts = piece_starts(points)
        pieces_before = np.searchsorted(starts, borders).tolist()
        cuts = (starts if at is None else at[starts]).tolist()
        seen = self.seen.get
        ids = [seen(piece) or self._ids(piece) for piece in map(data.__getitem__, map(slice, cuts, cuts[1:]))]
        return [b"".join(ids[a:b]) for a, b in zip([0, *(n + 1 for n in pieces_before)], pieces_before)]

    def ends(self, ids: bytes) -> np.ndarray:
        """The byte of the text at which each token ends."""
        return np.cumsum(self.sizes[np.frombuffer(ids, "<u4")])

    def decode(self, ids: bytes, ends: np.ndarray) -> bytes:
        """The bytes of consecutive tokens, given where each ends in its text."""
        tokens = np.frombuffer(ids, "<u4")
        if not len(tokens):
            return b""
        sizes = self.sizes[tokens]
        first = int(ends[0] - sizes[0])
        shift = np.repeat(self.places[tokens] - (ends - sizes), sizes)
        return self.bytes[shift + np.arange(first, int(ends[-1]))].tobytes()


@cache
def vocabulary(path: str) -> ByteVocabulary:
    """The vocabulary of a file, kept for the life of the process."""
    return ByteVocabulary(path)


def _in_parts(rows: DataFrame, old: list[str], new: list[str], work: Callable[[list[pa.Array]], list[list[bytes]]]) -> DataFrame:
    """Rows whose columns ``old`` are replaced by binary columns ``new``.  A batch is
    worked on in parts of about TOGETHER bytes, so that memory holds the results of one."""
    kept = [c for c in rows.columns if c not in (*old, *new)]
    schema = T.StructType([*[rows.schema[c] for c in kept], *[T.StructField(c, T.BinaryType()) for c in new]])

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            upto, first = np.cumsum(pc.fill_null(pc.binary_length(batch[old[0]]), 0).to_numpy().astype(np.int64)), 0
            while first < len(batch):
                before = upto[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(upto, before + TOGETHER, "right")))
                part = batch.slice(first, last - first)
                done = work([part[c] for c in old])
                yield pa.record_batch([*[part[c] for c in kept], *[pa.array(d, pa.binary()) for d in done]], names=[*kept, *new])
                first = last

    return rows.select(*[F.col(f"`{c}`") for c in (*kept, *old)]).mapInArrow(replaced, schema)


def encode_texts(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """The rows with their text replaced by ``ids`` and the byte where each token ends
    (``ends``), as little-endian unsigned 32-bit integers.  ``ranks`` is the vocabulary file."""
    def encode(columns: list[pa.Array]) -> list[list[bytes]]:
        words = vocabulary(ranks)
        ids = words.encode([t or "" for t in columns[0].to_pylist()])
        return [ids, [words.ends(one).astype("<u4").tobytes() for one in ids]]

    return _in_parts(docs, [text], ["ids", "ends"], encode)


def decode_tokens(tokens: DataFrame, ranks: str) -> DataFrame:
    """The rows with ``ids`` and ``ends`` replaced by the bytes they stand for (``decoded``)."""
    def decode(columns: list[pa.Array]) -> list[list[bytes]]:
        words = vocabulary(ranks)
        return [[words.decode(ids, np.frombuffer(ends, "<u4").astype(np.int64)) for ids, ends in zip(*(c.to_pylist() for c in columns))]]

    return _in_parts(tokens, ["ids", "ends"], ["decoded"], decode)
