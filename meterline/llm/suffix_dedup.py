"""Remove passages that occur more than once in a corpus, to the byte.

Every byte covered by a string of ``length`` bytes that also starts anywhere else
is removed.  Strings to compare are found in three steps:

1. Each window of ``length`` bytes has a smallest hashed 16-byte piece, its anchor.
   Equal windows have equal anchors at the same distance.  Neighbouring windows
   with the same anchor, at most ``SPAN`` of them, form a stretch; all of them share
   their middle, the core.
2. Stretches whose core occurs only once have no repeated window.  The cores that
   occur again are marked in a bit map of bounded size; a core marked by chance is
   only compared in vain.
3. A stretch is written as a short string: the bytes before the core, the core as
   one symbol, the bytes after it.  A window is repeated exactly if the suffix that
   starts there shares ``SPAN`` symbols with its neighbour in the sorted suffixes of
   the strings with such a core.

Copies of a string are sorted once.  Where very many different strings have one core,
their windows are instead counted one by one, by a hash that Spark deals out.

The sorted suffixes of many strings are built column by column: each round puts one
more symbol in front of every string, finds where the new suffixes belong from where
the old ones are, and updates the Burrows-Wheeler transform and the common prefixes
in one pass over files in the shared folder.  Memory holds the strings, not their
suffixes.

Odd rows: a null text is empty and stays null; texts shorter than ``length`` stay as
they are.  Copies of a text, repeated rows included, are passages that occur again,
so all of them go.  An empty table gives an empty result.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.common import shared_uri, stored
from meterline.session import open_folder

ANCHOR = 16
#: Windows in a stretch; a window is this many symbols of the stretch's string.
SPAN = 48
#: The bit map has 32 bits or more for each repeated core, but never more than this (32 MB).
MOST_BITS = 2 ** 28
#: Strings sorted together; with more different ones than this at one core, windows are counted instead.
STRINGS = 4000
#: Suffixes read and written at once.
BLOCK = 1 << 19
#: A suffix: its first symbol and the place of the rest, the symbol before it, its
#: string, its length, and what it has in common with the suffix before it.
SUFFIX = np.dtype([("order", "<i8"), ("before", "<i4"), ("string", "<i4"), ("size", "<i2"), ("common", "<i2")])


def stretches(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows (first window, last window, core start, core end) that cover all
    windows, and a hash of each core: the sum of the hashes of its 16-byte pieces."""
    count = len(data) - length + 1
    if count < 1:
        return np.empty((0, 4), np.int64), np.empty(0, np.uint64)
    pieces = len(data) - ANCHOR + 1
    padded = data + bytes(8)
    eight = np.empty(pieces + 8, np.uint64)
    for k in range(8):
        part = np.frombuffer(padded, "<u8", (len(padded) - k) // 8, k)
        eight[k::8] = part[:len(eight[k::8])]
    mixed = eight[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ (eight[8:] * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(7))
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (mixed >> np.uint64(31) << np.uint64(31)) | np.arange(pieces, dtype=np.uint64)
    width = length - ANCHOR + 1  # smallest key of each window, from running minima within blocks
    blocks = np.full(-(-pieces // width) * width, np.iinfo(np.uint64).max)
    blocks[:pieces] = keys
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    anchor = (np.minimum(ahead[:count], behind[width - 1:width - 1 + count]) & np.uint64(2 ** 31 - 1)).astype(np.int64)
    turn = (anchor - np.arange(count)) // SPAN
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (turn[1:] != turn[:-1])])
    core = anchor[first] - turn[first] * SPAN
    end = core - SPAN + 1 + length
    sums = np.cumsum(mixed)
    return (np.column_stack([first, np.r_[first[1:], count] - 1, core, end]), sums[end - ANCHOR] - sums[core])


def _common(symbols: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Symbols (at most SPAN) that pairs of suffixes have in common."""
    shared, open_ = np.zeros(len(a), np.int16), np.arange(len(a))
    wide = symbols.shape[1]
    for step in range(0, SPAN, 8):
        x, y = ((wide - s["size"][open_].astype(np.int64))[:, None] + np.arange(step, step + 8) for s in (a, b))
        inside = (x < wide) & (y < wide)
        same = inside & (symbols[a["string"][open_][:, None], x.clip(max=wide - 1)]
                         == symbols[b["string"][open_][:, None], y.clip(max=wide - 1)])
        run = np.logical_and.accumulate(same, axis=1).sum(axis=1)
        shared[open_] += run.astype(np.int16)
        open_ = open_[run == 8]
        if not len(open_):
            break
    return shared


class SuffixFiles:
    """The sorted suffixes of a set of strings, in files that are read and written in order."""

    def __init__(self, uri: str, name: str):
        self.system, path = open_folder(uri)
        self.path, self.turn = f"{path}/{name}", 0

    def blocks(self) -> Iterator[np.ndarray]:
        if self.turn:
            with self.system.open_input_stream(f"{self.path}-{self.turn}", compression=None) as source:
                while data := source.read(BLOCK * SUFFIX.itemsize):
                    yield np.frombuffer(data, SUFFIX)

    def insert(self, new: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Merge new suffixes, sorted by ``order``; returns their places."""
        places, seen = [], 0
        read = self.blocks()
        held = [block for _, block in zip(range(1), read)]  # a single block is not read again
        if held and len(held[0]) == BLOCK:
            read, held = itertools.chain(held, read), []
        for block in held or read:  # where they go
            upto = np.searchsorted(new["order"], block["order"][-1]) if len(block) else 0
            start = sum(map(len, places))
            places.append(seen + np.searchsorted(block["order"], new["order"][start:upto], "right"))
            seen += len(block)
        start = sum(map(len, places))
        places = np.concatenate([*places, np.full(len(new) - start, seen)]).astype(np.int64)

        def moved(order: np.ndarray) -> np.ndarray:
            """``order`` with the place of the rest as it is after the merge."""
            rest = order & 0xFFFFFFFF
            return order + np.where(rest > 0, np.searchsorted(places, rest - 1, "right"), 0)

        last, seen, start = None, 0, 0
        with self.system.open_output_stream(f"{self.path}-{self.turn + 1}", compression=None) as out:
            for block in itertools.chain(held or self.blocks(), [None]):
                upto = len(new) if block is None else np.searchsorted(places, seen + len(block))
                old = np.empty(0, SUFFIX) if block is None else block
                merged = np.insert(old, places[start:upto] - seen, new[start:upto])
                fresh = np.insert(np.zeros(len(old), bool), places[start:upto] - seen, True)
                if not len(merged):
                    continue
                merged["order"] = moved(merged["order"])
                before = np.concatenate([merged[:1] if last is None else last[0], merged[:-1]])
                touched = np.flatnonzero(fresh | np.r_[False if last is None else last[1], fresh[:-1]])
                merged["common"][touched] = _common(symbols, before[touched], merged[touched])
                if last is None:
                    merged["common"][0] = 0
                out.write(merged.tobytes())
                last = merged[-1:].copy(), fresh[-1]
                seen, start = seen + len(old), upto
        self.drop()
        self.turn += 1
        return places + np.arange(len(new))

    def drop(self) -> None:
        if self.turn:
            self.system.delete_file(f"{self.path}-{self.turn}")


def repeated_suffixes(strings: list[np.ndarray], uri: str, name: str) -> np.ndarray:
    """For each string, at which of its symbols a suffix starts that shares SPAN
    symbols with another; strings are aligned at their ends."""
    sizes = np.array([len(s) for s in strings])
    wide = int(sizes.max())
    symbols = np.full((len(strings), wide), -1, np.int32)
    for row, s in zip(symbols, strings):
        row[wide - len(s):] = s
    files, rest = SuffixFiles(uri, name), np.zeros(len(strings), np.int64)
    for size in range(1, wide + 1):
        active = np.flatnonzero(sizes >= size)
        new = np.zeros(len(active), SUFFIX)
        new["string"], new["size"] = active, size
        new["order"] = symbols[active, wide - size].astype(np.int64) << 32 | rest[active]
        new["before"] = symbols[active, wide - size - 1] if size < wide else -1
        new = new[np.argsort(new["order"], kind="stable")]
        placed = files.insert(new, symbols)
        rest[new["string"]] = placed + 1
    found, last = np.zeros((len(strings), wide), bool), None
    for block in files.blocks():
        block = block if last is None else np.concatenate([last, block])
        hit = np.flatnonzero(block["common"][1:] >= SPAN) + 1
        for k in (hit, hit - 1):
            found[block["string"][k], wide - block["size"][k].astype(np.int64)] = True
        last = block[-1:]
    files.drop()
    return found


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.r_[0, flags.astype(np.int8), 0]))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def counted_windows(strings: DataFrame) -> DataFrame:
    """The repeated windows of strings (``string``, ``core``, ``left``, ``right`` and
    their ``count``), found by counting the hash of every window: ``string`` and ``spans``."""
    windows = strings.withColumn("k", F.explode(F.expr(f"sequence(0L, length(left) + length(right) + 1L - {SPAN})")))
    before = F.expr("substring(left, cast(k as int) + 1)")
    after = F.expr(f"substring(right, 1, cast({SPAN - 1} - length(left) + k as int))")
    window = F.unhex(F.md5(F.concat("core", F.chr(F.length(before)).cast("binary"), before, after)))
    windows = windows.select("string", "k", "count", window.alias("window"))
    again = windows.groupBy("window").agg(F.sum("count").alias("n")).where("n > 1").select("window")
    return windows.select("string", "k", "window").join(again, "window", "left_semi").groupBy("string").agg(
        F.collect_set(F.struct(F.col("k").alias("a"), (F.col("k") + 1).alias("b"))).alias("spans"))


def bit_map(keys: DataFrame) -> np.ndarray:
    """A table of bits in which each ``key`` is marked; few others are, unless there are very many."""
    bits = min(MOST_BITS, max(2 ** 16, 1 << (32 * keys.count()).bit_length()))
    spot = F.col("key").bitwiseAND(F.lit(bits - 1))
    words = keys.groupBy(F.shiftright(spot, 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(key & 31 as int))")).alias("bits")).toArrow()
    table = np.zeros(bits // 32, np.uint32)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return table


def marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the keys (unsigned) are marked."""
    spot = keys & np.uint64(32 * len(table) - 1)
    return (table[spot >> np.uint64(5)] >> (spot & np.uint64(31)).astype(np.uint32) & 1) == 1


def repeated_windows(docs: DataFrame, text: str = "text", length: int = 400) -> DataFrame:
    """For each text with repeated windows its two hashes and ``spans``, the byte
    ranges to remove (they may touch or overlap)."""
    spark = docs.sparkSession
    texts = docs.select(*text_keys(text), F.col(text).cast("binary").alias("data")).where(F.length("data") >= length)

    def cores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                found = [stretches(data, length)[1] for data in batch["data"].iloc[first:first + 500]]
                yield pd.DataFrame({"core": np.concatenate(found).view(np.int64)})

    again = stored(texts.select("data").mapInPandas(cores, "core long").groupBy("core").count().where("count > 1")
                   .select(F.col("core").alias("key")), "cores")
    known = spark.sparkContext.broadcast(bit_map(again))

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        exact = xxhash.xxh3_128_digest
        for batch in batches:
            for first in range(0, len(batch), 200):
                rows, some = [], batch.iloc[first:first + 200]
                for k1, k2, data in zip(some["k1"], some["k2"], some["data"]):
                    places, found = stretches(data, length)
                    for a, b, c, d in places[marked(known.value, found)].tolist():
                        core, left, right = exact(data[c:d]), data[a:c], data[d:b + length]
                        rows.append((k1, k2, a, exact(core + bytes([len(left)]) + left + right), core, left, right))
                if rows:
                    yield pd.DataFrame(rows, columns=["k1", "k2", "at", "string", "core", "left", "right"])

    found = stored(texts.mapInPandas(
        candidates, "k1 long, k2 long, at long, string binary, core binary, left binary, right binary"), "stretches")
    folder = shared_uri(spark, "suffixes")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number, waiting = TaskContext.get(), 0, []

        def settled(rows: pd.DataFrame) -> pd.DataFrame:
            windows = rows["left"].str.len().to_numpy() + rows["right"].str.len().to_numpy() + 2 - SPAN
            spans = [[(0, int(w))] if n > 1 else [] for w, n in zip(windows, rows["count"])]
            group, sizes = np.unique(rows["core"].to_numpy(), return_inverse=True, return_counts=True)[1:]
            alike = np.flatnonzero(sizes[group] > 1)  # a string alone with its core has nothing to compare
            if (rows["count"].to_numpy()[alike] == 1).any():
                strings = [np.concatenate([np.frombuffer(x, np.uint8).astype(np.int32), [256 + g], np.frombuffer(y, np.uint8)])
                           for x, y, g in zip(rows["left"].iloc[alike], rows["right"].iloc[alike], group[alike])]
                flags = repeated_suffixes(strings, folder, f"{task.partitionId()}-{task.taskAttemptId()}-{number}")
                for k, s, row in zip(alike, strings, flags):
                    if not spans[k]:
                        spans[k] = _runs(row[len(row) - len(s):])
            return pd.DataFrame({"string": rows["string"], "spans": [[{"a": a, "b": b} for a, b in s] for s in spans]})

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= STRINGS:
                rows = pd.concat(waiting, ignore_index=True)
                open_ = rows["core"] == rows["core"].iloc[-1]  # more of these may follow
                if not open_.all():
                    yield settled(rows[~open_].reset_index(drop=True))
                    number += 1
                waiting = [rows[open_]]
        if waiting and len(rows := pd.concat(waiting, ignore_index=True)):
            yield settled(rows)

    strings = stored(found.groupBy("string", "core", "left", "right").count(), "strings")
    crowded = stored(strings.groupBy("core").count().where(F.col("count") > STRINGS).select("core"), "crowded")
    some_crowded = not crowded.isEmpty()
    few = strings.join(crowded, "core", "left_anti") if some_crowded else strings
    spans = few.repartition("core").sortWithinPartitions("core").mapInPandas(
        compare, "string binary, spans array<struct<a:long,b:long>>").where(F.size("spans") > 0)
    if some_crowded:
        spans = spans.unionByName(counted_windows(strings.join(crowded, "core", "left_semi")))
    covered = F.transform("spans", lambda s: F.struct((F.col("at") + s["a"]).alias("a"), (F.col("at") + s["b"] - 1 + length).alias("b")))
    return (found.select("k1", "k2", "at", "string").distinct().join(spans, "string")
            .groupBy("k1", "k2").agg(F.flatten(F.collect_list(covered)).alias("spans")))


def text_keys(text: str) -> list:
    return [F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(1), text).alias("k2")]


def kept_bytes(data: bytes, spans: list) -> tuple[bytes, int]:
    """The bytes outside the spans, and the number of runs removed."""
    parts, at, runs, end = [], 0, 0, -1
    for a, b in sorted((s["a"], s["b"]) for s in spans):
        if a > end:
            parts.append(data[max(end, 0):a])
            runs += 1
        end = max(end, b)
    return b"".join([*parts, data[max(end, 0):]]), runs


def without_repeats(docs: DataFrame, text: str = "text", length: int = 400) -> DataFrame:
    """The columns of ``docs``, and ``kept`` (the remaining bytes; cuts may split a
    character) with ``n_spans``, the number of runs removed."""
    spans = stored(repeated_windows(docs, text, length), "repeats")

    @F.pandas_udf("kept binary, n_spans long")
    def cut(data: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([kept_bytes(d, r) for d, r in zip(data, ranges)], columns=["kept", "n_spans"])

    table = docs.sparkSession.sparkContext.broadcast(bit_map(spans.select(F.col("k1").alias("key"))))

    @F.pandas_udf("boolean")
    def may_repeat(keys: pd.Series) -> pd.Series:
        return pd.Series(marked(table.value, keys.to_numpy().view(np.uint64)))

    k1, k2 = text_keys(text)
    columns = [c for c in docs.columns if c not in ("kept", "n_spans")]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in columns]).alias("row"), k1, k2,
                       F.col(text).cast("binary").alias("data"))
    whole = F.struct(F.col("data").alias("kept"), F.lit(0).cast("long").alias("n_spans"))
    others = rows.where(~may_repeat("k1")).select("row", whole.alias("cut"))  # these need not meet the spans
    joined = rows.where(may_repeat("k1")).join(spans, ["k1", "k2"], "left")
    cut_ = F.when(F.col("spans").isNull(), whole).otherwise(cut(F.coalesce("data", F.lit(b"")), F.coalesce("spans", F.array())))
    return joined.select("row", cut_.alias("cut")).union(others).select(*[F.col(f"row.`{c}`") for c in columns], "cut.kept", "cut.n_spans")
