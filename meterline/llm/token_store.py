"""Token ids of documents in binary shards, with constant-time access by document id.

Documents are sorted by id over all shards.  A shard file holds the raw ids, then
the document ids, where each document ends, and a fixed-size footer.  The index is
a minimal perfect hash: each of its files maps the ids of one hash class to places
without storing them, through levels of bit arrays in which every id finds a bit
of its own.  Each place keeps a fingerprint, so ids that were never stored are not
found.

Odd rows: a null or empty text is the end id alone.  A null id is filed under the
smallest 64-bit integer and comes back as null.  Repeated ids lie next to each
other, and a lookup gives all their documents.  An empty table makes no files.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.common import shared_uri, stored
from meterline.session import open_folder
from meterline.llm.token_ids import encoder

NO_ID = -(2 ** 63)
MAGIC = 0x31444B4F54  # TOKD1
#: Document ids in one index file, about; such a file is built and read in memory.
KEYS_PER_INDEX = 50_000
LEVELS = 32


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key (splitmix finaliser)."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class PerfectHash:
    """Gives each of n keys its own number below n."""

    bits: list[np.ndarray]
    rest: np.ndarray  # keys without a bit after the last level, sorted

    def __post_init__(self):
        self.ranks = [np.cumsum(bits) for bits in self.bits]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        bits, left = [], keys
        for level in range(LEVELS):
            if not len(left):
                break
            spots = mixed(left, level) % np.uint64(2 * len(left) + 1)
            taken = np.bincount(spots.astype(np.int64), minlength=2 * len(left) + 1)
            bits.append(taken == 1)
            left = left[taken[spots] != 1]
        return cls(bits, np.sort(left))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; for keys that were not built in, any number or -1."""
        found, before, open_ = np.full(len(keys), -1), 0, np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.bits, self.ranks)):
            spots = (mixed(keys[open_], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[spots]
            found[open_[hit]] = before + ranks[spots[hit]] - 1
            before, open_ = before + int(ranks[-1]), open_[~hit]
        if len(self.rest) and len(open_):
            at = np.searchsorted(self.rest, keys[open_]).clip(max=len(self.rest) - 1)
            hit = self.rest[at] == keys[open_]
            found[open_[hit]] = before + at[hit]
        return found

    def to_bytes(self) -> bytes:
        head = np.array([len(self.bits), len(self.rest), *map(len, self.bits)], "<i8")
        return b"".join([head.tobytes(), self.rest.astype("<i8").tobytes(), *(np.packbits(b).tobytes() for b in self.bits)])

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[PerfectHash, int]:
        """The hash and the number of bytes it took."""
        levels, rest = np.frombuffer(data, "<i8", 2)
        sizes, at = np.frombuffer(data, "<i8", levels, 16), 16 + 8 * int(levels)
        kept, at, bits = np.frombuffer(data, "<i8", rest, at), at + 8 * int(rest), []
        for size in map(int, sizes):
            width = (size + 7) // 8
            bits.append(np.unpackbits(np.frombuffer(data, np.uint8, width, at), count=size).astype(bool))
            at += width
        return cls(bits, kept), at


#: What the index keeps for each document id.
PLACE = np.dtype([("check", "<u4"), ("shard", "<u4"), ("record", "<u4"), ("records", "<u4")])


@dataclass
class TokenStore:
    folder: str
    shards: DataFrame  # shard, file, start: ids in the shards before it
    indexes: DataFrame  # index, file
    index_count: int


def write_store(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", end_id: int = 2) -> TokenStore:
    """Encode all documents and write shards and index files into the shared folder."""
    folder = shared_uri(docs.sparkSession, "token-store")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, keys, ends, out = encoder(tokenizer), [], [0], None
        width = "<u2" if max(own.tokenizer.get_vocab_size(), end_id + 1) <= 2 ** 16 else "<u4"
        task = TaskContext.get()
        name = f"shard-{task.partitionId()}-{task.taskAttemptId()}.ids"
        system, path = open_folder(folder)
        for batch in batches:
            for key, body in zip(batch["key"], batch["text"]):
                out = out or system.open_output_stream(f"{path}/{name}")
                ids = np.append(np.frombuffer(own.encode(body), "<u4"), end_id)
                out.write(ids.astype(width).tobytes())
                keys.append(key)
                ends.append(ends[-1] + len(ids))
        if out:
            out.write(np.array(keys, "<i8").tobytes() + np.array(ends, "<i8").tobytes()
                      + np.array([len(keys), int(width[-1]), MAGIC], "<i8").tobytes())
            out.close()
            first = np.flatnonzero(np.r_[True, np.diff(keys) != 0])
            yield pd.DataFrame({"key": np.array(keys)[first], "shard": task.partitionId(), "file": name, "record": first,
                                "records": np.diff(np.r_[first, len(keys)]), "ids": np.diff(np.array(ends)[np.r_[first, len(keys)]])})

    ordered = docs.select(F.coalesce(F.col(id).cast("long"), F.lit(NO_ID)).alias("key"), F.col(text).alias("text"))
    places = stored(ordered.repartitionByRange("key").sortWithinPartitions("key").mapInPandas(
        write, "key long, shard long, file string, record long, records long, ids long"), "places")
    totals = places.groupBy("shard", "file").agg(F.sum("ids").alias("ids"))  # one row for each shard
    shards = stored(totals.select("shard", "file", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("start")), "shards")
    count = max(1, places.count() // KEYS_PER_INDEX)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches) if (batches := list(batches)) else pd.DataFrame({"index": []})
        system, path = open_folder(folder)
        for index, own in rows.groupby("index"):
            keys = own["key"].to_numpy()
            hashed = PerfectHash.build(keys)
            table = np.zeros(len(keys), PLACE)
            at = hashed.numbers(keys)
            table["check"][at] = mixed(keys, LEVELS) >> np.uint64(32)
            for column in ("shard", "record", "records"):
                table[column][at] = own[column].to_numpy()
            name = f"index-{index}-{TaskContext.get().taskAttemptId()}.mph"
            with system.open_output_stream(f"{path}/{name}") as out:
                out.write(hashed.to_bytes() + table.tobytes())
            yield pd.DataFrame({"index": [index], "file": [name]})

    indexes = stored(places.select(_index("key", count), "key", "shard", "record", "records").repartition(count, "index")
                     .mapInPandas(build, "index long, file string"), "indexes")
    return TokenStore(folder, shards, indexes, count)


def _index(key: str, count: int):
    return F.pmod(F.xxhash64(key), F.lit(count)).cast("long").alias("index")


def locate(store: TokenStore, keys: DataFrame) -> DataFrame:
    """Where the documents with the ids in ``keys`` (one column) lie: key, shard, record, records.

    Ids meet their index file by hash class; ids that are not stored give no row."""
    folder = store.folder

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        loaded, name = None, None  # rows come sorted by file
        for batch in batches:
            for file, own in batch.groupby("file"):
                if file != name:
                    with system.open_input_file(f"{path}/{file}") as source:
                        data = source.read()
                    hashed, at = PerfectHash.from_bytes(data)
                    loaded, name = (hashed, np.frombuffer(data, PLACE, offset=at)), file
                hashed, table = loaded
                wanted = own["key"].to_numpy()
                number = hashed.numbers(wanted)
                place = table[number]
                hit = (number >= 0) & (place["check"] == (mixed(wanted, LEVELS) >> np.uint64(32)))
                yield pd.DataFrame({"key": wanted[hit], **{c: place[c][hit].astype(np.int64) for c in ("shard", "record", "records")}})

    wanted = keys.select(F.coalesce(F.col(keys.columns[0]).cast("long"), F.lit(NO_ID)).alias("key")).distinct()
    return (wanted.withColumn("index", _index("key", store.index_count)).join(store.indexes, "index")
            .repartition("file").sortWithinPartitions("file").select("key", "file")
            .mapInPandas(look, "key long, shard long, record long, records long"))


def fetch(store: TokenStore, located: DataFrame) -> DataFrame:
    """The stored documents at the places that ``locate`` gave: id, ``start`` (ids
    before it in the whole store), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    folder = store.folder

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        source, name = None, None
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = []
                for r in batch.iloc[first:first + 500].itertuples():
                    if r.file != name:
                        source, name = system.open_input_file(f"{path}/{r.file}"), r.file
                        source.seek(source.size() - 24)
                        count, width, magic = np.frombuffer(source.read(24), "<i8")
                        assert magic == MAGIC, f"{name} is not a token shard"
                        source.seek(source.size() - 24 - 8 * (2 * int(count) + 1))
                        keys, ends = np.split(np.frombuffer(source.read(8 * (2 * int(count) + 1)), "<i8"), [count])
                    for k in range(r.record, r.record + r.records):
                        source.seek(int(width * ends[k]))
                        ids = np.frombuffer(source.read(int(width * (ends[k + 1] - ends[k]))), f"<u{width}")
                        rows.append((None if keys[k] == NO_ID else int(keys[k]), r.start + int(ends[k]), len(ids), ids.astype("<u4").tobytes()))
                yield pd.DataFrame(rows, columns=["id", "start", "n_tokens", "ids"]).astype({"id": "Int64"})

    return (located.join(store.shards, "shard").repartition(max(1, store.shards.count()), "file").sortWithinPartitions("file", "record")
            .mapInPandas(read, "id long, start long, n_tokens long, ids binary"))
