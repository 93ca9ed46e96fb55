"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit for each of the 64 hash bits that is set in
over half of its word shingles.  Documents whose fingerprints differ in few bits
are near copies; chains of such links make a group.

Pairs are found by meeting in the middle.  Every fingerprint emits all variants
of itself within half the allowed distance, and fingerprints that share a variant
are close.  For an odd distance of 2k+1 the halves are k and k+1: such a pair has
one fingerprint with an even number of set bits, and only that one emits variants
with k+1 flips, and of these only the ones whose flips lie in one half of the
word, since of 2k+1 differing bits k+1 always do.  So no pair is missed.

Odd rows: a null or blank text has fingerprint zero and links like any other; a
text with fewer words than a shingle is one shingle.  Repeated rows fall in one
group.  Null ids are never the smallest id of a group unless it has no other.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.common import stored
from meterline.llm.components import connected_components

SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Variants compared at once in a task; larger groups take several passes.
BLOCK = 4_000_000
#: Keys with more variants than this are lengthened.
CROWDED = 16_000_000
#: Bits of the longest keys.  So few fingerprints have a variant with such a key that they are never too many.
LONGEST_KEY = 60


def fingerprint_of(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a UTF-8 text, as a signed integer."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [0, *accumulate(len(w) + 1 for w in words)]
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b - 1], SEED) for a, b in zip(ends, ends[size:])), np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 65_536):
        part = hashes[k:k + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of a text column, as a long."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")
    return fingerprints(text.cast("binary"))


def _flips(bits: range, count: int) -> list[int]:
    return [sum(1 << b for b in chosen) for chosen in combinations(bits, count)]


def ball(distance: int) -> tuple[list[int], list[int]]:
    """Flips that every fingerprint emits, and those that only even ones add."""
    near = [m for k in range(distance // 2 + 1) for m in _flips(range(64), k)]
    far = [m for half in (range(32), range(32, 64)) for m in _flips(half, distance // 2 + 1)] if distance % 2 else []
    return near, far


def _forest(links: np.ndarray) -> np.ndarray:
    """Pairs (smallest linked fingerprint, other) with the components of ``links``."""
    nodes, ends = np.unique(links, return_inverse=True)
    ends = ends.reshape(links.shape)
    label = np.arange(len(nodes))
    while True:
        lowest = np.minimum(label[ends[:, 0]], label[ends[:, 1]])
        new = label.copy()
        np.minimum.at(new, ends[:, 0], lowest)
        np.minimum.at(new, ends[:, 1], lowest)
        new = new[new]
        if (new == label).all():
            others = label != np.arange(len(nodes))
            return np.column_stack([nodes[label[others]], nodes[others]])
        label = new


def _links(prints: np.ndarray, flipped: np.ndarray, flips: dict[int, tuple[np.ndarray, np.ndarray]],
           distance: int) -> np.ndarray:
    """Links among fingerprints that may share a variant.

    ``flipped`` tells which key bits are flipped in the variants to emit, and
    ``flips`` gives the near and the far flips for each such value.
    """
    odd = np.bitwise_count(prints) % 2 == 1
    groups, size = [], 0
    for value in np.unique(flipped):
        near, far = flips[int(value)]
        for mine, masks, close in ((flipped == value, near, True), ((flipped == value) & ~odd, far, False)):
            if len(masks) and mine.any():
                groups.append((prints[mine], masks, close))
                size += len(masks) * int(mine.sum())
    found, passes = [], 1 + size // BLOCK
    for turn in range(passes):
        parts = []
        for members, masks, close in groups:
            for k in range(0, len(members), max(1, BLOCK // len(masks))):
                some = members[k:k + max(1, BLOCK // len(masks))]
                variants = (some[:, None] ^ masks[None, :]).ravel()
                owners = np.repeat(some, len(masks))
                if passes > 1:
                    mine = variants * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
                    mine = mine % np.uint64(passes) == turn
                    variants, owners = variants[mine], owners[mine]
                parts.append((variants, owners, np.full(len(variants), not close)))
        variants, owners, far = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(variants, kind="stable")
        variants = variants[order]
        first = np.flatnonzero(np.r_[True, variants[1:] != variants[:-1]])
        sizes = np.diff(np.r_[first, len(variants)])
        shared = np.repeat(sizes > 1, sizes)  # most variants have one owner
        order, run = order[shared], np.repeat(np.arange(len(first)), sizes)[shared]
        owners, far = owners[order], far[order]
        order = np.lexsort((owners, far, run))
        owners, far, run = owners[order], far[order], run[order]
        start = np.flatnonzero(np.r_[True, run[1:] != run[:-1]]) if len(run) else np.array([], int)
        hub = np.repeat(start, np.diff(np.r_[start, len(run)]))
        pairs = np.column_stack([owners[hub], owners])
        pairs = np.unique(pairs[(pairs[:, 0] != pairs[:, 1]) & ~far[hub]], axis=0)
        found.append(pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= distance])
    return _forest(np.concatenate(found))


def key_flips(distance: int, bits: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """What variants can flip in a key of the lowest ``bits`` bits, each with its near and its far flips."""
    flips: dict[int, tuple[list[int], list[int]]] = {}
    for far, masks in enumerate(ball(distance)):
        for mask in masks:
            flips.setdefault(mask & ((1 << bits) - 1), ([], []))[far].append(mask)
    return {value: tuple(np.array(masks, np.uint64) for masks in both) for value, both in flips.items()}


def with_keys(rows: DataFrame, distance: int, before: int, bits: int) -> DataFrame:
    """Send fingerprints to the keys of ``bits`` bits that their variants have.

    ``rows`` has ``fp`` and its shorter ``key`` of ``before`` bits.  Returns ``fp`` with
    every longer ``key`` that goes on from it, and the number of ``variants`` there."""
    low = lambda count: F.lit((1 << count) - 1)
    # a row for each flip of a key: never more than there are flips in the ball
    longer = [(value & ((1 << before) - 1), value, len(near), len(far)) for value, (near, far) in key_flips(distance, bits).items()]
    flips = rows.sparkSession.createDataFrame(longer, "shorter long, flipped long, near long, far long")
    even = F.bit_count("fp") % 2 == 0
    return rows.join(F.broadcast(flips), F.col("fp").bitwiseAND(low(before)).bitwiseXOR(F.col("key")) == F.col("shorter")).where(
        even | (F.col("near") > 0)).select(
        "fp", F.col("fp").bitwiseAND(low(bits)).bitwiseXOR(F.col("flipped")).alias("key"),
        (F.col("near") + F.when(even, F.col("far")).otherwise(0)).alias("variants"))


def links_by_key(keyed: DataFrame, distance: int, bits: int) -> DataFrame:
    """Links ``a``, ``b`` among the fingerprints that share a key of ``bits`` bits."""
    flips = key_flips(distance, bits)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        fp = rows["fp"].to_numpy().view(np.uint64)
        flipped = rows["key"].to_numpy().view(np.uint64) ^ (fp & np.uint64((1 << bits) - 1))
        return pd.DataFrame(_links(fp, flipped, flips, distance).view(np.int64), columns=["a", "b"])

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried: list[pd.DataFrame] = []  # rows of the last key, which may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            last = batch["key"] == batch["key"].iloc[-1]
            if carried and carried[0]["key"].iloc[0] == batch["key"].iloc[-1]:
                carried.append(batch)
                continue
            if carried or not last.all():
                yield linked(pd.concat([*carried, batch[~last]]))
            carried = [batch[last]]
        if carried:
            yield linked(pd.concat(carried))

    return keyed.select("key", "fp").repartition("key").sortWithinPartitions("key").mapInPandas(find, "a long, b long")


def close_groups(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Groups of fingerprints linked by chains of at most ``distance`` differing bits.

    ``prints`` has one column of distinct fingerprints.  Returns ``node`` and
    ``component`` as ``connected_components`` does.

    Variants meet by some of their bits, the key: a fingerprint goes once to
    every key that its variants have, and the tasks there list the variants.
    More fingerprints get longer keys, so groups keep their size.  Where very many
    fingerprints agree in a key, only they get a longer one, until they are spread.
    """
    variants = prints.count() * sum(len(masks) for masks in ball(distance))
    before, bits = 0, min(30, max(10, (variants // 1_000_000).bit_length()))
    rows, links = prints.toDF("fp").withColumn("key", F.lit(0).cast("long")), None
    while True:
        keyed = with_keys(rows, distance, before, bits)
        crowded = None
        if bits < LONGEST_KEY:
            sizes = keyed.groupBy("key").agg(F.sum("variants").alias("variants"))
            crowded = stored(sizes.where(F.col("variants") > CROWDED).select("key"), "crowded-keys")
            crowded = None if crowded.isEmpty() else crowded
        found = links_by_key(keyed if crowded is None else keyed.join(crowded, "key", "left_anti"), distance, bits)
        links = found if links is None else links.unionAll(found)
        if crowded is None:
            return connected_components(links)
        rows = keyed.join(crowded, "key", "left_semi").select("fp", "key")
        before, bits = bits, min(bits + 10, LONGEST_KEY)


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """For every row its id, ``fingerprint`` and ``component_id``, the smallest id of its group."""
    prints = stored(docs.select(F.col(id).alias("id"), fingerprint(F.col(text), shingle).alias("fingerprint")), "prints")
    groups = group_ids(prints, distance)
    return prints.join(groups, "fingerprint", "left").select(F.col("id").alias(id), "fingerprint", "component_id")


def group_ids(prints: DataFrame, distance: int) -> DataFrame:
    """``component_id`` for every distinct fingerprint of rows (id, fingerprint)."""
    smallest = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-prints")
    groups = close_groups(smallest.select("fingerprint"), distance)
    joined = smallest.join(groups, smallest["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "id", F.coalesce("component", "fingerprint").alias("component"))
    ids = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    return joined.join(ids, "component").select("fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3,
                     distance: int = 3) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the row with the
    smallest id stays, and one row if several share it."""
    rows = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                              F.col(id).alias("id"), fingerprint(F.col(text), shingle).alias("fingerprint")), "printed")
    place = [F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("index")]
    placed = rows.select("id", "fingerprint", *place)
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "file", "index"))
    smallest = stored(placed.groupBy("fingerprint").agg(first.alias("first")), "distinct-prints")
    groups = close_groups(smallest.select("fingerprint"), distance)
    kept = (smallest.join(groups, smallest["fingerprint"] == groups["node"], "left")
            .groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first").alias("first")).select("first.file", "first.index"))
    return rows.select("row", *place).join(kept, ["file", "index"], "left_semi").select("row.*")
