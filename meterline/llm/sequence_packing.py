"""Pack documents into as few training sequences of a fixed length as possible.

Texts become token ids with an end id; only documents longer than a sequence are
cut.  Which lengths go together is decided on the histogram of piece lengths
alone, which never has more entries than a sequence has tokens: a linear program
over configurations (sets of lengths that fit a sequence) is approximated by
multiplicative weights, where a knapsack program finds the next configurations at
the current prices, and the solution is rounded.  What rounding leaves over is
packed best-fit; only where best-fit alone needs fewer sequences is its plan taken.
Pieces then find their place by their rank among pieces of their length, so no
task ever holds all pieces of a frequent length.

Odd rows: a null or empty text is the end id alone.  Repeated rows and ids are
packed as often as they come.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.common import stored
from meterline.llm.token_ids import encoder

Bins = list[tuple[tuple[int, ...], int]]


def cut_pieces(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text",
               capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The token ids of every document in pieces of at most ``capacity``.

    Returns ``id``, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), and ``part`` and
    ``rank``, which number the pieces of one length within a task's output.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        part, ranks = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = []
                some = batch.iloc[first:first + 500]
                for key, body in zip(some["id"], some["text"]):
                    ids = encode(body) + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at:at + 4 * capacity]
                        length = len(own) // 4
                        rows.append((key, piece, at // 4, length, own, part, ranks[length]))
                        ranks[length] += 1
                yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids", "part", "rank"]).astype({"id": some["id"].dtype})
    kind = docs.schema[id].dataType.simpleString()
    return stored(docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInPandas(
        cut, f"id {kind}, piece int, start long, length long, ids binary, part int, rank long"), "pieces")


def dearest_contents(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For every room up to ``capacity`` the highest total price of lengths that fit
    it together, and the index of one of these lengths (-1: none fits).

    ``lengths`` ascend; a length may be taken several times."""
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        best[room], taken[room] = best[room - 1], taken[room - 1]
        if n := fitting[room]:
            totals = best[room - lengths[:n]] + prices[:n]
            k = totals.argmax()
            if totals[k] > best[room]:
                best[room], taken[room] = totals[k], k
    return best, taken


def solve_configurations(histogram: dict[int, int], capacity: int, steps: int = 100, pull: float = 0.1,
                         near: float = 0.05) -> list[tuple[tuple[int, ...], float]]:
    """Configurations with how often each is used, the most used first.

    A length's price is its size times a weight.  Each step uses the configurations
    within ``near`` of the dearest, one for each length at most, and lowers the
    weight of a length by the share of it that they cover, so lengths not yet
    covered become dearer.  The steps after the first quarter are averaged and
    scaled to the highest lower bound that the prices have given."""
    lengths = np.array(sorted(histogram))
    counts = np.array([histogram[n] for n in lengths], float)
    covered, used, least = np.zeros(len(lengths)), Counter(), 0.0
    for step in range(steps if histogram else 0):
        prices = lengths * np.exp(pull * (covered.min() - covered))
        best, taken = dearest_contents(lengths, prices, capacity)
        least = max(least, counts @ prices / best[capacity])
        first = np.flatnonzero(prices + best[capacity - lengths] >= (1 - near) * best[capacity])
        rows, room = np.arange(len(first)), capacity - lengths[first]
        sets = np.zeros((len(first), len(lengths)))
        sets[rows, first] = 1
        while len(open_ := np.flatnonzero(taken[room] >= 0)):
            k = taken[room[open_]]
            sets[open_, k] += 1
            room[open_] -= lengths[k]
        amounts = counts[first] / sets[rows, first]
        # einsum, because the threads of a matrix product would take many times the processor time
        share = np.einsum("i,ij->j", amounts, sets) / counts
        amounts /= np.where(sets > 0, share, 0).max(axis=1)  # no length is covered more than once
        covered += np.einsum("i,ij->j", amounts, sets) / counts
        if step >= steps // 4:
            for times, amount in zip(sets, amounts):
                k = np.flatnonzero(times)[::-1]
                used[tuple(np.repeat(lengths[k], times[k].astype(int)).tolist())] += amount
    scale = least / (sum(used.values()) or 1)
    return [(contents, amount * scale) for contents, amount in used.most_common()]


def best_fit(histogram: dict[int, int], capacity: int) -> Bins:
    """Best-fit decreasing on counts: equal lengths and equally full bins are handled together."""
    open_: dict[int, Counter] = {}  # room left -> contents -> bins
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = min((r for r in open_ if r >= length), default=capacity)
            bins = open_.setdefault(room, Counter({(): left}) if room == capacity else Counter())
            contents, number = next(iter(bins.items()))
            moved = min(number, left) if room < capacity else max(1, left // (capacity // length))
            bins[contents] -= moved
            if bins[contents] <= 0 or room == capacity:
                del bins[contents]
            if not bins:
                del open_[room]
            open_.setdefault(room - length, Counter())[(*contents, length)] += moved
            left -= moved
    return [(contents, number) for bins in open_.values() for contents, number in bins.items()]


def plan_sequences(histogram: dict[int, int], capacity: int) -> Bins:
    """Which lengths share a sequence, and how many such sequences there are."""
    left, bins, total = Counter(histogram), [], 0.0
    for contents, amount in solve_configurations(histogram, capacity):
        whole, total = int(total), total + amount  # fractions are carried over to the next configuration
        times = Counter(contents)
        number = min([int(total) - whole, *(left[n] // k for n, k in times.items())])
        if number:
            bins.append((contents, number))
            left.subtract({n: k * number for n, k in times.items()})
    return min(bins + best_fit(+left, capacity), best_fit(histogram, capacity), key=lambda plan: sum(number for _, number in plan))


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces; their other columns go along."""
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    offsets = stored(counts.select("part", "length", "n", before.alias("before")), "offsets")
    histogram = {r["length"]: r["n"] for r in offsets.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    slots: dict[int, list[tuple[int, int, int]]] = {}  # length -> first rank, first sequence, offset
    ranks, sequence = Counter(), 0
    for contents, number in plan_sequences(histogram, capacity):
        at = 0
        for length in contents:
            slots.setdefault(length, []).append((ranks[length], sequence, at))
            ranks[length] += number
            at += length
        sequence += number
    table = {length: np.array(rows).T for length, rows in slots.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for n, rows in length.groupby(length).groups.items():
            own = rank.loc[rows].to_numpy()
            first, start, at = table[n]
            k = np.searchsorted(first, own, "right") - 1
            out[length.index.get_indexer(rows)] = np.column_stack([start[k] + own - first[k], at[k]])
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    others = [c for c in pieces.columns if c not in ("part", "rank")]
    return (pieces.join(offsets.drop("n"), ["part", "length"])
            .select(*others, placed("length", F.col("before") + F.col("rank")).alias("place"))
            .select(*others, "place.sequence_id", "place.offset"))
