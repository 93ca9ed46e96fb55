"""Rank all documents of a corpus for each of a set of questions, by the words they share.

A document's score for a question sums, over the question's terms, the weight of the
term (rare ones count more) times its impact in the document (frequent terms count
more, long documents less).  All scores are whole numbers, so ranks are exact.

The documents are read once and reduced to the terms that some question has.  They
are then taken in tiles: a tile of documents by a tile of the questions' vocabulary
is a dense matrix of impacts, which one matrix product turns into scores for all
questions.  Products run in double precision; weights are split into digits so
small that every partial sum stays below 2^53, where doubles are exact, and the
digits are put together again in 64-bit integers.  Each task keeps only the best
documents of every question, with equal scores in order of their ids.

Odd rows: null or empty texts have no terms, so such documents are never found and such
questions find nothing.  Documents that share an id are ranked each by itself, a null
id after all others.  Repeated questions (same id and text) are answered once; those
that share an id but not the text have a list of their own each.
Other columns play no part.  An empty table on either side gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.common import stored

#: Separators (ASCII without letters and digits) become blanks, A-Z small letters; other bytes stay.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: Documents and terms in a tile (32 MB of doubles).
TILE = 4096, 1024
#: Impacts are below this.
IMPACT = 10 ** 6
#: Bytes of questions that are answered in one pass over the corpus; their vocabulary goes to every task.
QUESTION_BYTES = 16 << 20


def terms(text: str | None) -> list[bytes]:
    """The runs of letters and digits in a text, non-ASCII characters included; A-Z in lower case."""
    return (text or "").encode().translate(TERM_BYTES).split()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int], id: str, text: str) -> DataFrame:
    """For each document with a term: ``id``, how many terms it has (``n``), and the
    ``terms`` of the vocabulary in it with their ``counts``."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            for first in range(0, len(batch), 1000):
                some = batch.slice(first, 1000)
                sizes, found = [], []
                for text_ in some["text"]:
                    own = terms(text_.as_py())
                    sizes.append(len(own))
                    inside = Counter(map(number, own))
                    inside.pop(None, None)
                    found.append(inside)
                yield pa.record_batch([some["id"], pa.array(sizes, pa.int64()),
                                       pa.array([list(f) for f in found], pa.list_(pa.int32())),
                                       pa.array([list(f.values()) for f in found], pa.list_(pa.int64()))],
                                      names=["id", "n", "terms", "counts"])

    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return stored(rows.mapInArrow(count, f"id {kind}, n long, terms array<int>, counts array<long>").where("n > 0"), "term-counts")


def digits(weights: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Matrices of digits with their factors, which sum up to ``weights``.  A column's
    digits times any impacts add up to less than 2^53."""
    base = 2 ** 53 // (IMPACT * len(weights))
    parts, factor = [], 1
    while weights.any():
        parts.append((factor, (weights % base).astype(np.float64)))
        weights, factor = weights // base, factor * base
    return parts


def tile_scores(documents: pa.RecordBatch, weights: list[list[tuple[int, np.ndarray]]], width: int,
                corpus: tuple[int, int], questions: int) -> np.ndarray:
    """The score of each document (row) for each question (column); ``weights`` has a
    tile for each ``width`` terms."""
    count, total = corpus
    lengths = np.array([25 + 75 * n * count // total for n in documents["n"].to_pylist()], np.int64)
    listed = documents["terms"]
    row = np.repeat(np.arange(len(documents)), pc.list_value_length(listed).to_numpy(zero_copy_only=False))
    term = listed.flatten().to_numpy(zero_copy_only=False)
    times = documents["counts"].flatten().to_numpy(zero_copy_only=False)
    impact = 10 ** 9 * times // (1000 * times + 8 * lengths[row])
    scores = np.zeros((len(documents), questions), np.int64)
    for tile, parts in enumerate(weights):
        inside = np.flatnonzero(term // width == tile)
        if len(inside) and parts:
            dense = np.zeros((len(documents), len(parts[0][1])))
            dense[row[inside], term[inside] % width] = impact[inside]
            for factor, part in parts:
                scores += (dense @ part).astype(np.int64) * factor
    return scores


def _best(found: pa.Table, most: int) -> pa.Table:
    """The best documents of each question, equal scores by ascending id, null ids last."""
    order = pc.sort_indices(found, [("question", "ascending"), ("score", "descending"), ("id", "ascending")])
    found = found.take(order)
    question = found["question"].to_numpy()
    place = np.arange(len(question)) - np.searchsorted(question, question)
    return found.filter(pa.array(place < most))


def _answers(docs: DataFrame, questions: DataFrame, id: str, text: str, most: int, tile: tuple[int, int]) -> DataFrame:
    """The best documents for questions that are few enough to be held by every task."""
    asked = questions.toArrow()
    counted = [Counter(terms(t)) for t in asked["question_text"].to_pylist()]
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*counted)))}
    documents = count_terms(docs, vocabulary, id, text)
    corpus = documents.agg(F.count("*"), F.sum("n")).first()
    holding = documents.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    frequency = np.zeros(len(vocabulary))
    frequency[holding["term"].to_numpy()] = holding["count"].to_numpy()
    worth = np.floor(1000 * np.log((2 * corpus[0] + 2) / (2 * frequency + 1))).astype(np.int64)
    height, width = tile
    tiles = [np.zeros((width, len(counted)), np.int64) for _ in range(0, len(vocabulary), width)]
    for question, own in enumerate(counted):
        for term, times in own.items():
            number = vocabulary[term]
            tiles[number // width][number % width, question] = times * worth[number]
    weights = docs.sparkSession.sparkContext.broadcast([digits(t) for t in tiles])
    total = (corpus[0], corpus[1])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            for first in range(0, len(batch), height):
                some = batch.slice(first, height)
                some = some.take(pc.array_sort_indices(some["id"]))  # so that the first of equals has the smallest id
                scores = tile_scores(some, weights.value, width, total, len(counted))
                rows = np.argsort(-scores, axis=0, kind="stable")[:most]
                values = np.take_along_axis(scores, rows, axis=0)
                place, question = np.nonzero(values > 0)
                found = pa.table({"question": pa.array(question, pa.int32()), "id": some["id"].take(pa.array(rows[place, question])),
                                  "score": pa.array(values[place, question])})
                best = _best(found if best is None else pa.concat_tables([best, found]), most)
        if best is not None:
            yield from best.combine_chunks().to_batches()

    kind = docs.schema[id].dataType.simpleString()
    found = documents.mapInArrow(search, f"question int, id {kind}, score long")
    order = Window.partitionBy("question").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    numbered = docs.sparkSession.createDataFrame(
        asked.select(["question_id"]).append_column("question", pa.array(range(len(asked)), pa.int32())))
    return ranked.join(F.broadcast(numbered), "question").select("question_id", "rank", "id", "score")


def best_documents(docs: DataFrame, questions: DataFrame, most: int = 10, id: str = "doc_id", text: str = "text",
                   question_id: str = "item_id", question_text: str = "text", tile: tuple[int, int] = TILE) -> DataFrame:
    """The ``most`` best documents of each question with a score above 0: ``question_id``,
    ``rank`` (from 1), ``id`` and ``score``.

    Questions of more than QUESTION_BYTES are answered in blocks, each with a pass over the corpus."""
    asked = stored(questions.select(F.col(question_id).alias("question_id"), F.col(question_text).alias("question_text"))
                   .where(F.length("question_text") > 0).distinct(), "questions")
    size = asked.agg(F.sum(F.octet_length("question_text"))).first()[0] or 0
    blocks = -(-size // QUESTION_BYTES) or 1
    own = F.pmod(F.xxhash64("question_text"), F.lit(blocks))
    return reduce(DataFrame.union, [_answers(docs, asked.where(own == k), id, text, most, tile) for k in range(blocks)])
