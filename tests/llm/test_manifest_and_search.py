"""Row proofs, ranked search and byte-level tokens against plain versions of the same rules."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterline.llm import byte_bpe, lexical_search, merkle, queries

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def written(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def hash_tree(nodes):
    """The root, and for each leaf the hashes before and after it in its run, upwards."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, o in zip(paths, own):
            path.append(("".join(nodes[o - o % 16:o]), "".join(nodes[o + 1:o - o % 16 + 16])))
        own, nodes = [o // 16 for o in own], [digest(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def proofs(rows):
    """(id, leaf, subroot, root, proof, folded) of rows (id, source, leaf, received)."""
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, *r[2:])):
        by_source.setdefault(row[1], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [hash_tree([r[2] for r in by_source[s]]) for s in names]
    root, upper = hash_tree([t[0] for t in trees])
    out = []
    for name, (subroot, lower), above in zip(names, trees, upper):
        for (key, _, leaf, folded), path in zip(by_source[name], lower):
            for before, after in path + above:
                folded = digest(before, folded, after)
            out.append((key, leaf, subroot, root, digest(*[a + b for a, b in path + above]), folded))
    return out


def test_every_row_has_its_proof(spark):
    pick = random.Random(5)
    sources = ["hot"] * 9 + [None, "", "é", "z", "a"]
    rows = [(i if i % 50 else None, pick.choice(sources), f"Text {i}" if i % 7 else None) for i in range(1400)]
    rows += [(3, "alone", "x"), (2 ** 62 + 1, "hot", "X"), (7, "hot", "Same"), (7, "hot", "Same"), *[(k, f"s{k:02}", "y") for k in range(20)]]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, text string, position string")
    leaves = docs.select("*", merkle.row_hash(F.col("doc_id"), F.col("text")).alias("leaf"),
                         merkle.row_hash(F.col("doc_id"), F.lower("text")).alias("received"))
    got = [tuple(r) for r in merkle.prove(leaves, "doc_id", "source").collect()]
    want = proofs([(i, s, written(i, t), written(i, t and t.lower())) for i, s, t in rows])
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {r[0] for r in got if r[3] == r[5]} >= {3}
    assert merkle.prove(leaves.limit(0), "doc_id", "source").count() == 0


def test_documents_are_checked_against_their_manifest(spark):
    rows = [(1, "a", "en", 4, "Good", "good"), (2, "a", None, None, None, None), (3, None, "en", 4, "good", "good")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, received string")
    got = {r.doc_id: r for r in queries.documents_checked(docs).collect()}
    assert {i: r.verified for i, r in got.items()} == {1: False, 2: True, 3: True}
    assert got[2].leaf == digest("1:2", "1:a", "-", "-", "-")


def ranked(docs, questions, most):
    low = lambda text: [t.translate({c: c + 32 for c in range(65, 91)}) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    counts = [(i, Counter(low(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    size, total = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for q, text in questions:
        found = []
        for i, c in counts:
            length = 25 + 75 * sum(c.values()) * size // total
            score = sum(n * math.floor(1000 * math.log((2 * size + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * length))
                        for t, n in Counter(low(text)).items() if t in c)
            if score > 0:
                found.append((-score, i is None, i))
        out += [(q, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(found, key=lambda f: f[:2] + (f[2] or 0,))[:most], 1)]
    return sorted(out, key=str)


def test_best_documents_by_scoring_every_pair(spark, monkeypatch):
    pick = random.Random(8)
    words = [f"w{k}" for k in range(60)] + ["É", "é", "日本", "Ab", "aB", "x_y", "it's"]
    text = lambda n: " ".join(pick.choice(words) for _ in range(n))
    docs = [(k, text(pick.randrange(30))) for k in range(300)] + [(900, None), (901, " ._"), (None, text(9)), (2 ** 62 + 1, text(9)), (7, "w1 w2")]
    docs += [(k, "w1 w2 w3 same") for k in range(700, 640, -1)]
    questions = [(1, text(12)), (2, "w1 w2 w3"), (3, "nowhere"), (4, None), (5, ""), (6, "w1 " * 50_000 + "É"), (2, "日本")]
    table = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, score string")
    asked = spark.createDataFrame(questions + questions[:2], "item_id long, text string")
    got = lexical_search.best_documents(table, asked, most=7, tile=(50, 16))
    assert sorted((tuple(r) for r in got.collect()), key=str) == ranked(docs, questions, 7)
    monkeypatch.setattr(lexical_search, "QUESTION_BYTES", 60_000)  # questions in several blocks
    assert sorted((tuple(r) for r in lexical_search.best_documents(table, asked, most=7, tile=(50, 16)).collect()), key=str) == ranked(docs, questions, 7)
    assert lexical_search.best_documents(table, asked.limit(0)).count() == lexical_search.best_documents(table.limit(0), asked).count() == 0


@pytest.fixture(scope="module")
def bytes_and_reference():
    own = byte_bpe.vocabulary(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    return own, tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=own.ranks, special_tokens={})


def assert_same_ids(pair, texts):
    own, reference = pair
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text), repr(text)
        assert own.decode(ids, own.ends(ids)) == text.encode()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("'stmdrevl  \n\t\u0085 aé1½!日😀"), st.characters(exclude_categories=["Cs"])), max_size=20), max_size=6))
def test_tokens_of_any_text(bytes_and_reference, texts):
    assert_same_ids(bytes_and_reference, texts)


def test_tokens_of_characters_of_all_kinds(bytes_and_reference):
    points = [*range(1, 0x3100), *range(0x3100, 0xD800, 41), *range(0xE000, 0x20000, 5), *range(0x20000, 0x110000, 997)]
    for k in range(0, len(points), 50_000):
        together = "".join(f"a{chr(c)}a 1{chr(c)}1!{chr(c)}! {chr(c)}\n" for c in points[k:k + 50_000])
        assert_same_ids(bytes_and_reference, [together])


def test_long_pieces_and_parts_of_a_text(bytes_and_reference):
    pick = random.Random(2)
    texts = ["a" * 5000, "".join(pick.choice("abcd") for _ in range(20_000)), " " * 3000 + "x", "<|endoftext|>", ""]
    assert_same_ids(bytes_and_reference, texts)
    own = bytes_and_reference[0]
    text = "Tokens 12 and 13 — naïve ones."
    ids = own.encode([text])[0]
    ends = own.ends(ids)
    assert own.decode(ids[8:20], ends[2:5]) == text.encode()[ends[1]:ends[4]]


def test_tokens_of_a_table(spark):
    ranks = queries.tokenizer_file("byte_bpe_50k.tiktoken")
    texts = ["Hello, wörld", None, "", "x" * 99, "many words " * 200_000, "after"]
    docs = spark.createDataFrame([(k or None, t, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, copy string, ends string")
    tokens = byte_bpe.encode_texts(docs, ranks)
    assert tokens.columns == ["doc_id", "copy", "ids", "ends"]
    rows = byte_bpe.decode_tokens(tokens, ranks).collect()
    assert [bytes(r.decoded).decode() for r in rows] == [r.copy or "" for r in rows] == [t or "" for t in texts]
    assert byte_bpe.encode_texts(docs.limit(0), ranks).count() == 0
