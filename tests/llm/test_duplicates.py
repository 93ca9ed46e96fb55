"""Near copies and repeated passages against brute force."""

import random
import re
from collections import Counter

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.llm import simhash, suffix_dedup
from meterline.llm.components import connected_components

DOCS = "doc_id long, text string, fingerprint string"


def text(seed, words=80):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randrange(2, 9))) for _ in range(words))


def groups(prints, distance):
    """The smallest index linked to each fingerprint, by comparing all pairs."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= distance and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprints_at_all_distances(spark):
    pick, prints = random.Random(4), []
    for _ in range(40):
        centre = pick.getrandbits(64)
        prints.append(centre)
        for distance in (1, 2, 3, 3, 3, 4, 5):
            prints.append(centre ^ sum(1 << b for b in pick.sample(range(64), distance)))
    prints = list(dict.fromkeys([0, 7, 2 ** 64 - 1, *prints]))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    for distance in (1, 2, 3):
        rows = spark.createDataFrame([(i, p) for i, p in enumerate(signed)], "id long, fingerprint long")
        got = {r.fingerprint: r.component_id for r in simhash.group_ids(rows, distance).collect()}
        assert [got[p] for p in signed] == groups(prints, distance)


def test_fingerprints_that_agree_in_most_bits_are_spread_over_longer_keys(spark, monkeypatch):
    pick = random.Random(9)
    prints = list({pick.getrandbits(12) << 50 | 0x2F00F for _ in range(150)} | {pick.getrandbits(64) for _ in range(50)})
    prints += [prints[0] ^ 0b111, prints[1] ^ 1 ^ 1 << 30]
    lengths, by_key = [], simhash.links_by_key
    monkeypatch.setattr(simhash, "CROWDED", 20_000)
    monkeypatch.setattr(simhash, "links_by_key", lambda keyed, distance, bits: lengths.append(bits) or by_key(keyed, distance, bits))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(signed)], "id long, fingerprint long")
    got = {r.fingerprint: r.component_id for r in simhash.group_ids(rows, 3).collect()}
    assert [got[p] for p in signed] == groups(prints, 3)
    assert lengths[0] == 10 and len(lengths) > 3


def test_a_fingerprint_counts_the_bits_of_all_shingles():
    pick = random.Random(3)
    for text in [None, "", " \t\n", "One", "one TWO", "a b c", "a b c a b c a b c", "É é\u00a0x\x0by  z",
                 *(" ".join(pick.choice(["a", "B", "cd", "ß"]) for _ in range(pick.randrange(60))) for _ in range(60))]:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint_of(text and text.encode()) % 2 ** 64 == want


def test_one_document_of_each_group_stays(spark):
    base = text(1, 400)
    near = base.rsplit(" ", 1)[0] + " changed"
    rows = [(5, base, "x"), (3, near, "x"), (3, near, "x"), (9, base.upper(), "x"), (1, text(2), "x"),
            (None, None, None), (8, "", "x"), (7, " \t", "x"), (None, text(3), None), (6, "two words", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    kept = simhash.keep_one_of_each(docs)
    assert kept.schema == docs.schema
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "6", "7", "None"]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(1, 60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 1)]
    random.Random(1).shuffle(edges)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "v long, u long")).collect()}
    assert got == {k: 1 for k in range(2, 61)} | {k: 100 for k in range(101, 140)}


def repeated_bytes(texts, length):
    """What stays of each text, and the number of cuts, by looking at every string."""
    counts = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - length + 1):
            if counts[t[k:k + length]] > 1:
                gone[k:k + length] = True
        out.append((bytes(c for c, g in zip(t, gone) if not g), int((gone[1:] & ~gone[:-1]).sum() + gone[0])))
    return out


def test_repeated_passages_are_cut_to_the_byte(spark):
    common = text(50, 120)[:433]
    texts = [None, "", "short", text(1) + common + text(2), common + text(3), text(4) + common[:400], text(5) + common[:399] + "!",
             text(6) + common[17:] + common[3:420], "ab" * 700, "é" * 450, text(7, 300), text(7, 300), "x" + text(8) + common[:410] + text(9)]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in suffix_dedup.without_repeats(docs).collect()}
    want = repeated_bytes([(t or "").encode() for t in texts], 400)
    assert got[0].kept is None and got[3].fingerprint == "mine"
    assert [(bytes(got[i].kept or b""), got[i].n_spans) for i in range(len(texts))] == want
    assert suffix_dedup.without_repeats(docs.limit(0)).count() == 0


def test_a_passage_of_many_texts_is_not_compared_by_one_task(spark, monkeypatch):
    common = text(60, 120)[:420]
    texts = [text(100 + k, 10) + common[k % 9:420 - k % 7] + text(200 + k, 10) for k in range(60)] + [common[:401], common[:401]]
    monkeypatch.setattr(suffix_dedup, "STRINGS", 20)
    compared = suffix_dedup.repeated_suffixes

    def few(strings, uri, name):
        assert len(strings) <= 40
        return compared(strings, uri, name)

    monkeypatch.setattr(suffix_dedup, "repeated_suffixes", few)
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in suffix_dedup.without_repeats(docs).collect()}
    assert [got[i] for i in range(len(texts))] == repeated_bytes([t.encode() for t in texts], 400)


def test_plain_copies_are_sorted_once(spark, monkeypatch):
    """However many copies there are, their strings stay in the suffix files."""
    texts = [text(70, 120)] * 300 + [text(70, 120)[:500] + text(71)]

    def counted(strings):
        raise AssertionError("copies are not different strings")

    monkeypatch.setattr(suffix_dedup, "STRINGS", 20)
    monkeypatch.setattr(suffix_dedup, "counted_windows", counted)
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in suffix_dedup.without_repeats(docs).collect()}
    assert [got[i] for i in range(len(texts))] == repeated_bytes([t.encode() for t in texts], 400)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 100), st.integers(0, 60), st.integers(0, 60)), min_size=2, max_size=12), st.integers(1, 3))
def test_sorted_suffixes_find_shared_symbols(tmp_path_factory, pieces, symbols):
    pick = random.Random(str(pieces))
    shared = [pick.randrange(symbols) for _ in range(260)]
    noise = lambda n: [pick.randrange(symbols) for _ in range(n)]
    strings = [np.array((noise(a) + shared[at:at + 140] + noise(b))[:255], np.int32) for at, a, b in pieces]
    span = suffix_dedup.SPAN
    counts = Counter(tuple(s[k:k + span]) for s in strings for k in range(len(s) - span + 1))
    flags = suffix_dedup.repeated_suffixes(strings, str(tmp_path_factory.mktemp("suffixes")), "case")
    for s, row in zip(strings, flags):
        want = [k + span <= len(s) and counts[tuple(s[k:k + span])] > 1 for k in range(len(s))]
        assert row[len(row) - len(s):].tolist() == want
