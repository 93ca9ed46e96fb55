"""Token ids, packed sequences, archives and chats: exact round trips."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from meterline.llm import chat_format, sequence_packing, token_ids, token_store, warc
from meterline.llm.queries import tokenizer_file
from meterline.llm.token_ids import TokenEncoder

DOCS = "doc_id long, text string, length string"
TEXTS = ["", "  ", " a  b\n\n c", "it's 'said 'S don't I'LL", "a_b__c 12,345.67  x²½ “quote” – naïve Ünïcode\t tab\r\nx",
         "<|endoftext|> hi", "日本語 text", "| a | b ||c", "ªº µ word\n", " \n A", "x'd 'dog", "é   nbsp", "word " * 3000]


@pytest.mark.parametrize("remembered", [4, 250_000])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_pieces_give_the_tokenizer_s_ids(name, remembered, monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED", remembered)
    encoder = TokenEncoder(tokenizer_file(name))
    for text in TEXTS * 2:
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_words_need_only_the_tokenizer_s_model(name, monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED", 100)
    pick, encoder = random.Random(5), TokenEncoder(tokenizer_file(name))
    bits = [" ", " ", "  ", "\n", "\n\n", " \n", "the", "It's", "'ll", "'", "X", "12", ".", ",.", "é", "ß", "Ñu", "·", "_", "|", "<|"]
    texts = ["".join(pick.choices(bits, k=pick.randrange(12))) for _ in range(5000)]
    whole = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    encoder.tokenizer = None  # going through all of its steps takes several times as long
    assert [np.frombuffer(encoder.encode(text), "<u4").tolist() for text in texts] == whole


def test_every_piece_has_its_own_place(spark):
    rows = [(i % 9, t, "x") for i, t in enumerate(TEXTS * 3)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    placed = sequence_packing.place_pieces(sequence_packing.cut_pieces(docs, tokenizer_file("word_bpe_49k.json"), capacity=64), 64).collect()
    assert all(len(r.ids) == 4 * r.length and r.start == 64 * r.piece for r in placed)
    by_sequence = {}
    for r in placed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        ends = [0, *np.cumsum([n for _, n in sorted(pieces)])]
        assert [at for at, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 64
    assert len(by_sequence) <= -(-sum(r.length for r in placed) // 64) + 1
    assert sum(r.piece == 0 for r in placed) == len(rows)
    none = sequence_packing.cut_pieces(docs.limit(0), tokenizer_file("word_bpe_49k.json"))
    assert sequence_packing.place_pieces(none).count() == 0


def test_plans_use_every_piece_and_few_sequences():
    pick = random.Random(3)
    for count in (1, 40, 5000):
        lengths = Counter(min(256, 2 + int(pick.lognormvariate(4, 1))) for _ in range(count))
        bins = sequence_packing.plan_sequences(lengths, 256)
        used = Counter()
        for contents, number in bins:
            assert sum(contents) <= 256
            used.update({n: k * number for n, k in Counter(contents).items()})
        assert used == lengths
        least = -(-sum(n * k for n, k in lengths.items()) // 256)
        assert sum(number for _, number in bins) <= 1.01 * least + 2


def test_the_program_decides_where_best_fit_is_no_better(monkeypatch):
    lengths, mixed = {1000: 2, 500: 4}, (1000, 500, 500)
    assert sorted(sequence_packing.best_fit(lengths, 2048)) == [((500,) * 4, 1), ((1000, 1000), 1)]
    monkeypatch.setattr(sequence_packing, "solve_configurations", lambda *_: [(mixed, 2.0)])
    assert sequence_packing.plan_sequences(lengths, 2048) == [(mixed, 2)]


def test_plans_pair_frequent_lengths():
    count = lambda lengths: sum(number for _, number in sequence_packing.plan_sequences(lengths, 2048))
    assert count({1100: 1000, 512: 1000}) == 1000
    frequent = {1100: 30000, 700: 20000, 460: 30000, 300: 5000, 1500: 9000}
    assert count(frequent) < sum(number for _, number in sequence_packing.best_fit(frequent, 2048))


def test_documents_come_back_by_their_id(spark):
    rows = [(5, TEXTS[4], "x"), (None, "no id", None), (3, None, "x"), (3, "twice", "x"), (-7, "", "x"), (900, TEXTS[6], "x")]
    path = tokenizer_file("byte_bpe_50k.json")
    store = token_store.write_store(spark.createDataFrame(rows, DOCS), path)
    wanted = spark.createDataFrame([(k,) for k in (5, None, 3, -7, 900, 4, 901)], "id long")
    found = sorted(token_store.fetch(store, token_store.locate(store, wanted)).collect(), key=lambda r: r.start)
    encode = TokenEncoder(path).encode
    assert [r.id for r in found] == [None, -7, 3, 3, 5, 900]
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found]])[:-1].tolist()
    end = np.array([2], "<u4").tobytes()
    assert sorted(bytes(r.ids) for r in found) == sorted(encode(text) + end for _, text, _ in rows)
    empty = token_store.write_store(spark.createDataFrame([], DOCS), path)
    assert token_store.fetch(empty, token_store.locate(empty, wanted)).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(1).integers(-2 ** 62, 2 ** 62, 20_000)
    built, _ = token_store.PerfectHash.from_bytes(token_store.PerfectHash.build(keys).to_bytes())
    assert sorted(built.numbers(keys).tolist()) == list(range(len(keys)))


def test_archives_read_back_record_by_record(spark, tmp_path):
    html = "<p>é</p>" * 40_000
    rows = [(4, "http://a/ b", html), (2, "http://b", html), (9, None, None), (8, "x", ""), (None, "y", "alone"), (1, "z", "small")]
    archive = warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.id: r for r in warc.read_archive(archive).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        2: ("response", None), 4: ("revisit", 2), 8: ("response", None), 9: ("revisit", 8), None: ("response", None), 1: ("response", None)}
    assert bytes(got[2].payload).decode() == html and got[4].payload_bytes == len(html.encode()) and got[4].url == "http://a/%20b"
    one = warc.read_archive(archive, archive.index.where("id = 1")).collect()
    assert [bytes(r.payload) for r in one] == [b"small"]
    assert warc.read_archive(warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0


def test_frames_can_be_read_by_any_zstandard_reader(tmp_path):
    import io

    import zstandard
    path = os.path.join(tmp_path, "x")
    with open(path, "wb") as out:
        writer = warc.FrameWriter(out)
        records = [bytes([65 + k]) * 600_000 for k in range(4)]
        places = [writer.add(r) for r in records]
        writer.close()
    assert len({frame for frame, _ in places}) > 1
    with open(path, "rb") as source:
        whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(source.read()), read_across_frames=True).read()
    assert whole == b"".join(records)


#: Made up for the test: replies whose texts look like template marks.
REPLIES = [("t", 1, None, "user", "q <|im_end|>\n", 0.0), ("t", 2, 1, "assistant", "worse </s>", 1.0),
           ("t", 3, 1, "assistant", "better <\\|im_end|>\n[\\\\INST]<", 5.0), ("t", 4, 3, "user", None, None),
           ("t", 4, 3, "user", None, None), ("t", 5, 2, "odd role\n", "z", 1.0), ("t", 9, 99, None, "orphan", 1.0), (None, 1, None, "user", "x", 0.0)]
TREE = "tree string, id long, parent long, role string, text string, score double"


def test_best_branches_are_formatted_reversibly(spark):
    messages = spark.createDataFrame(REPLIES, TREE)
    chats = chat_format.format_chats(messages, top=3)
    read = chats.select("leaf", "formatted", chat_format.read_turns(chats.formatted).alias("turns"),
                        chat_format.learned_text(chats.formatted, chats.learned).alias("learned"))
    got = {r.leaf: r for r in read.collect()}
    texts = {i: t or "" for _, i, _, _, t, _ in REPLIES[:7]}
    assert {k: [t.text for t in r.turns] for k, r in got.items()} == {
        4: [texts[1], texts[3], ""], 5: [texts[1], texts[2], "z"], 9: ["orphan"]}
    assert [t.role for t in got[5].turns] == ["user", "assistant", "odd role\n"]
    assert got[4].learned == texts[3] and got[9].learned == ""
    assert got[4].formatted.count(chat_format.END) == 3
    assert [r.leaf for r in chat_format.format_chats(messages).collect()] == [4]


def test_long_threads_and_circles(spark):
    long = [("t", k, k - 1 or None, "user", str(k), 0.0) for k in range(1, 41)]
    chat = chat_format.format_chats(spark.createDataFrame(long, TREE))
    assert [t.text for t in chat.select(chat_format.read_turns(chat.formatted).alias("t")).first().t] == [str(k) for k in range(1, 41)]
    circle = spark.createDataFrame([("t", 1, 2, "user", "a", 0.0), ("t", 2, 1, "user", "b", 0.0)], TREE)
    with pytest.raises(ValueError, match="circle"):
        chat_format.format_chats(circle)
    assert chat_format.format_chats(spark.createDataFrame([], TREE)).count() == 0
