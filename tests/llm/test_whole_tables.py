"""The jobs over whole tables: their digests, and the stages of the corpus pipeline in a row."""

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from meterline.llm import queries
from meterline.llm.common import stored
from tests.conftest import data_dir
from tests.llm.test_duplicates import groups
from tests.llm.test_filters import prose


@pytest.fixture(scope="module")
def texts(spark):
    """The text of each document, by id."""
    rows = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in sorted(rows)}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def encoder(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_stored_token_ids(spark, texts):
    encode, start, want = encoder("byte_bpe_50k.json"), 0, set()
    for doc, text in texts.items():
        ids = [*encode(text), 2]
        want.add((doc, start, len(ids), crc(ids)))
        start += len(ids)
    assert {tuple(r) for r in queries.stored_token_ids(spark, data_dir("odd")).collect()} == want


def test_packed_pieces(spark, texts):
    encode, want, ends = encoder("word_bpe_49k.json"), set(), {}
    for doc, text in texts.items():
        ids = [*encode(text), 0]
        want |= {(doc, k // 2048, k, len(ids[k:k + 2048]), crc(ids[k:k + 2048])) for k in range(0, len(ids), 2048)}
    rows = queries.packed_sequences(spark, data_dir("odd")).collect()
    assert len(rows) == len(want) and {tuple(r)[:5] for r in rows} == want
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048


def test_archived_pages(spark):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{data_dir('odd')}/pages.parquet").collect()}
    first = {}
    for page in sorted(pages):
        first.setdefault(pages[page], page)
    want = {(page, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode(),
             *(("response", None) if first[html] == page else ("revisit", first[html]))) for page, html in pages.items()}
    assert {tuple(r) for r in queries.archived_pages(spark, data_dir("odd")).collect()} == want


def test_digest_of_plain_secrets(spark, texts):
    kinds = {"assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
             "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}
    least = {"assign": lambda m: len(m[2]) >= 12, "access": lambda m: len(m[0]) >= 18, "hex": lambda m: len(m[0]) >= 16}
    got = {r.doc_id: r.base_sha256 for r in queries.secrets_found(spark, data_dir("odd")).collect()}
    for doc, text in texts.items():
        found = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, pattern) in enumerate(kinds.items())
                 for m in pattern.finditer(text) if least[kind](m)]
        assert got[doc] == hashlib.sha256(",".join(s for *_, s in sorted(found)).encode()).hexdigest()


def test_groups_of_near_copies(spark, texts):
    rows = sorted(queries.near_duplicate_groups(spark, data_dir("odd")).collect())
    assert [r.doc_id for r in rows] == list(texts)
    smallest = groups([int(r.fingerprint, 16) for r in rows], 3)
    assert [r.component_id for r in rows] == [rows[k].doc_id for k in smallest]


def test_each_stage_of_the_pipeline_takes_effect(spark, scratch_dir):
    pick = random.Random(7)
    words = ["".join(pick.choice("abcdefgh") for _ in range(pick.randrange(3, 8))) for _ in range(400)]
    own = lambda: " " + " ".join(pick.choice(words) for _ in range(30)).capitalize() + "."
    question = "A farmer sells {} baskets of apples for {} dollars each at the market by the river. How much money does the farmer get?"
    # texts and the credential are made up for the test
    good = {i: prose(i) + own() for i in range(60)}
    secret = good[3] + " The password: abcdefghijkl0123 is old."
    rows = [*good.items(), (3, secret), (100, good[5]), (101, good[6] + " " + question.format(12, 5)), (102, good[7] + own() + " " + question.format(40, 9)),
            (103, None), (104, ""), (None, prose(500) + own()), *((200 + i, re.sub(r"(\w+)", r"\1###", prose(i))) for i in range(15))]
    rows = [r for r in rows if r != (3, good[3])]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    table = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows + rows[:1]], schema)
    table.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("q", question.format(12, 5)), (None, None)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs, kept = table, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, scratch_dir), "stage")
        assert docs.columns == table.columns, name
        kept.append(sorted(str(r.doc_id) for r in docs.select("doc_id").collect()))
    clean = [str(i) for i in good]
    assert kept[0] == sorted([*clean, "0", "100", "101", "102", "None"])
    assert kept[1] == sorted([*clean, "101", "102", "None"])
    assert kept[2] == kept[3] == sorted([*clean, "None"])
    assert "abcdefghijkl0123" not in docs.where("doc_id = 3").first().text
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert packed.count() == len(kept[3])
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), scratch_dir).count() == 0
