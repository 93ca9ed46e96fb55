"""The text operators applied to whole tables, one function per job.

Each takes the session and the folder of the tables and returns a digest of
the operator's output, one row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import (
    byte_bpe, chat_format, decontamination, lexical_search, merkle, quality_rules, secret_scan, sequence_packing, simhash,
    suffix_dedup, token_store, url_filter, warc)
from meterline.llm.common import stored
from meterline.sources.raw import read_table


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts behind it."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.score_quality(docs, keep=["doc_id"]).select(
        "doc_id", *[f"statistics.{c}" for c in counts],
        quality_rules.base_failed().alias("base_failed"), quality_rules.kept().alias("kept"), "p_good")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it is in."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def secrets_found(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of the plain patterns."""
    docs = read_table(spark, base, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    plain = ["assign", "access", "hex"]
    return docs.select(
        "doc_id",
        *[F.size(F.filter("found", _of_kind(k))).cast("long").alias(f"n_{k}") for k in plain],
        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(plain))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold benchmark questions, also with changed values: one row per document and question."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = decontamination.find_questions(docs, read_table(spark, base, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("question_id").alias("item_id"), "windows", "share", "changed")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    pieces = sequence_packing.cut_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    return sequence_packing.place_pieces(pieces.select(
        F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "part", "rank")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def stored_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Write the token ids of all documents in order of their ids, then read each back by its id."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    store = token_store.write_store(docs, tokenizer_file("byte_bpe_50k.json"))
    found = token_store.fetch(store, token_store.locate(store, docs.select("doc_id")))
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages into web archives and read every record back."""
    archive = warc.write_archive(read_table(spark, base, "pages"))
    return warc.read_archive(archive).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) for training, store them, and read them back."""
    chats = stored(chat_format.format_chats(chat_format.as_chains(turns)), "chats")
    read = chats.select(F.col("tree").alias("conv_id"), F.length("formatted").cast("long").alias("formatted_chars"),
                        chat_format.read_turns(F.col("formatted")).alias("turns"),
                        chat_format.learned_text(F.col("formatted"), F.col("learned")).alias("learned"))
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       "formatted_chars")


#: Which hosts and paths to keep or to leave out.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether to keep every page, by rules on its URL or else by what the URL looks like."""
    pages = read_table(spark, base, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def repeated_passages_removed(spark: SparkSession, base: str) -> DataFrame:
    """What stays of every document without the passages of 400 bytes or more that occur again."""
    docs = read_table(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.octet_length("text").cast("long")
    return suffix_dedup.without_repeats(docs).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).cast("long").alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def documents_checked(docs: DataFrame, received: str = "received") -> DataFrame:
    """Check documents as received (their text in column ``received``) against the manifest of all documents."""
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", merkle.row_hash(*others, F.col("text")).alias("leaf"),
                         merkle.row_hash(*others, F.col(received)).alias("received"))
    return merkle.prove(leaves, "doc_id", "source").select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))


def documents_for_questions(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that have most in common with each benchmark question."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    best = lexical_search.best_documents(docs, read_table(spark, base, "benchmark"))
    return best.select(F.col("question_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def encoded_and_decoded(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of every document under a byte-level vocabulary, and what they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    tokens = byte_bpe.encode_texts(read_table(spark, base, "documents").select("doc_id", "text"), ranks)
    counted = tokens.select("*", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"))
    return byte_bpe.decode_tokens(counted, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
