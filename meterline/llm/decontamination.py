"""Find benchmark questions in a corpus, also when their values were changed.

Texts are reduced to templates: numbers, names and units become typed
placeholders, everything else is lower-cased without punctuation.  Windows of
eight template words are joined by hash, and windows of one question that lie in
the same alignment are put together.  A question with new values uses them
consistently, so an alignment counts only if every value of the question always
stands for the same value in the document.  Two values may become equal, and a unit
may change between singular and plural.

A long unchanged passage of a question counts whatever its share.  Questions without
a window of enough plain words, such as short ones, are looked up as whole exact
sequences of words.  Those of under five words say nothing about where a text comes
from: they are not searched, and ``not_searched`` lists them.

Everything runs as DataFrame expressions.  Odd rows: a null or empty text matches
nothing.  Repeated documents are found alike; documents with the same
id but other texts are told apart.  Null ids are kept as ids.  An empty table on
either side gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.common import stored, words

WINDOW = 8
#: A window must hold this many words that are not placeholders.
LITERALS = 4
#: A document holds a question if it has this share of its windows.
SHARE = 0.3
#: It also holds a question if this many words in a row are unchanged.
PASSAGE = 30
#: Questions with fewer words, such as "Yes", occur in any text and are not searched.
SHORTEST = 5
#: Question windows up to this number (under 100 MB) go to every executor;
#: more are joined by a shuffle of both sides.
BROADCAST_WINDOWS = 300_000

#: Words that are units when they follow a number.
UNITS = ("km|cm|mm|m|kg|mg|g|ml|cl|l|h|min|s|ms|kmh|mph|mb|gb|tb|percent|dollars?|euros?|cents?|pounds?|miles?|feet|foot|"
         "inch(?:es)?|met(?:er|re)s?|grams?|lit(?:er|re)s?|seconds?|minutes?|hours?|days?|weeks?|months?|years?")
#: Words that are no names although they often start a sentence.
COMMON = ("A|An|The|This|That|These|Those|There|Then|Than|I|He|She|It|We|You|They|His|Her|Its|My|Our|Your|Their|One|Each|Every|"
          "All|Both|Some|Many|Any|No|Not|If|When|While|After|Before|Because|Since|As|At|By|For|From|In|Into|On|Of|Off|Over|"
          "Under|To|With|Without|And|But|Or|So|Yet|How|What|Which|Who|Whose|Where|Why|Is|Are|Was|Were|Be|Do|Does|Did|Has|Have|Had|"
          "Can|Could|Will|Would|Should|May|Must|Let|Given|Suppose|Find|Calculate|Compute|Determine|Show|Write|Solve|Use|Also|Now|Here")
#: Private-use characters that mark a word as a name, a number or a unit.
NAME, NUMBER, UNIT = "\ue000", "\ue001", "\ue002"


def marked(text: Column, starts: bool = True) -> Column:
    """The text without punctuation, its names, numbers and units marked.

    A capitalised word is a name unless it is a common one; without ``starts``,
    words that start a line or follow the end of a sentence are no names either."""
    steps = [
        (f"[{NAME}-{UNIT}]", " "),
        (("" if starts else r"(?<=[^.!?:\s] )") + rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?!(?:{COMMON})(?![\p{{L}}\p{{N}}]))", NAME),
        (rf"(?i)(?<=\d)( ?)(?=(?:{UNITS})(?![\p{{L}}\p{{N}}]))", f" {UNIT}"),
        (r"(?<=\d)[.,](?=\d)", "_"),
        (rf"[^\p{{L}}\p{{N}}_{NAME}{UNIT}]+", " "),
        (r"(?<=^| )(?=[0-9])", NUMBER),
    ]
    for pattern, new in steps:
        text = F.regexp_replace(text, pattern, new)
    return text


def _paired(hashes: str, reach: int) -> Column:
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + reach)))


def windows(table: DataFrame, text: Column, keep: list[Column], starts: bool = True) -> DataFrame:
    """One row per window: the kept columns, ``position``, ``hash`` and the marked ``words`` in it."""
    step = table.select(*keep, marked(F.coalesce(text, F.lit("")), starts).alias("marked"))
    names = [c for c in step.columns if c != "marked"]
    step = step.select(*names, words(F.col("marked")).alias("words"),
                       words(F.lower(F.regexp_replace("marked", f"([{NAME}-{UNIT}])[^ ]+", "$1"))).alias("template"))
    step = step.select(*names, "words", F.transform("template", lambda w: F.xxhash64(w)).alias("hashes"))
    reach = 1
    while reach < WINDOW:  # hashes of 2, 4, then 8 words
        step = step.withColumn("hashes", _paired("hashes", reach))
        reach *= 2
    step = step.withColumn("hashes", F.slice("hashes", 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))))
    # the outer form, because Spark would repeat the whole computation to skip empty arrays in advance
    return step.select(*names, "words", F.posexplode_outer("hashes").alias("position", "hash")).select(
        *names, "position", "hash", F.slice("words", F.col("position") + 1, WINDOW).alias("words"))


def _one_form(word: Column) -> Column:
    """A unit in small letters and in the singular; other words as they are."""
    unit = F.lower(word)
    for pattern, new in [("feet$", "foot"), ("inches$", "inch"), ("(met|lit)re", "$1er"), (r"(?<=\p{L}{3})s$", "")]:
        unit = F.regexp_replace(unit, pattern, new)
    return F.when(word.startswith(UNIT), unit).otherwise(word)


def _slots(found: str) -> Column:
    """Values of the question with the values in their place, as pairs."""
    pairs = F.arrays_zip(F.transform("asked", _one_form).alias("asked"), F.transform(found, _one_form).alias("found"))
    return F.filter(pairs, lambda p: p["asked"].rlike(f"^[{NAME}-{UNIT}]"))


def _longest_passage(places: str) -> Column:
    """The most words in a row that windows at these places cover."""
    def longer(seen: Column, place: Column) -> Column:
        start = F.when(place - seen["last"] <= WINDOW, seen["start"]).otherwise(place)
        return F.struct(start.alias("start"), place.alias("last"), F.greatest(seen["words"], place + WINDOW - start).alias("words"))
    none = F.struct(F.lit(-WINDOW - 1).alias("start"), F.lit(-WINDOW - 1).alias("last"), F.lit(0).alias("words"))
    return F.aggregate(F.array_sort(places), none, longer, lambda seen: seen["words"])


def _exact_words(text: Column) -> Column:
    return words(F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{N}]+", " ")))


def not_searched(questions: DataFrame, question_text: str = "text") -> DataFrame:
    """The questions that have too few words to be looked for."""
    return questions.where(F.size(_exact_words(F.col(question_text))) < SHORTEST)


def find_sequences(docs: DataFrame, questions: DataFrame) -> DataFrame | None:
    """Documents (``id``, ``text_hash``, ``text``) that hold the whole ``sequence`` of a
    question word by word; None if there are no sequences."""
    sizes = questions.agg(F.collect_set(F.least(F.size("sequence"), F.lit(WINDOW))).alias("first"), F.max(F.size("sequence")).alias("most")).first()
    if not sizes["first"]:
        return None
    key = lambda array, size: F.xxhash64(F.slice(array, 1, size))
    asked = questions.withColumn("key", key("sequence", WINDOW))
    step = docs.select("id", "text_hash", _exact_words(F.col("text")).alias("words"))
    step = step.select("id", "text_hash", "words", F.posexplode("words").alias("position", "_"))
    step = step.select("id", "text_hash", F.slice("words", F.col("position") + 1, sizes["most"]).alias("ahead"))
    step = step.withColumn("key", F.explode(F.array(*[key("ahead", n) for n in sorted(sizes["first"])])))
    return (step.join(asked, "key").where(F.slice("ahead", 1, F.size("sequence")) == F.col("sequence"))
            .select("id", "text_hash", "question_id", F.lit(1).cast("long").alias("windows"), F.lit(1.0).alias("share"),
                    F.lit(False).alias("changed")).distinct())


def find_questions(docs: DataFrame, questions: DataFrame, id: str = "doc_id", text: str = "text",
                   question_id: str = "item_id", question_text: str = "text") -> DataFrame:
    """Documents that hold questions: ``id``, ``text_hash``, ``question_id``,
    the number and ``share`` of the question's windows found, and whether
    values were ``changed``.  A question looked up as a whole has one window."""
    # read in both ways, because a document may have the first word of a sentence in small letters
    first, second = (windows(questions.dropDuplicates([question_id, question_text]), F.col(question_text),
                             [F.col(question_id).alias("question_id"), F.xxhash64(question_text).alias("question_hash")], starts)
                     for starts in (True, False))
    asked = first.union(second).dropDuplicates(["question_id", "question_hash", "position", "hash"])
    literal = F.filter("words", lambda w: ~w.rlike(f"^[{NAME}-{UNIT}]"))
    asked = asked.where(F.size(literal) >= LITERALS).select(
        "question_id", "question_hash", F.col("position").alias("asked_at"), "hash", F.col("words").alias("asked"))
    asked = stored(asked, "question-windows")
    sizes = asked.groupBy("question_id", "question_hash").agg(F.count_distinct("asked_at").alias("of"))
    same_question = F.col("question_id").eqNullSafe(F.col("q")) & F.col("question_hash").eqNullSafe(F.col("qh"))
    named = sizes.withColumnsRenamed({"question_id": "q", "question_hash": "qh"})
    whole = stored(questions.select(F.col(question_id).alias("question_id"), F.xxhash64(question_text).alias("question_hash"),
                                    _exact_words(F.col(question_text)).alias("sequence")).where(F.size("sequence") >= SHORTEST)
                   .join(named, same_question, "left_anti").select("question_id", "sequence").distinct(), "whole-questions")
    sequences = find_sequences(docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text")), whole)
    if asked.count() <= BROADCAST_WINDOWS:
        asked = F.broadcast(asked)
    met = windows(docs, F.col(text), [F.col(id).alias("id"), F.xxhash64(text).alias("text_hash")]).join(asked, "hash")
    aligned = met.groupBy("id", "text_hash", "question_id", "question_hash",
                          (F.col("position") - F.col("asked_at")).alias("shift")).agg(
        F.collect_set("asked_at").alias("places"),
        F.collect_set(F.when(~F.exists(_slots("words"), lambda p: p["asked"] != p["found"]), F.col("asked_at"))).alias("unchanged"),
        F.array_distinct(F.flatten(F.collect_set(_slots("words")))).alias("slots"))
    consistent = F.size(F.array_distinct("slots.asked")) == F.size("slots")
    changed = F.exists("slots", lambda p: p["asked"] != p["found"])
    passage = _longest_passage("unchanged")
    found = (aligned.where(consistent | (passage >= PASSAGE))
             .withColumn("places", F.when(consistent, F.col("places")).otherwise(F.col("unchanged")))
             .groupBy("id", "text_hash", "question_id", "question_hash")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("windows"),
                  F.bool_or(changed & consistent).alias("changed"), F.max(passage).alias("passage"))
             .join(named, same_question)
             .withColumn("share", F.col("windows") / F.col("of")).where((F.col("share") >= SHARE) | (F.col("passage") >= PASSAGE))
             .select("id", "text_hash", "question_id", "windows", "share", "changed"))
    return found if sequences is None else found.union(sequences)


def without_questions(docs: DataFrame, questions: DataFrame, id: str = "doc_id", text: str = "text",
                      question_id: str = "item_id", question_text: str = "text") -> DataFrame:
    """The documents that hold none of the questions, with their columns unchanged."""
    found = stored(find_questions(docs, questions, id, text, question_id, question_text)
                   .select("id", "text_hash").distinct(), "found")
    return docs.join(found, docs[id].eqNullSafe(found["id"]) & (F.xxhash64(docs[text]) == found["text_hash"]), "left_anti")
