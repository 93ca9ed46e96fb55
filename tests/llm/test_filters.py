"""Quality rules, benchmark questions, secrets and URLs on small rows."""

import base64
import json
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterline.llm import decontamination, quality_rules, secret_scan, url_filter

DOCS = "doc_id long, text string, statistics string"
PROSE = "The meter was read in the morning and the reading is written on the card by the door. "


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n=60):
    pick = random.Random(seed)
    pool = "the of and to in a is that for on with meter road house light river stone paper green small walks reads finds".split()
    sentences = [" ".join(pick.choice(pool) for _ in range(12)).capitalize() + "." for _ in range(n // 12)]
    return " ".join(sentences)


def test_quality_statistics_match_brute_force(spark):
    texts = [None, "", " \n\t ", "one", "a b c d e " * 4, "x\ny\nx\n\n \nx", "## $5 | <b>\x0bé\x0c|", prose(1) + " " + prose(1), PROSE * 3000]
    rows = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], DOCS)
    scored = {r.doc_id: r for r in quality_rules.score_quality(rows).collect()}
    for i, text in enumerate(texts):
        words = words_of(text)
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        s = scored[i].statistics
        assert (s.n_words, s.word_chars, s.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert s.n_dup_lines == len(lines) - len(set(lines))
        assert s.n_symbols == sum(c in "#*$%&|<>" for c in text or "")


def test_quality_keeps_prose_and_drops_junk(spark):
    good = [(i, prose(i), "") for i in range(60)]
    junk = [(100 + i, re.sub(r"(\w+)", r"\1###", prose(i)), "") for i in range(12)] + [(200 + i, prose(i).upper().replace(" ", "!! "), "") for i in range(12)]
    docs = spark.createDataFrame(good + junk + good[:1] + [(None, None, None)], DOCS)
    kept = quality_rules.keep_good(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted([0, *range(60)])


def test_label_model_finds_the_accurate_rule():
    pick = random.Random(5)
    patterns = Counter()
    for _ in range(4000):
        good = pick.random() < 0.7
        vote = lambda right: 1 if (pick.random() < right) == good else -1
        patterns[(vote(0.95), vote(0.95), vote(0.6))] += 1
    rules = ["a", "b", "c"]
    model = quality_rules.fit_label_model([(dict(zip(rules, p)), n) for p, n in patterns.items()], rules)
    assert abs(model.share_good - 0.7) < 0.05
    assert model.on_good["a"] - model.on_poor["a"] > 0.8 > 0.4 > model.on_good["c"] - model.on_poor["c"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert quality_rules.keep_good(none).count() == 0
    questions = spark.createDataFrame([(1, PROSE)], "item_id long, text string")
    assert decontamination.find_questions(none, questions).count() == 0
    some = spark.createDataFrame([(1, PROSE, "")], DOCS)
    assert decontamination.find_questions(some, questions.limit(0)).count() == 0
    assert decontamination.without_questions(some, questions.limit(0)).count() == 1


#: A question made up for the tests.
QUESTION = "Tom has 12 apples and gives 5 kg of pears to Anna, then Tom walks 3 miles home to count what is left."


def test_questions_are_found_with_changed_values_used_consistently(spark):
    other = QUESTION.replace("Tom", "Liu").replace("Anna", "Zoe").replace("12", "40").replace("5 kg", "7 g")
    mixed = "Liu has 40 apples and gives 7 kg of pears to Zoe, then Max walks 2 miles home to count what is left."
    docs = spark.createDataFrame([
        (1, PROSE + "so " + QUESTION + " " + PROSE, ""), (2, "We ask: so " + other, ""), (3, "We ask: so " + mixed, ""),
        (4, PROSE * 5, ""), (5, None, ""), (None, "so " + QUESTION, ""), (None, PROSE, ""), (1, PROSE, "")], DOCS)
    questions = spark.createDataFrame([(7, "so " + QUESTION), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.id, r.question_id): r.changed for r in decontamination.find_questions(docs, questions).collect()}
    assert found == {(1, 7): False, (2, 7): True, (None, 7): False}
    left = decontamination.without_questions(docs, questions)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["1", "3", "4", "5", "None"]


def leaks(spark, question, *texts):
    """Which texts hold the question, and whether its values were changed."""
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    questions = spark.createDataFrame([(1, question)], "item_id long, text string")
    return {r.id: r.changed for r in decontamination.find_questions(docs, questions).collect()}


def test_names_that_start_sentences_may_change(spark):
    # questions made up for the test
    question = "Tom has 12 apples. Anna has 5 pears. Tom buys 3 more. How many does Tom have in the end?"
    other = question.replace("Tom", "Liu").replace("Anna", "Zoe")
    assert leaks(spark, question, question, other, PROSE + other, PROSE) == {0: False, 1: True, 2: True}
    plain = "Apples cost 3 dollars in the old shop by the river and pears cost 2 dollars more than that."
    assert leaks(spark, plain, "We ask: if " + plain.replace("Apples", "apples")) == {0: False}


def test_values_may_become_equal_and_units_singular(spark):
    # a question made up for the test
    question = "A pump runs for 2 hours in the morning and then for 3 hours at night, how long does it run in all?"
    equal = question.replace("2", "4").replace("3", "4")
    single = question.replace("2 hours", "1 hour")
    clash = question.replace("2 hours", "1 day")
    assert leaks(spark, question, equal, single, clash) == {0: True, 1: True}


def test_long_quotes_and_short_questions_are_found(spark):
    # questions made up for the test
    long = prose(11, 480)
    quote = " ".join(long.split()[120:220])
    assert leaks(spark, long, "We read: " + quote, " ".join(long.split()[120:135]), prose(12)) == {0: False}
    assert leaks(spark, "What is 7 times 8?", PROSE + "what is 7 times 8", "what is 7 times 9") == {0: False}
    assert leaks(spark, "Yes?", "Yes", "Oh yes. " + PROSE) == {}
    assert [r.text for r in decontamination.not_searched(spark.createDataFrame(
        [("Yes?",), (None,), ("What is 7 times 8?",)], "text string")).collect()] == ["Yes?", None]
    numbers = "Add 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11 and 12."
    assert leaks(spark, numbers, PROSE + numbers + " " + PROSE, numbers.replace("12", "13")) == {0: False}


def der(tag, body):
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + size + body


#: Made up for these tests: the outline of a key with nine numbers in it, and a token with an empty payload.
KEY = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([k] * 40)) for k in range(1, 9)))
#: Also made up: an encrypted key (its cipher, then bytes), and one in the older form with headers.
SEALED = der(0x30, der(0x30, der(6, b"*\x86H") + der(4, b"salt")) + der(4, bytes(range(96))))
OLDER = ("-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123456789ABCDEF\n\n"
         + base64.encodebytes(bytes(range(160))).decode() + "-----END RSA PRIVATE KEY-----")
TOKEN = ".".join(base64.urlsafe_b64encode(p).decode().rstrip("=") for p in (json.dumps({"alg": "HS256"}).encode(), b"{}      ", b"s" * 32))


# all of these credentials are made up
@pytest.mark.parametrize("secret, kind", [
    (base64.b64encode(KEY).decode(), "private_key"), (KEY.hex(), "private_key"), (TOKEN, "signed_token"),
    ("-----BEGIN RSA PRIVATE KEY-----\n" + base64.encodebytes(KEY).decode() + "-----END RSA PRIVATE KEY-----", "private_key"),
    (json.dumps("-----BEGIN PRIVATE KEY-----\n" + base64.encodebytes(KEY).decode() + "-----END PRIVATE KEY-----")[1:-1], "private_key"),
    ("-----BEGIN PRIVATE KEY-----\\r\\n" + base64.encodebytes(KEY).decode().replace("\n", "\\r\\n").replace("/", "\\/") + "-----END PRIVATE KEY-----", "private_key"),
    ("-----BEGIN ENCRYPTED PRIVATE KEY-----\n" + base64.encodebytes(SEALED).decode() + "-----END ENCRYPTED PRIVATE KEY-----", "private_key"),
    (OLDER, "private_key"), (json.dumps(OLDER)[1:-1], "private_key"),
    ("AKIA" + "B2" * 8, "access")])
def test_encoded_secrets_are_confirmed_by_structure(secret, kind):
    text = f"é before {secret} after"
    assert (kind, 9, 9 + len(secret)) in secret_scan.find_spans(text)
    assert secret not in secret_scan.cut_out(text)


def test_look_alikes_are_not_reported():
    # made up for the test: a key with a broken end, and harmless text
    broken = base64.b64encode(KEY[:-1] + b"xx").decode()
    words = "AKIA SHORT deadbeef " + base64.b64encode(b"just some ordinary text that was encoded for transport").decode()
    assert secret_scan.find_spans(words) == []
    assert all(kind != "private_key" for kind, *_ in secret_scan.find_spans(broken))


def test_cutting_secrets_keeps_the_rest(spark):
    # credentials made up for the test
    texts = ["password: abcdefghijkl0123 and token='0123456789abcdef0123' end", None, "", "nothing here", "PASSWORD=short"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in rows.select(secret_scan.without_secrets(F.col("text"), "#")).collect()]
    assert got == ["# and #' end", None, "", "nothing here", "PASSWORD=short"]


def test_url_rules_and_learned_verdicts(spark):
    pick = random.Random(2)
    plain = [f"https://site{k % 7}.example.org/page/{pick.choice('abcdef')}" for k in range(150)]
    spam = [f"https://win{k % 7}.example.biz/{pick.randrange(10 ** 9)}/{pick.randrange(10 ** 9)}?a={k}&b=1&c=2&d=3" for k in range(150)]
    # half of the hosts have rules; the verdicts for the others are learned
    rules = {f"site{k}.example.org/": "allow" for k in range(4)} | {f"win{k}.example.biz/": "block" for k in range(4)}
    odd = [None, "no scheme", "HTTP://WIN1.Example.BIZ/x?y", "https://site1.example.org", ""]
    rows = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(plain + spam + odd)], "page_id long, url string, suffix string")
    judged = {r.page_id: r for r in url_filter.judge_urls(rows, rules).collect()}
    assert len(judged) == len(plain + spam + odd) and judged[0].suffix == "kept"
    unruled = [(r.verdict == "block") == (i >= 150) for i, r in judged.items() if i < 300 and r.rule is None]
    assert len(unruled) > 100 and sum(unruled) / len(unruled) > 0.95
    assert (judged[302].host, judged[302].path, judged[302].rule, judged[302].verdict) == ("win1.example.biz", "/x", "win1.example.biz/", "block")
    assert (judged[300].host, judged[300].path, judged[300].rule, judged[300].verdict) == ("", "", None, "allow")
    assert (judged[303].path, judged[303].rule) == ("", None)


def test_secrets_of_the_plain_kinds_by_trying_every_place():
    # letters and credentials drawn at random for the test
    pick = random.Random(12)
    parts = ["password", "Token", "api_key", "apikey", '"', "'", " ", "=", ":", "AKIA", "B2B2B2", "abc123", "deadbeef", "XY/+._-", "\n", "é"]
    kinds = {"assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
             "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}
    least = {"assign": lambda m: len(m[2]) >= 12, "access": lambda m: len(m[0]) >= 18, "hex": lambda m: len(m[0]) >= 16}
    for _ in range(3000):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(25)))
        want = []
        for kind, pattern in kinds.items():
            at = 0
            while at < len(text):
                found = pattern.match(text, at)
                want += [(kind, *found.span())] if found and least[kind](found) else []
                at = found.end() if found else at + 1
        assert [s for s in secret_scan.find_spans(text) if s[0] in kinds] == sorted(want, key=lambda s: (s[1], list(kinds).index(s[0])))
