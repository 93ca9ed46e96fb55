"""Text quality by weak supervision.

Several cheap rules look at a document; each votes that it is good (+1) or
poor (-1), or abstains (0).  No rule decides alone: expectation-maximisation
over the counts of vote patterns estimates how often each rule says "good" on
good and on poor documents, and every document gets the posterior probability
of being good.  Everything runs as DataFrame expressions; only the table of
distinct vote patterns (at most 3 to the number of rules) reaches the driver.

Odd rows: a null or blank text has no words, so every rule abstains and the
posterior is the share of good documents.  Repeated rows are scored alike.
Columns of the input that carry the name of an output column are replaced.  An
empty table gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.common import count_chars, stored, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = [
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "that", "the",
    "this", "to", "was", "with",
    "das", "der", "die", "ein", "eine", "für", "ist", "mit", "nicht", "und", "von", "zu",
    "dans", "de", "des", "du", "est", "et", "la", "le", "les", "pour", "que", "qui", "un", "une",
    "con", "del", "el", "en", "las", "los", "no", "por", "se", "su", "y",
]


def _repeated_words(windows: Column, ranked: Column) -> Column:
    """Windows that occur twice or more, as their sorted start positions."""
    twice = F.filter(ranked, lambda x, k: F.coalesce(x["h"] == F.get(ranked, k - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get(ranked, k + 1)["h"], F.lit(False)))
    return F.sort_array(F.transform(twice, lambda x: x["p"]))


def with_statistics(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """The columns in ``keep``, then ``statistics``: counts of words, symbols and repeats.

    ``n_repeat_words`` counts the words inside five-word windows found twice or
    more in the text (windows are compared by 64-bit hashes).  Each array gets a
    column of its own because later expressions read it several times; the
    kept columns travel in one struct, so that no name can clash.
    """
    n = F.size("_words")
    step = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in keep]).alias("_row"),
                       F.coalesce(F.col(text), F.lit("")).alias("_text"))
    step = step.withColumn("_words", words(F.col("_text")))
    step = step.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    step = step.withColumn("_windows", F.slice(
        F.transform("_hashes", lambda h, i: F.xxhash64(h, *[F.get("_hashes", i + k) for k in range(1, WINDOW)])),
        1, F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0))))
    # only texts with a repeated window pay for the sort
    step = step.withColumn("_ranked", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("p"))))))
    step = step.withColumn("_starts", _repeated_words(F.col("_windows"), F.col("_ranked")))
    covered = F.aggregate(
        F.transform("_starts", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - p, F.lit(WINDOW)))),
        F.lit(0).cast("bigint"), lambda total, x: total + x)
    step = step.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    statistics = F.struct(
        n.cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        count_chars(F.col("_text"), SYMBOLS).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        count_chars(F.col("_text"), ".!?").cast("bigint").alias("n_stops"),
        count_chars(F.col("_text"), "!").cast("bigint").alias("n_exclamations"),
        count_chars(F.col("_text"), "A-ZÀ-ÖØ-Þ").cast("bigint").alias("n_capitals"),
        F.size(F.filter("_words", lambda w: w.isin(FUNCTION_WORDS))).cast("bigint").alias("n_function_words"),
    )
    return step.select(*[F.col(f"_row.`{c}`") for c in keep], statistics.alias("statistics"))


def _vote(poor: Column, good: Column) -> Column:
    return F.when(poor, F.lit(-1)).when(good, F.lit(1)).otherwise(F.lit(0))


def rule_votes(s: str = "statistics") -> dict[str, Column]:
    """Each rule's vote on a document, from its statistics."""
    c = lambda name: F.col(f"{s}.{name}").cast("double")
    n, chars = c("n_words"), c("word_chars")
    votes = {
        "symbols": _vote(c("n_symbols") > 0.05 * chars, c("n_symbols") <= 0.01 * chars),
        "repeats": _vote(c("n_repeat_words") > 0.2 * n, c("n_repeat_words") <= 0.05 * n),
        "lines": _vote((c("n_dup_lines") > 0.3 * c("n_lines")) & (c("n_lines") >= 3), F.lit(False)),
        "word_length": _vote((chars > 14 * n) | (chars < 2 * n), (chars >= 3 * n) & (chars <= 11 * n)),
        "sentences": _vote((c("n_stops") > n) | ((c("n_stops") == 0) & (n >= 60)), (c("n_stops") > 0) & (c("n_stops") <= 0.5 * n)),
        "shouting": _vote(c("n_exclamations") > 0.3 * n, c("n_exclamations") <= 0.05 * n),
        "capitals": _vote(c("n_capitals") > 0.4 * chars, c("n_capitals") <= 0.15 * chars),
        "function_words": _vote((c("n_function_words") < 0.01 * n) & (n >= 60), c("n_function_words") >= 0.08 * n),
    }
    return {name: F.when(n > 0, vote).otherwise(F.lit(0)) for name, vote in votes.items()}


@dataclass
class LabelModel:
    """How often rules say "good", given that they vote, on good and poor documents."""

    share_good: float
    on_good: dict[str, float]
    on_poor: dict[str, float]

    def log_odds(self, votes: dict[str, int]) -> float:
        total = math.log(self.share_good / (1 - self.share_good))
        for rule, vote in votes.items():
            g, p = self.on_good[rule], self.on_poor[rule]
            total += math.log(g / p) if vote > 0 else math.log((1 - g) / (1 - p)) if vote < 0 else 0.0
        return total

    def probability(self, votes: dict[str, Column]) -> Column:
        """The posterior probability of a good document as a column."""
        total = F.lit(math.log(self.share_good / (1 - self.share_good)))
        for rule, vote in votes.items():
            g, p = self.on_good[rule], self.on_poor[rule]
            total = total + (F.when(vote > 0, F.lit(math.log(g / p)))
                             .when(vote < 0, F.lit(math.log((1 - g) / (1 - p)))).otherwise(F.lit(0.0)))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def fit_label_model(patterns: list[tuple[dict[str, int], int]], rules: list[str], rounds: int = 200) -> LabelModel:
    """Expectation-maximisation over (votes, number of documents) pairs.

    A rule is never taken to mislead: "good" votes are kept at least as likely
    on good documents as on poor ones, and good documents are taken to be at
    least half of the corpus, so that a document with no vote against it stays.
    """
    model = LabelModel(0.8, dict.fromkeys(rules, 0.98), dict.fromkeys(rules, 0.7))
    for _ in range(rounds):
        voted = {r: [1e-9, 1e-9] for r in rules}
        said_good = {r: [0.0, 0.0] for r in rules}
        good = total = 0.0
        for votes, count in patterns:
            p = 1 / (1 + math.exp(-max(-500.0, min(500.0, model.log_odds(votes)))))
            good, total = good + p * count, total + count
            for rule, vote in votes.items():
                if vote:
                    for k, weight in enumerate((p * count, (1 - p) * count)):
                        voted[rule][k] += weight
                        said_good[rule][k] += weight * (vote > 0)
        rate = lambda r, k, prior: (said_good[r][k] + prior) / (voted[r][k] + 1)
        on_good = {r: min(0.999, max(0.5, rate(r, 0, 0.98))) for r in rules}
        on_poor = {r: min(on_good[r], max(0.001, rate(r, 1, 0.7))) for r in rules}
        share = min(0.99, max(0.5, (good + 0.8) / (total + 1)))
        moved = abs(share - model.share_good) + sum(
            abs(on_good[r] - model.on_good[r]) + abs(on_poor[r] - model.on_poor[r]) for r in rules)
        model = LabelModel(share, on_good, on_poor)
        if moved < 1e-7:
            break
    return model


def score_quality(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Score every document: its columns named in ``keep`` (all by default),
    then ``statistics`` and ``p_good``, the posterior probability that it is good.

    The scored rows are stored once, so texts are read and analysed once.
    """
    columns = [c for c in (docs.columns if keep is None else keep) if c not in ("statistics", "p_good")]
    scored = stored(with_statistics(docs, text, columns), "quality")
    votes = rule_votes()
    rows = scored.groupBy(*[v.alias(r) for r, v in votes.items()]).count().collect()
    model = fit_label_model([({r: row[r] for r in votes}, row["count"]) for row in rows], list(votes))
    return scored.withColumn("p_good", model.probability(votes))


def base_failed(s: str = "statistics") -> Column:
    """Documents no vote can save: under ten words, or over a fifth of the
    words in repeated windows."""
    n, repeats = F.col(f"{s}.n_words"), F.col(f"{s}.n_repeat_words")
    return (n < 10) | (100 * repeats > 20 * n)


def kept(s: str = "statistics", threshold: float = 0.5) -> Column:
    return ~base_failed(s) & (F.col("p_good") >= threshold)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents worth keeping, with their columns unchanged."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("text"))
    return score_quality(rows, keep=["row"]).where(kept()).select("row.*")
