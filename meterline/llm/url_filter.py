"""Decide by its URL whether to keep a web page.

Rules name a host and the start of a path, and the longest rule that fits decides.
Pages without a rule are judged by gradient-boosted trees on what the URL looks
like: its length, depth, share of digits, character entropy, number of parameters,
and how often pages of the same host suffix are blocked.  The trees learn from the
URLs that a rule has decided.  They know nothing of a host suffix without any such URL;
its pages get a stated default.

Odd rows: a null URL, or one without ``://``, has an empty host and path, and gets the
default.  Repeated rows are judged alike.  If rules
decide no URL, the rest is allowed; if all their verdicts agree, the rest gets the
same.  Columns that carry the name of an output column are replaced.  An empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.common import count_chars, stored

#: The trees learn from at most this many URLs, spread evenly by hash.
TRAINING_ROWS = 20_000
FEATURES = ["url_length", "host_length", "depth", "digit_share", "entropy", "parameters", "suffix_pages", "suffix_blocked"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (``host/path`` -> verdict) that fits, as (rule, verdict), or null.

    The rules become part of the query, so this is for lists of up to some thousands."""
    listed = []
    for rule in sorted(rules, key=len, reverse=True):
        own, _, start = rule.partition("/")
        listed.append(F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"),
                               F.lit(own).alias("host"), F.lit("/" + start).alias("path")))
    if not listed:
        return F.lit(None).cast("struct<rule:string,verdict:string>")
    fits = lambda r: ((host == r["host"]) | host.endswith(F.concat(F.lit("."), r["host"]))) & path.startswith(r["path"])
    return F.get(F.filter(F.array(*listed), fits), 0)


def entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.greatest(F.length(text), F.lit(1)).cast("double")
    terms = F.transform(F.array_distinct(F.split(text, "")), lambda c: (
        F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size)
    return F.aggregate(terms, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(F.lit(0.0)))


def with_features(pages: DataFrame) -> DataFrame:
    """Lexical features of rows (url, host, path, blocked), where ``blocked`` is
    1 or 0 by a rule, or null.  A row's own verdict doesn't enter its suffix statistics."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    rows = pages.withColumn("suffix", F.substring_index("host", ".", -2))
    known = rows.groupBy("suffix").agg(F.count("*").alias("pages"), F.count("blocked").alias("judged"),
                                       F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"))
    own = F.when(F.col("blocked").isNotNull(), 1).otherwise(0)
    return rows.join(known, "suffix").select(
        *pages.columns, F.length(url).alias("url_length"), F.length("host").alias("host_length"),
        count_chars(F.col("path"), "/").alias("depth"), (count_chars(url, "0-9") / size).alias("digit_share"),
        entropy(url).alias("entropy"), count_chars(F.regexp_extract(url, r"\?([^#]*)", 1), "=").alias("parameters"),
        F.log1p("pages").alias("suffix_pages"),
        ((F.col("bad") - F.coalesce("blocked", F.lit(0)) + 0.5) / (F.col("judged") - own + 1)).alias("suffix_blocked"),
        (F.col("judged") > 0).alias("suffix_known"))


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", training_rows: int = TRAINING_ROWS,
               default: str = "allow") -> DataFrame:
    """The columns of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``
    (``allow`` or ``block``).  ``default`` is for pages that neither a rule nor a labelled
    page of the same host suffix says anything about."""
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = url_parts(F.col(url))
    rows = pages.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("row"),
                        F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    blocked = F.when(F.col("fit").isNotNull(), (F.col("fit.verdict") == "block").cast("int"))
    rows = stored(with_features(rows.withColumn("blocked", blocked)), "urls")
    verdicts = {r["blocked"]: r["count"] for r in rows.where("blocked IS NOT NULL").groupBy("blocked").count().collect()}
    if len(verdicts) == 2:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        # both verdicts weigh the same, however many URLs each has
        weight = F.when(F.col("blocked") == 1, F.lit(0.5 / verdicts[1])).otherwise(F.lit(0.5 / verdicts[0])) * sum(verdicts.values())
        sample = stored(rows.where("blocked IS NOT NULL").select("blocked", weight.alias("weight"), *FEATURES, F.xxhash64("url").alias("h"))
                        .orderBy("h").limit(training_rows).drop("h"), "url-sample")
        trees = GBTClassifier(labelCol="blocked", weightCol="weight", maxIter=12, maxDepth=4, seed=7,
                              predictionCol="guess").fit(vectors.transform(sample))
        judged = trees.transform(vectors.transform(rows))
    else:
        judged = rows.withColumn("guess", F.lit(float(max(verdicts, default=0))))
    guess = F.when(~F.col("suffix_known"), F.lit(default)).when(F.col("guess") == 1, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select(*[F.col(f"row.`{c}`") for c in kept], "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", guess).alias("verdict"))
