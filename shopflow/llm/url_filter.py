"""Decide which web pages to keep by their URL.

Rules on hosts and paths decide first, the longest that fits.  URLs that no rule fits are
judged by two variable-order Markov models of characters, one trained on the URLs that
rules allow and one on those they block: the mean log-likelihood difference per character
is compared with a threshold calibrated on URLs that the models have not seen.
Everything is DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ALLOW, BLOCK = "allow", "block"
# (host, beginning of the path, verdict); a rule also holds for all subdomains.
RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
ORDER = 4  # characters of the longest n-gram
SMOOTHING = 2.0
# Characters that the models tell apart: letters, any digit as 0, these marks, and ~ for all others.
MARKS = "./-_?=&#%:"
SYMBOLS = 26 + 1 + len(MARKS) + 3


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*+)([^?#]*+)"
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null if none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, start, outcome in sorted(rules, key=lambda rule: len(rule[0] + rule[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        rule, verdict = F.when(fits, name + start).otherwise(rule), F.when(fits, outcome).otherwise(verdict)
    return rule, verdict


def _line(url: Column) -> Column:
    """The URL as the models read it: without scheme, in few symbols, with a start and an end."""
    rest = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^.*?://", ""))
    few = F.regexp_replace(F.regexp_replace(rest, "[0-9]", "0"), rf"[^a-z0{MARKS.replace('-', chr(92) + '-')}]", "~")
    return F.concat(F.lit("^" * (ORDER - 1)), few, F.lit("$"))


def _grams(lines: DataFrame) -> DataFrame:
    """One row for every character of ``line``, with the characters before it."""
    places = F.explode(F.sequence(F.lit(1), F.length("line") - (ORDER - 1))).alias("at")
    return lines.select("*", places).withColumn("gram", F.substring("line", F.col("at"), F.lit(ORDER))).drop("at")


def _pages(verdict: str) -> Column:
    """How many pages the lines with a verdict stand for."""
    return F.sum(F.when(F.col("verdict") == verdict, F.col("pages")).otherwise(0))


def gram_weights(lines: DataFrame) -> DataFrame:
    """(gram, weight): log-likelihood difference of a gram's last character, allowed against blocked.

    ``lines`` has ``line``, ``verdict`` (null: not a training example, but its grams get a
    weight too) and ``pages``, how many pages it stands for.  The probability after a context
    leans on the one after the context without its first character, the more so the rarer
    the context.  There are at most ``SYMBOLS ** ORDER`` grams.
    """
    table = _grams(lines).groupBy("gram").agg(
        *[_pages(verdict).alias(verdict) for verdict in (ALLOW, BLOCK)])
    for verdict in (ALLOW, BLOCK):
        chance = F.lit(1.0 / SYMBOLS)
        for size in range(1, ORDER + 1):
            with_last = F.sum(verdict).over(Window.partitionBy(F.right("gram", F.lit(size))))
            context = F.substring("gram", ORDER - size + 1, size - 1)
            chance = (with_last + SMOOTHING * chance) / (F.sum(verdict).over(Window.partitionBy(context)) + SMOOTHING)
        table = table.withColumn(f"p_{verdict}", chance)
    return table.select("gram", (F.log(f"p_{ALLOW}") - F.log(f"p_{BLOCK}")).alias("weight"))


def _scores(lines: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``score``, the mean weight of a line's grams."""
    grams = _grams(lines).join(F.broadcast(weights.checkpoint()), "gram")
    return grams.groupBy("line", "verdict", "pages").agg(F.avg("weight").alias("score"))


def _calibrate(scores: DataFrame) -> float:
    """The threshold that separates allowed from blocked pages best, each side weighing the same.

    Only a histogram of the scores reaches the driver.
    """
    bars = scores.groupBy(F.round("score", 2).alias("at")).agg(_pages(ALLOW).alias("good"), _pages(BLOCK).alias("bad"))
    rows = sorted(bars.collect())
    good, bad = sum(row["good"] for row in rows), sum(row["bad"] for row in rows)
    if not good or not bad:
        return 0.0
    best, threshold, kept_good, kept_bad = 1.0, rows[0]["at"], good, bad
    for row, after in zip(rows, rows[1:]):
        kept_good, kept_bad = kept_good - row["good"], kept_bad - row["bad"]
        right = kept_good / good + 1 - kept_bad / bad
        if right > best:
            best, threshold = right, (row["at"] + after["at"]) / 2
    return threshold


def judge(pages: DataFrame, url: str = "url", rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` to the pages.

    ``rule`` and ``score`` are null where the other one decides.  The models learn from every
    page that rules decide.  The threshold is calibrated on a fifth of the different URLs
    (digits taken as equal), scored by models that have not seen them.  If rules allow or
    block none, all other URLs with a score of 0 or more are allowed.  Null URLs are judged
    as empty ones.
    """
    fresh = ["host", "path", "rule", "verdict", "score"]
    host, path = split_url(F.col(url))
    ready = pages.drop(*fresh).withColumns({"host": host, "path": path})
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ready = ready.withColumns({"rule": rule, "decided": verdict, "line": _line(F.col(url))})
    # URLs that the models read alike are scored once, but count as often as there are pages
    lines = ready.groupBy("line", F.col("decided").alias("verdict")).agg(F.count("*").alias("pages"))
    lines = lines.withColumn("held", F.pmod(F.xxhash64("line"), F.lit(5)) == 0).checkpoint()
    unheld = lines.withColumn("verdict", F.when(~F.col("held"), F.col("verdict")))
    threshold = _calibrate(_scores(lines.where(F.col("held") & F.col("verdict").isNotNull()), gram_weights(unheld)))
    rest = _scores(lines.where(F.col("verdict").isNull()), gram_weights(lines)).select("line", "score")
    guess = F.when(F.col("score") >= threshold, ALLOW).otherwise(BLOCK)
    return (
        ready.join(rest, "line", "left").withColumn("score", F.when(F.col("rule").isNull(), F.col("score")))
        .withColumn("verdict", F.coalesce("decided", guess)).drop("line", "decided").select(*pages.drop(*fresh).columns, *fresh)
    )
