"""URL filter: site rules first, then a character model of accepted and rejected URLs."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.session import Scratch

#: Characters that the model looks back at most.
ORDER = 4
#: Weight of the shorter context when a longer one is rare.
SMOOTHING = 2.0
ALPHABET = 256
ALLOW, BLOCK = "allow", "block"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with ASCII letters in lower case."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    return F.coalesce(F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    return F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as (length, rule, verdict)."""
    fits = [
        F.when(((host == site) | host.endswith("." + site)) & path.startswith(start),
               F.struct(F.lit(len(site + start)).alias("length"), F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for site, start, verdict in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length: int, rule: string, verdict: string>")


def _grams(text: Column) -> Column:
    """Each character of a text, and its end, after the ``ORDER`` characters before it."""
    padded = F.concat(F.lit("\x02" * ORDER), text, F.lit("\x03"))
    return F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda k: F.substring(padded, k, F.lit(ORDER + 1)))


def _model(counts: DataFrame, scratch: Scratch) -> DataFrame:
    """Log ratio of the probabilities of a character after its context, accepted to rejected.

    ``counts`` has how often accepted and rejected URLs hold each gram. Each order mixes its
    counts with the next shorter order's probability.
    """
    orders = [counts]
    for _ in range(ORDER):
        orders.append(scratch.table(orders[-1].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))))
    total = orders[-1].agg(F.sum("yes"), F.sum("no")).first()
    mixed = lambda n, all_, shorter: (F.col(n) + SMOOTHING * shorter) / (all_ + SMOOTHING)
    model = orders[-1].select("gram", *[mixed(n, F.lit(t or 0), F.lit(1 / ALPHABET)).alias(f"p_{n}") for n, t in zip(("yes", "no"), total)])
    for level in reversed(orders[:-1]):
        context = F.expr("substring(gram, 1, length(gram) - 1)")
        contexts = level.groupBy(context.alias("context")).agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
        shorter = model.select(F.col("gram").alias("shorter"), F.col("p_yes").alias("q_yes"), F.col("p_no").alias("q_no"))
        model = scratch.table(
            level.join(contexts, context == F.col("context")).join(shorter, F.expr("substring(gram, 2)") == F.col("shorter"))
            .select("gram", *[mixed(n, F.col(f"all_{n}"), F.col(f"q_{n}")).alias(f"p_{n}") for n in ("yes", "no")])
        )
    return model.select("gram", F.log(F.col("p_yes") / F.col("p_no")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], *, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every URL: (id, host, path, rule, verdict, score).

    ``rules`` are (host, start of the path, verdict); a rule covers subdomains, and the
    longest that fits decides. URLs that rules decide teach a character model; the others are
    allowed if their mean log-likelihood ratio reaches the value that parts the taught URLs
    best. Where rules decide no URL, or all alike, the others are allowed with score 0.
    A null URL, or one without ``://``, has an empty host and path and is judged by the model.
    """
    scratch = Scratch(pages.sparkSession, "urls")
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    judged = pages.select(F.col(id_col).alias("id"), F.coalesce(url_col, F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("fit", _rule(F.col("host"), F.col("path"), rules))
    urls = scratch.table(judged.groupBy("url").agg(
        F.count_if(F.col("fit.verdict") == ALLOW).alias("yes"), F.count_if(F.col("fit.verdict") == BLOCK).alias("no")))
    grams = urls.select("url", "yes", "no", F.explode(_grams(F.col("url"))).alias("gram"))
    model = _model(scratch.table(grams.groupBy("gram").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))), scratch)
    scores = scratch.table(grams.join(model, "gram").groupBy("url", "yes", "no").agg(F.avg("ratio").alias("score")))

    # The cut that accepts most of the accepted and fewest of the rejected URLs, in steps of 1/50.
    step = F.floor(F.col("score") * 50)
    steps = scores.groupBy(step.alias("step")).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")).orderBy("step").collect()  # log ratios are bounded, so steps are too
    yes, no = sum(s.yes for s in steps), sum(s.no for s in steps)
    taught = bool(yes and no)
    best, first, last, lost, spared = -1.0, 0, 0, 0, 0
    for s in steps if taught else ():
        gain = (yes - lost) / yes - (no - spared) / no
        first, last = (s.step if gain > best else first), (s.step if gain >= best else last)
        best = max(best, gain)
        lost, spared = lost + s.yes, spared + s.no
    cut = (first + last) / 2 / 50  # the middle, where several steps part them equally well
    score = F.col("score") if taught else F.lit(0.0)
    verdict = F.coalesce("fit.verdict", F.when(score >= cut, ALLOW).otherwise(BLOCK))
    return judged.join(scores.select("url", "score"), "url").select(
        F.col("id").alias(id_col), "host", "path", "fit.rule", verdict.alias("verdict"), score.alias("score"))
