"""Mixing documents so that domains reach target shares of the tokens.

Which domain a text belongs to is soft: a table of labelled documents gives each
domain's letter frequencies, and these give every document a probability for each
domain. Each document then gets a rate, how often to read it, such that the
expected tokens of every domain match the targets. The rates are found by
projected gradient steps on the squared differences; each step is one aggregation
over all documents and returns as many numbers as there are domains.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm.storage import stored

#: Groups of letters whose frequencies tell domains apart; all other characters form one more.
LETTERS = ["[äöüßÄÖÜ]", "[éèêçàÉÈÊÇÀ]", "[ñóíáúÑÓÍÁÚ]", "[wkWK]", "[yhYH]", "[zcqZCQ]"]
GROUPS = len(LETTERS) + 1
EVIDENCE = 60  # letters that count as independent evidence; more would make every text certain
STEPS = 30
TOLERANCE = 1e-6


def _letter_counts(text: Column) -> Column:
    found = F.array(*[F.regexp_count(text, F.lit(x)).cast("double") for x in LETTERS], F.length(text).cast("double"))
    return F.transform(F.array(found), lambda x: F.concat(
        F.slice(x, 1, len(LETTERS)),
        F.array(F.aggregate(F.slice(x, 1, len(LETTERS)), x[len(LETTERS)], lambda rest, n: rest - n))))[0]


def _sum_arrays(column: str, size: int) -> Column:
    return F.array(*[F.coalesce(F.sum(F.col(column)[i]), F.lit(0.0)) for i in range(size)])


def domain_table(described: DataFrame, domains: list[str]) -> DataFrame:
    """Log prior and log letter frequencies of each domain, from rows with ``_label`` and ``_letters``."""
    return (described.filter(F.col("_label").isin(domains)).groupBy("_label")
            .agg(F.count("*").alias("n"), _sum_arrays("_letters", GROUPS).alias("letters")))


def _memberships(table: dict[str, tuple[int, list[float]]], domains: list[str]) -> Column:
    """Probability of each domain given ``_letters``; domains without labelled rows get none."""
    rows = sum(n for n, _ in table.values())
    if not rows:
        return F.array(*[F.lit(1 / len(domains))] * len(domains))
    total = F.aggregate("_letters", F.lit(0.0), lambda a, x: a + x)
    weight = F.least(F.lit(1.0), EVIDENCE / F.greatest(total, F.lit(1.0)))
    scores = []
    for domain in domains:
        n, letters = table.get(domain, (0, []))
        if not n:
            scores.append(F.lit(-700.0))
            continue
        all_letters = sum(letters) + GROUPS
        evidence = sum((F.col("_letters")[i] * math.log((x + 1) / all_letters) for i, x in enumerate(letters)),
                       F.lit(0.0))
        scores.append(math.log(n / rows) + weight * evidence)
    highest = F.greatest(*scores) if len(scores) > 1 else scores[0]
    raised = [F.exp(s - highest) for s in scores]
    return F.array(*[x / sum(raised[1:], raised[0]) for x in raised])


def _rate(steps: list[list[float]], start: float, least: float) -> Column:
    """A document's rate after projected steps, each a change for each domain."""
    rate = F.lit(start)
    for step in steps:
        change = sum((F.col("_share")[k] * x for k, x in enumerate(step)), F.lit(0.0))
        rate = F.greatest(F.lit(least), rate - change)
    return rate


def mix(spark: SparkSession, docs: DataFrame, domain_column: str, targets: dict[str, float],
        total_tokens: float | None = None, keep_text: bool = True, least: float = 0.0) -> DataFrame:
    """``docs`` with ``n_tokens`` (words), ``domains`` (probability by domain) and ``rate``.

    ``targets`` gives the wanted share of tokens of each domain; ``domain_column``
    labels documents for the classifier (null or other labels teach nothing).
    ``total_tokens`` is the size of the mix; by default it is the smallest at which
    no domain is thinned out. Single documents may still get a rate below 1, but none
    below ``least``; the default size grows as far as that takes. A null text counts as
    empty; texts without words have rate 1. All rows and other columns are kept;
    ``keep_text=False`` leaves out the text.
    """
    domains = sorted(targets)
    wanted = np.array([targets[d] for d in domains]) / sum(targets.values())
    own = {"n_tokens", "domains", "rate"}
    text = F.coalesce("text", F.lit(""))
    rows = (docs.select(*[c for c in docs.columns if c not in own], F.col(domain_column).alias("_label"))
            .withColumn("n_tokens", F.regexp_count(text, F.lit("[^ \\t-\\r]+")).cast("long"))
            .withColumn("_letters", _letter_counts(text)))
    described = stored(spark, rows if keep_text else rows.drop("text"), "letters")
    table = {r["_label"]: (r["n"], r["letters"]) for r in domain_table(described, domains).collect()}
    memberships = _memberships(table, domains)
    shares = stored(spark, described.filter("n_tokens > 0").select("n_tokens", memberships.alias("_share")), "shares")
    steps, start = _solve(shares, wanted, total_tokens, least)
    by_domain = F.map_from_arrays(F.array(*map(F.lit, domains)), F.col("_share"))
    return (described.withColumn("_share", memberships).drop("_letters", "_label")
            .withColumn("domains", by_domain)
            .withColumn("rate", F.when(F.col("n_tokens") > 0, _rate(steps, start, least)).otherwise(1.0))
            .drop("_share"))


def _solve(shares: DataFrame, wanted: np.ndarray, total_tokens: float | None,
           least: float) -> tuple[list[list[float]], float]:
    """Steps that bring the expected tokens of each domain to the targets.

    A step moves each rate by the document's memberships times the differences,
    scaled by the domains' overlap, and raises rates below ``least`` to it.
    """
    n = len(wanted)
    product = [F.sum(F.col("n_tokens") * F.col("_share")[i] * F.col("_share")[j]) for i in range(n) for j in range(n)]
    sizes = [F.sum(F.col("n_tokens") * F.col("_share")[i]) for i in range(n)]
    found = shares.agg(F.array(*product).alias("product"), F.array(*sizes).alias("sizes")).first()
    if found["sizes"][0] is None:
        return [], 1.0
    now, overlap = np.array(found["sizes"]), np.array(found["product"]).reshape(n, n)
    reachable = now > 1e-6 * now.sum()
    asked = np.where(reachable, wanted, 0)
    if not asked.any():
        return [], 1.0
    total = total_tokens or float((now[asked > 0] / asked[asked > 0]).max())
    steps = []
    inverse = np.linalg.pinv(overlap, rcond=1e-9)
    for _ in range(STEPS):
        if least and not total_tokens:  # documents held at the least rate can exceed a domain's target
            total = max(total, float((now[asked > 0] / asked[asked > 0]).max()) * asked.sum())
        difference = now - total * asked / asked.sum()
        if np.abs(difference).max() <= TOLERANCE * total:
            break
        steps.append((inverse @ difference).tolist())
        rated = shares.withColumn("_tokens", F.col("n_tokens") * _rate(steps, 1.0, least))
        now = np.array(rated.agg(F.array(*[F.sum(F.col("_tokens") * F.col("_share")[i]) for i in range(n)])
                                 .alias("sizes")).first()["sizes"])
    return steps, 1.0


def repeat_by_rate(docs: DataFrame) -> DataFrame:
    """Each row of a mix as often as its rate says; a hash of the row's id decides about
    the fraction, so the same input gives the same mix."""
    whole = F.floor(F.col("rate") + 1e-6)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    copies = (whole + (chance < F.col("rate") + 1e-6 - whole).cast("int")).cast("int")
    return docs.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies))).drop("_copy")
