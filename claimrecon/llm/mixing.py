"""Rates at which to draw documents so that their domains reach target shares of the tokens.

A classifier trained on labelled documents says how likely each document
belongs to each domain. Projected-gradient least squares then fits a rate of
at least ``min_rate`` for each document, so that the expected tokens per
domain match the targets. Each step is one aggregation over the corpus; only
a few numbers per domain reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrecon.operators.sizing import materialize

WORD_BUCKETS = 1 << 16
MAX_LABELLED = 20_000


def words(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x09-\x0D\x20]+")


def bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_BUCKETS)).cast("int")


def train(documents: DataFrame, labelled: DataFrame, domains: list[str], max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Naive Bayes over hashed words: ``bucket`` and ``weights``, the log-likelihood per domain. Bucket -1 holds the priors.

    ``labelled`` has doc_id and domain. At most ``max_labelled`` of its rows,
    picked by the hash of doc_id, are learnt from. Rows with other domains or
    NULLs are ignored. A domain without labelled texts can't be told from the
    others and gets no share of any document; if none has any, all weigh the same.
    """
    sample = labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull()).select("doc_id", "domain").orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(max_labelled)
    known = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    seen = known.select("domain", F.explode(F.array_distinct(words(F.col("text")))).alias("word")).groupBy("domain", bucket(F.col("word")).alias("bucket")).count()
    texts = known.groupBy("domain").count().withColumn("bucket", F.lit(-1))
    counts = materialize(seen.unionByName(texts), "words")  # at most one row per domain and bucket
    total = {row["domain"]: row["n"] for row in counts.where("bucket >= 0").groupBy("domain").agg(F.sum("count").alias("n")).collect()}
    n_texts = {row["domain"]: row["count"] for row in counts.where("bucket < 0").collect()}
    per_bucket = counts.groupBy("bucket").pivot("domain", domains).agg(F.sum("count"))
    prior = lambda d: math.log((n_texts.get(d, 0) + 1) / (sum(n_texts.values()) + len(domains))) if n_texts.get(d) or not n_texts else -math.inf
    weights = [F.when(F.col("bucket") < 0, F.lit(prior(d)))
               .otherwise(F.log((F.coalesce(F.col(f"`{d}`"), F.lit(0)) + 0.1) / F.lit(total.get(d, 0) + 0.1 * WORD_BUCKETS))) for d in domains]
    return per_bucket.select("bucket", F.array(*weights).alias("weights"))


def posteriors(documents: DataFrame, model: DataFrame, domains: int) -> DataFrame:
    """doc_id, n_tokens (words) and ``posterior``, an array with the probability of each domain."""
    rows = documents.select("doc_id", F.monotonically_increasing_id().alias("_row"), "text")
    prior = model.where("bucket < 0").select("weights").first()
    prior = F.array(*[F.lit(x) for x in (prior["weights"] if prior else [0.0] * domains)])
    each = rows.select("doc_id", "_row", F.explode(words(F.col("text"))).alias("word"))
    scored = each.select("doc_id", "_row", bucket(F.col("word")).alias("bucket"), (F.col("word") != "").cast("int").alias("is_word")).join(F.broadcast(model), "bucket", "left")
    sums = scored.groupBy("_row", "doc_id").agg(
        F.sum("is_word").alias("n_tokens"), *[F.sum(F.when(F.col("is_word") == 1, F.col("weights")[k])).alias(f"s{k}") for k in range(domains)])
    logs = F.transform(F.arrays_zip(F.array(*[F.coalesce(f"s{k}", F.lit(0.0)) for k in range(domains)]).alias("s"), prior.alias("p")), lambda x: x["s"] + x["p"])
    exps = F.transform("logs", lambda x: F.exp(x - F.array_max("logs")))
    share = F.transform("exps", lambda x: x / F.aggregate("exps", F.lit(0.0), lambda a, b: a + b))
    return sums.withColumn("logs", logs).withColumn("exps", exps).select("doc_id", "n_tokens", share.alias("posterior"))


def fit_rates(members: DataFrame, targets: list[float], min_rate: float = 0.0, steps: int = 40, tolerance: float = 1e-3) -> Column:
    """The ``rate`` of each row of ``members(n_tokens, posterior)`` as an expression of its posterior.

    Minimises the squared distance between expected and target tokens per
    domain. ``targets`` are tokens. Each step moves a rate against the
    posterior-weighted misses, in units of what each domain holds, and
    projects it back to ``min_rate`` or more.
    """
    domains = range(len(targets))
    mass = lambda rate: members.agg(*[F.coalesce(F.sum(rate * F.col("n_tokens") * F.col("posterior")[k]), F.lit(0.0)) for k in domains]).first()
    held = mass(F.lit(1.0))
    misses: list[list[float]] = []

    def rate() -> Column:
        if not misses:
            return F.greatest(F.lit(1.0), F.lit(float(min_rate)))
        history = F.array(*[F.array(*map(F.lit, miss)) for miss in misses])
        return F.aggregate(history, F.lit(1.0), lambda r, miss: F.greatest(F.lit(float(min_rate)), r - sum((F.col("posterior")[k] * miss[k] for k in domains), F.lit(0.0))))

    before = float("inf")
    for _ in range(steps):
        now = mass(rate())
        missed = sum(abs(now[k] - targets[k]) for k in domains if held[k])
        if missed <= tolerance * sum(targets) or before - missed <= tolerance / 10 * sum(targets):
            break  # met, or as near as the least rate allows
        before = missed
        misses.append([(now[k] - targets[k]) / held[k] if held[k] else 0.0 for k in domains])
    return rate()


def mixed(documents: DataFrame, labelled: DataFrame, weights: dict[str, float], growth: float = 1.0, min_rate: float = 0.0) -> DataFrame:
    """doc_id, n_tokens, posterior, rate and copies of every document.

    ``weights`` gives each domain its share of ``growth`` times the corpus's
    tokens. ``copies`` rounds the rate up or down by the hash of doc_id, so
    that copies add up to the rates. A document without words has the prior
    as its posterior. Rows with a NULL or repeated doc_id are rated each; of
    other columns only ``text`` is read. An empty corpus gives no rows.
    """
    domains, total = list(weights), sum(weights.values())
    members = materialize(posteriors(documents, train(documents, labelled, domains), len(domains)), "members")
    tokens = members.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    rate = fit_rates(members, [growth * tokens * w / total for w in weights.values()], min_rate)
    chance = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return members.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))
