"""URL filtering with explicit rules, falling back to a character-level language model classifier.

Two variable-order Markov models with Witten-Bell smoothing (1991) are trained on accepted and
rejected URLs. A URL's score is their log-likelihood ratio per character. Platt scaling on held-out
URLs calibrates the score into a probability of rejection.

The log-likelihood ratio is a sum of one weight per n-gram in the URL, so the models are stored as a
weight table that grows with the training data and is never pruned. The most frequent n-grams are
broadcast; the rest are looked up with a join.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import cache, partial, reduce
from itertools import chain
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockclock.llm.frames import (
    array_literal,
    get_shuffle_partitions,
    unique_column_name,
    stored,
    expand_struct,
)
from dockclock.llm.texts import lower_ascii, batched_text_udf
from dockclock.operators.skew import join_salted

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_REPLACE_SENTINELS = str.maketrans(
    dict.fromkeys(_START + _END, "\N{REPLACEMENT CHARACTER}")
)
_ALPHABET_SIZE = 256
_HELD_OUT_FOLDS = 5
# Weights are fixed-point integers, so scores do not depend on how sums are split across tasks.
_UNITS_PER_NAT = 2**24


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


class UrlModel(NamedTuple):
    """N-gram weights, maximum context length, and coefficients that map a score to log-odds.

    ``frequent`` maps each broadcast n-gram to its weight and whether it has a continuation in
    ``rare``, the table of remaining n-grams.
    """

    frequent: dict[str, tuple[int, bool]]
    rare: DataFrame | None
    order: int
    slope: float = 1.0
    intercept: float = 0.0


def _extract_ngrams(url: str, order: int) -> list[str]:
    """Return each character, and the end sentinel, with up to ``order`` preceding characters."""
    padded = _START + url.lower().translate(_REPLACE_SENTINELS) + _END
    return [padded[max(end - order - 1, 0) : end] for end in range(2, len(padded) + 1)]


def _ngram_context() -> Column:
    return F.expr("left(gram, length(gram) - 1)")


def _count_ngrams(labelled: DataFrame, order: int, smoothing: float) -> DataFrame:
    """Count each ``gram`` per label as ``n``, with its context's ``total`` and ``escape`` count."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {False: Counter(), True: Counter()}
            for row in batch.to_pylist():
                counts[row["rejected"]].update(_extract_ngrams(row["url"], order))
            for label, grams in counts.items():
                if grams:
                    columns = [list(grams), [label] * len(grams), list(grams.values())]
                    yield pa.record_batch(columns, names=["longest", "rejected", "n"])

    # Window partitions stay small: a context has at most one row per distinct character.
    context_window = Window.partitionBy("rejected", _ngram_context())
    continuation_count = F.count("*").over(context_window)
    return (
        labelled.mapInArrow(count_per_batch, "longest string, rejected boolean, n long")
        .selectExpr("*", "explode(sequence(1, length(longest))) AS size")
        .groupBy("rejected", F.expr("right(longest, size) AS gram"))
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "total": F.sum("n").over(context_window),
                "escape": smoothing * continuation_count,
            }
        )
    )


def _compute_ngram_weights(counts: DataFrame, order: int) -> DataFrame:
    """Compute each ``gram``'s log-likelihood ratio ``weight`` and frequency bucket ``level``.

    Given a character's lower-order probability ``shorter``, its interpolated probability is
    ``(n + escape * shorter) / (total + escape)``. This factorises into ``shorter``, a context
    factor and an n-gram factor. Each factor is 1 if its context or n-gram is unseen.
    """
    grams_by_size = [
        counts.filter("length(gram) = 1").withColumn(
            "shorter", F.lit(1 / _ALPHABET_SIZE)
        )
    ]
    for size in range(2, order + 2):
        lower_order = grams_by_size[-1].selectExpr(
            "rejected",
            "gram AS suffix",
            "(n + escape * shorter) / (total + escape) AS shorter",
        )
        grams = counts.filter(F.length("gram") == size).selectExpr(
            "*", "substr(gram, 2) AS suffix"
        )
        grams_by_size.append(
            stored(grams.join(lower_order, ["rejected", "suffix"]).drop("suffix"))
        )
    gram_factors = reduce(DataFrame.unionByName, grams_by_size).selectExpr(
        "rejected", "gram", "n", "log1p(n / (escape * shorter)) AS factor"
    )
    context_factors = (
        counts.select("rejected", _ngram_context().alias("gram"), "total", "escape")
        .distinct()
        .selectExpr("rejected", "gram", "total", "ln(escape / (total + escape))")
    )
    return (
        gram_factors.union(context_factors)
        .groupBy("gram")
        .agg(
            F.expr(
                f"sum(bigint(if(rejected, factor, -factor) * {_UNITS_PER_NAT})) AS weight"
            ),
            F.expr("floor(8 * log2(max(n))) AS level"),
        )
    )


def _split_by_frequency(
    weights: DataFrame, order: int, broadcast_grams: int
) -> UrlModel:
    """Collect the top frequency buckets to the driver, up to ``broadcast_grams`` n-grams in all."""
    capacity = broadcast_grams
    frequent = weights.withColumn("continued", F.lit(False))
    rare = None
    for level, gram_count in sorted(
        weights.groupBy("level").count().collect(), reverse=True
    ):
        capacity -= gram_count
        if capacity < 0:
            rare = weights.filter(F.col("level") <= level).drop("level")
            contexts = rare.select(
                _ngram_context().alias("gram"), F.lit(True).alias("continued")
            )
            frequent = weights.filter(F.col("level") > level)
            frequent = frequent.join(contexts.distinct(), "gram", "left")
            break
    table = frequent.fillna({"continued": False}).toArrow().to_pydict()
    entries = zip(table["weight"], table["continued"], strict=True)
    return UrlModel(dict(zip(table["gram"], entries, strict=True)), rare, order)


def _sum_frequent_weights(
    frequent: Mapping, order: int, urls: list[str]
) -> list[tuple]:
    """Return each URL's length, total frequent n-gram weight, and candidate rare n-grams."""

    @cache
    def may_be_rare(gram: str) -> bool:
        if gram in frequent or not gram:
            return gram not in frequent
        context = gram[:-1]
        return frequent[context][1] if context in frequent else may_be_rare(context)

    def look_up(grams: list[str]) -> tuple[int, list[str]]:
        weight = sum(frequent[gram][0] for gram in grams if gram in frequent)
        return weight, list(filter(may_be_rare, grams))

    @cache
    def look_up_suffixes(gram: str) -> tuple[int, list[str]]:
        return look_up([gram[start:] for start in range(len(gram) + 1)])

    def sum_url_weights(url: str) -> tuple[int, int, list[str]]:
        grams = _extract_ngrams(url, order)
        weights, rare_candidates = zip(
            look_up([_START]), *map(look_up_suffixes, grams), strict=True
        )
        return len(grams), sum(weights), list(chain(*rare_candidates))

    return list(map(sum_url_weights, urls))


def score_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``url_score``, the rejected-to-accepted log-likelihood ratio in nats per character."""
    sum_weights_udf = batched_text_udf(
        partial(_sum_frequent_weights, model.frequent, model.order),
        "length bigint, weight bigint, unknown array<string>",
    )
    if model.rare is None:
        sums = sum_weights_udf("url")
        return pages.withColumn(
            "url_score", sums.weight / sums["length"] / _UNITS_PER_NAT
        )
    join_key = unique_column_name(pages, "key")
    url = F.coalesce("url", F.lit(""))
    url_hash = F.unhex(F.md5(url)).alias(join_key)
    # URLs are small but expensive to score, so size-based partitioning would yield too few tasks.
    distinct_urls = pages.select(url.alias("url")).distinct()
    distinct_urls = distinct_urls.repartition(
        get_shuffle_partitions(pages), F.xxhash64("url")
    )
    sums = stored(
        distinct_urls.select(url_hash, sum_weights_udf("url").alias("sums")).select(
            join_key, "sums.*"
        )
    )
    rare_weights = join_salted(
        sums.select(join_key, F.explode("unknown").alias("gram")), model.rare, ["gram"]
    )
    scores = (
        sums.select(join_key, "length", "weight")
        .union(rare_weights.select(join_key, F.lit(0), "weight"))
        .groupBy(join_key)
        .agg((F.sum("weight") / F.sum("length") / _UNITS_PER_NAT).alias("url_score"))
    )
    keyed_pages = pages.drop("url_score").withColumn(join_key, url_hash)
    return join_salted(keyed_pages, scores, [join_key], "left").drop(join_key)


def _fit_platt_scaling(histogram: np.ndarray) -> tuple[float, float]:
    """Fit a logistic slope and intercept to rows of (score, rejected count, URL count).

    A weak prior of slope 1 and intercept 0 keeps the fit finite on small or separable datasets.
    """
    scores, rejected, counts = histogram.reshape(-1, 3).T
    features = np.stack([scores, np.ones_like(scores)])
    coefs = prior = np.array([1.0, 0.0])
    l2_strength = np.array([0.01, 0.1])

    def loss(coefs: np.ndarray) -> float:
        logits = coefs @ features
        penalty = l2_strength @ (coefs - prior) ** 2 / 2
        return counts @ np.logaddexp(0, logits) - rejected @ logits + penalty

    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -coefs @ features))
        gradient = features @ (counts * probs - rejected) + l2_strength * (
            coefs - prior
        )
        hessian = (features * counts * probs * (1 - probs)) @ features.T + np.diag(
            l2_strength
        )
        step = np.linalg.solve(hessian, gradient)
        coefs = min((coefs - step / 2**halvings for halvings in range(12)), key=loss)
    return float(coefs[0]), float(coefs[1])


def train_url_model(
    labelled: DataFrame,
    order: int = 5,
    smoothing: float = 64,
    broadcast_grams: int = 200_000,
) -> UrlModel:
    """Train on ``url`` and ``rejected``, using 80% for n-gram counts and 20% for calibration.

    Each distinct character after a context adds ``smoothing`` pseudo-counts for backing off to the
    next shorter context. With 1, as in the original method, the models overfit to ids in
    mislabelled URLs. At most ``broadcast_grams`` n-grams are broadcast, which affects performance
    but not scores.

    Rows with a null are dropped, and duplicate rows are each counted. Unless both labels are
    present, the model gives every URL a probability of 0.5.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("need order >= 1 and smoothing > 0")
    labelled = labelled.selectExpr(
        "make_valid_utf8(url) AS url", "boolean(rejected)"
    ).dropna()
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(_HELD_OUT_FOLDS)) == 0
    counts = stored(_count_ngrams(labelled.filter(~is_held_out), order, smoothing))
    if counts.select("rejected").distinct().count() < 2:
        return UrlModel({"": (0, False)}, None, order)
    model = _split_by_frequency(
        stored(_compute_ngram_weights(counts, order)), order, broadcast_grams
    )
    # Safe to collect: scores are averages of bounded terms, so rounding leaves few distinct values.
    histogram = (
        score_urls(labelled.filter(is_held_out), model)
        .groupBy(F.round("url_score", 3))
        .agg(F.count_if("rejected"), F.count("*"))
        .collect()
    )
    slope, intercept = _fit_platt_scaling(np.array(sorted(histogram), float))
    return model._replace(slope=slope, intercept=intercept)


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the longest matching ``rule``, and its ``verdict``.

    The host follows the first "://", with A to Z lowercased. A null URL, or one without "://", has
    an empty host and path. Ties on length go to the first rule listed. If no rule matches, ``rule``
    and ``verdict`` are null.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rules_array = array_literal(
        [rule._asdict() for rule in sorted_rules],
        "struct<verdict: string, host: string, path: string>",
    )

    def matches_rule(rule: Column) -> Column:
        host_matches = F.endswith(
            F.concat(F.lit("."), "host"), F.concat(F.lit("."), rule.host)
        )
        return host_matches & F.startswith("path", rule.path)

    best_match = F.get(F.filter(rules_array, matches_rule), 0)
    result = F.struct(
        F.concat(best_match.host, best_match.path).alias("rule"),
        best_match.verdict.alias("verdict"),
    )
    return expand_struct(
        pages.withColumns({"host": lower_ascii(host), "path": path}), result
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add the columns of :func:`apply_rules` and :func:`score_urls`, and ``block_probability``.

    If no rule matches, a URL is blocked when its probability is strictly above ``threshold``.
    Each full URL is classified independently, so duplicate rows and nulls in other columns have no
    effect. A null URL is scored as an empty string. Empty input produces empty output.
    """
    log_odds = model.slope * F.col("url_score") + model.intercept
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return (
        apply_rules(score_urls(pages, model), rules)
        .withColumn("block_probability", 1 / (1 + F.exp(-log_odds)))
        .withColumn("verdict", F.coalesce("verdict", model_verdict))
    )
