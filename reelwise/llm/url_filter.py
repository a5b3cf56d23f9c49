"""Rule-based URL filtering, with a character language model fallback for unmatched URLs.

The URLs that rules allow and those that they block each train a variable-order character Markov
model with Witten-Bell smoothing: a long context is weighted by how often it was observed, and the
remaining weight goes to shorter contexts. A URL's score is its per-character log-likelihood ratio.
Held-out rule-labelled URLs calibrate the score into a probability.
Only built-in Spark expressions are used, and the models are kept as DataFrames.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    left,
    lit,
    log,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    rint,
    sort_array,
    struct,
    translate,
    var_pop,
    when,
    xxhash64,
)

from reelwise.operators.relational import skew_aware_join
from reelwise.scratch import materialize

ALLOW, BLOCK = VERDICTS = ("allow", "block")

# Two hashes serve as a surrogate key for the URL in tables with one row per character.
_URL_KEY = ["url_hash", "url_check"]

_BEFORE_START, _AFTER_END = "\x02", "\x03"

# Unseen characters back off to a uniform distribution over an alphabet of this size.
_ALPHABET_SIZE = 128

# One in this many rule-labelled URLs is held out of training for calibration.
_CALIBRATION_FOLDS = 5

# Keeps the calibration finite when all examples of a class have the same score.
_MIN_VARIANCE = 1e-4


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's display name in the output."""
        return self.host + self.path


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], order: int = 5, threshold: float = 0.5
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `score` and `block_probability` per row.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, a URL is
    blocked when its probability exceeds `threshold`. Contexts have up to `order` characters.

    A null URL, or one without `://`, has an empty host and path and is scored as is. If either
    class has no calibration examples, the probability is null and any URL not blocked by a rule is
    allowed. URLs are deduplicated for training. Null and duplicate ids are kept, and other columns
    are ignored. URLs are never truncated, and empty input gives an empty result.
    """
    if any(rule.verdict not in VERDICTS for rule in rules):
        raise ValueError(f"A rule's verdict must be one of {VERDICTS}")
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed = pages.select(
        "page_id",
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        _ascii_lower(url).alias("url"),
    )
    with_rules = materialize(
        parsed.withColumn("fitting", _match_longest_rule(rules))
        .select(*parsed.columns, "fitting.*")
        .withColumns(dict(zip(_URL_KEY, (xxhash64("url"), F.hash("url")))))
    )

    is_holdout = pmod("url_hash", lit(_CALIBRATION_FOLDS)) == 0
    urls = materialize(
        with_rules.groupBy(*_URL_KEY, "url").agg(F.max("label").alias("label"))
    )
    training = urls.withColumn("label", when(~is_holdout, col("label")))
    scores = materialize(compute_likelihood_ratios(training, _URL_KEY, order))
    probability = _fit_calibration(urls.filter(is_holdout).join(scores, _URL_KEY))

    predicted_verdict = when(probability > threshold, BLOCK).otherwise(ALLOW)
    return skew_aware_join(with_rules, scores, _URL_KEY).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("label", predicted_verdict).alias("verdict"),
        "score",
        probability.alias("block_probability"),
    )


def compute_likelihood_ratios(
    urls: DataFrame, key_columns: Sequence[str], order: int
) -> DataFrame:
    """Train on the rows whose `label` is allow or block, and compute a `score` for every `url`.

    The score is log P(blocked) - log P(allowed), averaged over the characters and the end marker.
    """
    padded = concat(lit(_BEFORE_START * order), "url", lit(_AFTER_END))
    ngram = explode(regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}})).")))
    ngrams = urls.select(*key_columns, "label", ngram.alias("gram"))
    counts = materialize(
        ngrams.groupBy("gram").agg(
            *(count_if(col("label") == v).alias(v) for v in VERDICTS)
        )
    )
    scored = skew_aware_join(
        ngrams, materialize(_compute_log_ratios(counts, order)), "gram"
    )
    return scored.groupBy(*key_columns).agg(avg("log_ratio").alias("score"))


def _compute_log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Compute the block-to-allow `log_ratio` for the last character of each full-length n-gram."""
    suffixes = array(*(right("gram", lit(length + 1)) for length in range(order + 1)))
    context = left("ending", F.length("ending") - 1).alias("context")
    exploded = counts.select("*", explode(suffixes).alias("ending")).select(
        "*", context
    )
    suffix_counts = materialize(
        exploded.filter(col(ALLOW) + col(BLOCK) > 0)
        .groupBy("context", "ending")
        .agg(*(F.sum(v).alias(f"{v}_count") for v in VERDICTS))
    )
    context_stats = materialize(
        suffix_counts.groupBy("context").agg(
            *(F.sum(f"{v}_count").alias(f"{v}_total") for v in VERDICTS),
            *(count_if(col(f"{v}_count") > 0).alias(f"{v}_types") for v in VERDICTS),
        )
    )
    lookup_keys = exploded.select("gram", "context", "ending")
    levels = skew_aware_join(lookup_keys, context_stats, "context", "left")
    levels = skew_aware_join(
        levels, suffix_counts.drop("context"), "ending", "left", lookup_keys
    ).fillna(0)
    stat_columns = [
        f"{v}_{stat}" for v in VERDICTS for stat in ("count", "total", "types")
    ]
    sorted_levels = sort_array(collect_list(struct(F.length("context"), *stat_columns)))
    log_ratio = log(_witten_bell("levels", BLOCK) / _witten_bell("levels", ALLOW))
    # Round to multiples of a power of two so that sums are exact regardless of aggregation order.
    rounded = rint(log_ratio * 2**24) / 2**24
    levels_by_ngram = levels.groupBy("gram").agg(sorted_levels.alias("levels"))
    return levels_by_ngram.select("gram", rounded.alias("log_ratio"))


def _witten_bell(levels_column: str, verdict: str) -> Column:
    def interpolate(backoff_prob: Column, level: Column) -> Column:
        count, total, types = (
            level[f"{verdict}_{name}"] for name in ("count", "total", "types")
        )
        return when(
            total > 0, (count + types * backoff_prob) / (total + types)
        ).otherwise(backoff_prob)

    return aggregate(levels_column, lit(1 / _ALPHABET_SIZE), interpolate)


def _fit_calibration(examples: DataFrame) -> Column:
    """Fit P(blocked | score), assuming each class's scores are normal with a shared variance."""
    moments = examples.groupBy("label").agg(
        F.count("*"), avg("score"), var_pop("score")
    )
    by_label = {label: stats for label, *stats in moments.collect()}
    if not by_label.keys() >= set(VERDICTS):
        return lit(None).cast("double")
    (n_allowed, allow_mean, allow_var), (n_blocked, block_mean, block_var) = map(
        by_label.get, VERDICTS
    )
    pooled_var = (n_allowed * allow_var + n_blocked * block_var) / (
        n_allowed + n_blocked
    )
    slope = max(block_mean - allow_mean, 0.0) / max(pooled_var, _MIN_VARIANCE)
    log_odds = slope * (col("score") - (allow_mean + block_mean) / 2) + math.log(
        n_blocked / n_allowed
    )
    return F.round(1 / (1 + exp(-log_odds)), 9)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return a struct of the longest matching rule's name (`rule`) and verdict (`label`)."""
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("label")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, label: string>")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
