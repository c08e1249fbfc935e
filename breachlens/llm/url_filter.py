"""Rule-based URL filtering with a fallback to two character-level language models.

One variable-order Markov model is trained on the URLs that the rules allow, and another on those
they block. Each uses the longest context the data supports, interpolated with lower orders by
Witten-Bell smoothing. A URL's score is its per-character log-likelihood ratio, which is converted
to a probability by a logistic regression fitted on held-out URLs.

All URL processing uses built-in Spark functions.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_repeat,
    array_sort,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    md5,
    pmod,
    regexp_extract,
    regexp_replace,
    right,
    sequence,
    size,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from breachlens.llm.corpus import sanitize_text
from breachlens.llm.expressions import let
from breachlens.llm.logistic import fit_logistic
from breachlens.operators.skew import Salting, unique_column_name
from breachlens.scratch import materialize

ALLOW, BLOCK = "allow", "block"
MAX_ORDER = 4
# Prune contexts that precede less than this fraction of all characters. That leaves at most 10,000
# per order, so the models stay under 16 MB regardless of corpus size.
MIN_CONTEXT_SHARE = 1e-4
CALIBRATION_FRACTION = 0.2

# The alphabet: an end marker, printable ASCII, and one symbol for all other characters.
_START, _END, _OTHER = "\x1e", "\x1f", "\x7f"
_ALPHABET_SIZE = ord(_OTHER) - ord(_END) + 1
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """Host and path, as in ``example.net/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A calibrated likelihood-ratio classifier built from the two language models.

    Attributes:
        contexts: The blocked-to-allowed ``log_ratios`` of every next symbol, per ``context``.
        intercept: The log odds of blocking at a score of 0.
        slope: The change in log odds per unit of score.
    """

    contexts: DataFrame
    intercept: float
    slope: float

    @classmethod
    def fit(cls, examples: DataFrame) -> "UrlModel":
        """Fit the model on every distinct ``url`` that has a ``verdict``.

        If either verdict is missing from the calibration set, all probabilities are 0.5.
        """
        urls = examples.filter(isnotnull("verdict")).select(
            sanitize_text("url").alias("url"),
            (col("verdict") == BLOCK).alias("blocked"),
        )
        urls = materialize(urls.distinct(), "url-examples")
        is_holdout = pmod(xxhash64("url"), lit(1000)) < 1000 * CALIBRATION_FRACTION
        contexts = materialize(
            _log_ratios(_context_counts(urls.filter(~is_holdout))), "url-model"
        )
        scores = _score_urls(urls.filter(is_holdout), contexts, "blocked")
        # Scores are logs of smoothed ratios, so rounding leaves few bins to collect.
        bins = scores.groupBy(F.round("score", 2)).agg(
            count_if("blocked"), F.count("*")
        )
        score, blocked, total = np.reshape(sorted(bins.collect()), (-1, 3)).T
        if not 0 < blocked.sum() < total.sum():
            return cls(contexts, 0.0, 0.0)
        features = np.stack([np.ones(len(score)), score], axis=1)
        fit = fit_logistic(features, blocked / total, total, penalty=1e-3)
        return cls(contexts, *fit.coefficients.tolist())

    def with_scores(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Add or replace the ``score`` and ``p_block`` columns, computed from each row's ``url``.

        Other columns are preserved. Each distinct URL is scored once, and null is treated as empty.
        """
        join_key = unique_column_name(df, "digest")
        urls = df.select(sanitize_text("url").alias("url")).distinct()
        scores = _score_urls(urls, self.contexts).withColumnRenamed("digest", join_key)
        keyed = df.drop("score").withColumn(join_key, _digest(sanitize_text("url")))
        scored = (
            Salting.measure(keyed, [join_key])
            .join(keyed, scores, spread_by)
            .drop(join_key)
        )
        log_odds = self.intercept + self.slope * col("score")
        return scored.withColumn("p_block", 1 / (1 + exp(-log_odds)))


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest matching rule applies, with ties broken by list order. The host follows the first
    ``://`` and is ASCII-lowercased. Host and path are empty if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    longest_match = coalesce(
        *matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
    return parsed.withColumn("outcome", longest_match).select(
        *parsed.columns, "outcome.*"
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], threshold: float = 0.5
) -> DataFrame:
    """Run ``apply_rules``, add ``score`` and ``p_block``, and use the model where no rule matches.

    The model blocks URLs whose probability exceeds the threshold. A null URL is treated as empty.
    Returns one row per input row, so empty input gives empty output. Other columns are ignored.
    """
    labelled = apply_rules(pages, rules)
    scored = UrlModel.fit(labelled).with_scores(labelled, "page_id")
    model_verdict = when(col("p_block") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", model_verdict))


def _digest(url: Column) -> Column:
    return unhex(md5(url))


def _extract_ngrams(urls: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each URL into one row per symbol, with its context and the symbol in ``gram``."""
    symbols = lower(regexp_replace("url", "[^ -~]", _OTHER))
    # Cast to binary, because indexing into a string takes time linear in the offset.
    padded = concat(lit(_START * MAX_ORDER), symbols, lit(_END)).cast("binary")
    starts = sequence(lit(1), length("marked") - MAX_ORDER)
    ngrams = transform(
        starts, lambda i: substring("marked", i, MAX_ORDER + 1).cast("string")
    )
    urls = urls.select(
        _digest(col("url")).alias("digest"), *extra_cols, padded.alias("marked")
    )
    return urls.select("digest", *extra_cols, explode(ngrams).alias("gram"))


def _context(order: int) -> Column:
    return substring("gram", MAX_ORDER + 1 - order, order)


def _symbol() -> Column:
    return F.ascii(substring("gram", MAX_ORDER + 1, 1)) - ord(_END)


def _context_counts(urls: DataFrame) -> DataFrame:
    """Count the symbols that follow each frequent ``context`` in allowed and in blocked URLs."""
    labels = {"allowed": ~col("blocked"), "blocked": col("blocked")}
    ngrams = _extract_ngrams(urls, "blocked").groupBy("gram")
    ngrams = materialize(
        ngrams.agg(*(count_if(labels[k]).alias(k) for k in labels)), "url-grams"
    )
    total = F.sum(col("allowed") + col("blocked"))
    min_count = MIN_CONTEXT_SHARE * (ngrams.agg(total).first()[0] or 0)
    context = explode(array(*map(_context, range(MAX_ORDER + 1))))
    transitions = (
        ngrams.select(context.alias("context"), _symbol().alias("symbol"), *labels)
        .groupBy("context", "symbol")
        .agg(*(F.sum(label).alias(label) for label in labels))
    )

    def collect_counts(label: str) -> Column:
        counts = map_from_entries(collect_list(struct("symbol", label)))
        return counts.alias(label)

    def to_dense(label: str) -> Column:
        symbols = sequence(lit(0), lit(_ALPHABET_SIZE - 1))
        return transform(symbols, lambda symbol: coalesce(col(label)[symbol], lit(0)))

    contexts = transitions.groupBy("context").agg(
        total.alias("seen"), *map(collect_counts, labels)
    )
    frequent = contexts.filter(col("seen") >= min_count).withColumns(
        {k: to_dense(k) for k in labels}
    )
    return materialize(frequent, "url-contexts")


def _log_ratios(counts: DataFrame) -> DataFrame:
    """Compute each context's log ratios, smoothing over its suffixes (which are also frequent)."""
    orders = sequence(lit(0), length("context"))
    suffix = explode(transform(orders, lambda order: right("context", order)))
    suffix_counts = struct(length("suffix").alias("order"), "allowed", "blocked")
    suffix_chains = (
        counts.select("context", suffix.alias("suffix"))
        .join(counts.withColumnRenamed("context", "suffix"), "suffix")
        .groupBy("context")
        .agg(array_sort(collect_list(suffix_counts)).alias("chain"))
    )
    uniform = array_repeat(lit(1 / _ALPHABET_SIZE), _ALPHABET_SIZE)
    allowed, blocked = (
        aggregate(f"chain.{label}", uniform, _smooth_witten_bell)
        for label in ("allowed", "blocked")
    )
    log_ratios = zip_with(blocked, allowed, lambda b, a: log(b / a).cast("float"))
    return suffix_chains.select("context", log_ratios.alias("log_ratios"))


def _smooth_witten_bell(shorter: Column, counts: Column) -> Column:
    """Interpolate with the lower-order distribution, at one pseudo-count per distinct symbol seen."""
    total = aggregate(counts, lit(0.0), lambda acc, count: acc + count)
    distinct = greatest(size(array_remove(counts, 0)), lit(1))
    return let(
        struct(total.alias("total"), distinct.alias("distinct")),
        lambda n: zip_with(
            counts,
            shorter,
            lambda count, p: (count + n.distinct * p) / (n.total + n.distinct),
        ),
    )


def _score_urls(urls: DataFrame, contexts: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each URL's ``digest`` and mean log ratio, using each symbol's longest known context."""
    ngrams = _extract_ngrams(urls, *extra_cols)
    orders = range(MAX_ORDER, -1, -1)
    for order in orders:
        model = broadcast(contexts.toDF(f"context_{order}", f"log_ratios_{order}"))
        ngrams = ngrams.join(model, _context(order) == col(f"context_{order}"), "left")
    log_ratio = coalesce(*(get(f"log_ratios_{n}", _symbol()) for n in orders), lit(0.0))
    return ngrams.groupBy("digest", *extra_cols).agg(avg(log_ratio).alias("score"))
