"""PII detection and redaction using weak supervision (Ratner et al., 2016).

Regex, gazetteer and context labelers vote on candidate spans. Expectation-maximisation estimates
each labeler's reliability from their agreement and turns the votes into soft labels, which are used
to train a span classifier. Matches of a base entity type are always accepted if they pass validation
and always rejected if they fail; the classifier adds spans of the other types.

All text processing uses built-in Spark functions within each row. Models are fitted on counts of
evidence combinations, whose number is bounded by the labelers regardless of corpus size.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    count,
    decode,
    element_at,
    encode,
    exp,
    format_string,
    from_json,
    get,
    greatest,
    inline_outer,
    isnotnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)

from breachlens.llm.corpus import sanitize_text
from breachlens.llm.expressions import let, prefix_scan
from breachlens.llm.logistic import fit_logistic, sigmoid
from breachlens.llm.pii_labelers import ENTITY_TYPES, LABELER_VOTES, extract_candidates
from breachlens.scratch import materialize

# Prior probability that a candidate is PII.
PRIOR_PROBABILITY = 0.2
# Prior accuracy of a labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.92, 50
_RELIABILITY_RANGE = (0.5, 0.995)
_EM_STEPS = 500
_PENALTY = 0.05
_BIAS = "bias"
_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class PiiModel:
    """PII span classifier trained on labeler votes.

    Attributes:
        reliabilities: Estimated accuracy of each labeler when it does not abstain.
        weights: Classifier feature weights for each entity type.
    """

    reliabilities: dict[str, float]
    weights: list[dict[str, float]]

    @classmethod
    def fit(cls, df: DataFrame) -> "PiiModel":
        """Fit the model on all candidates in the ``candidates`` column."""
        candidates = df.select(inline_outer("candidates")).filter(isnotnull("kind"))
        groups = sorted(
            candidates.groupBy("kind", "evidence").agg(count("*").alias("n")).collect()
        )
        votes = _build_indicator_matrix(groups, list(LABELER_VOTES)) * list(
            LABELER_VOTES.values()
        )
        reliabilities = estimate_reliabilities(
            votes, np.array([group.n for group in groups])
        )
        soft_labels = sigmoid(
            _log_odds(PRIOR_PROBABILITY) + votes @ _log_odds(reliabilities)
        )
        type_ids = np.array([group.kind for group in groups])
        weights = [
            _train_classifier(
                [g for g in groups if g.kind == type_id],
                soft_labels[type_ids == type_id],
            )
            for type_id in range(len(ENTITY_TYPES))
        ]
        return cls(dict(zip(LABELER_VOTES, reliabilities.tolist())), weights)

    def spans(self, candidates: Column, threshold: float) -> Column:
        """Return the candidates classified as PII, sorted by start offset and entity type.

        Each span has ``kind``, ``start``, an exclusive ``end``, ``is_base`` and the classifier's
        ``probability``. The classifier never adds a span nested within another.
        """
        weights = from_json(lit(json.dumps(self.weights)), "array<map<string, double>>")
        type_names = lit([entity_type.name for entity_type in ENTITY_TYPES])

        def classify(candidate: Column) -> Column:
            type_weights = weights[candidate.kind]
            log_odds = aggregate(
                candidate.evidence,
                type_weights[_BIAS],
                lambda acc, x: acc + coalesce(type_weights[x], lit(0)),
            )
            return struct(
                type_names[candidate.kind].alias("kind"),
                candidate.start.alias("start"),
                candidate.end.alias("end"),
                isnotnull(candidate.check).alias("is_base"),
                (1 / (1 + exp(-log_odds))).alias("probability"),
            )

        valid = F.filter(
            candidates, lambda candidate: coalesce(candidate.check, lit(True))
        )
        classified = transform(sort_array(valid), classify)
        accepted = F.filter(
            classified, lambda span: span.is_base | (span.probability >= threshold)
        )
        return let(accepted, _drop_nested_spans)


def find_personal_data(documents: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Fit a model on the documents and return ``doc_id`` and the PII ``spans`` for each row.

    A null or empty text has no spans. Rows with null or duplicate ids are processed normally,
    other columns are ignored, and empty input yields no rows.
    """
    candidates_df = documents.select(
        "doc_id", extract_candidates(sanitize_text()).alias("candidates")
    )
    candidates_df = materialize(candidates_df, "pii-candidates")
    spans = PiiModel.fit(candidates_df).spans(col("candidates"), threshold)
    return candidates_df.select("doc_id", spans.alias("spans"))


def redact_personal_data(documents: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Replace each PII span in ``text`` with an entity type placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's type. Null texts, texts without spans and
    all other columns are unchanged. The texts are read twice and never shuffled.
    """
    candidates = extract_candidates(sanitize_text())
    spans = PiiModel.fit(documents.select(candidates.alias("candidates"))).spans(
        candidates, threshold
    )
    return documents.withColumn(
        "text", let(spans, lambda row_spans: redact_spans(col("text"), row_spans))
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its entity type placeholder. ``spans`` must be sorted by start."""

    # UTF-32 allows constant-time indexing. Prefix each slice with its own byte order mark (BOM)
    # so the decoder never mistakes a character of the text for one.
    def redact(encoded: Column, max_ends: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            content = substring(encoded, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_UTF32_BOM), content), "UTF-32")

        def replace_span(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = format_string("[%s]", upper(span.kind))
            return when(
                span.start >= prev_end,
                concat(decode_slice(prev_end, span.start), placeholder),
            )

        suffix = decode_slice(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, replace_span), ""), suffix)

    running_max = _running_max_end(spans)
    redacted = let(
        encode(text, "UTF-32"),
        lambda encoded: let(running_max, lambda ends: redact(encoded, ends)),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by EM over rows of votes (1, 0, -1) weighted by ``counts``.

    Only rows with multiple votes are informative. The more often a labeler is the sole voter, the
    more weight its prior gets, so a few conflicts do not dominate its estimate. Estimates are
    clipped so that no labeler is worse than chance or perfectly accurate.
    """
    has_overlap = np.count_nonzero(votes, axis=1) > 1
    solo_votes = counts[~has_overlap] @ (votes[~has_overlap] != 0)
    total_votes = counts @ (votes != 0)
    pseudo_counts = PRIOR_VOTES + solo_votes * (solo_votes / np.maximum(total_votes, 1))
    votes = votes[has_overlap]
    counts = counts[has_overlap]
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_EM_STEPS):
        posterior = sigmoid(votes @ _log_odds(reliabilities))
        correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        estimate = (correct + PRIOR_RELIABILITY * pseudo_counts) / (
            counts @ (votes != 0) + pseudo_counts
        )
        previous = reliabilities
        reliabilities = estimate.clip(*_RELIABILITY_RANGE)
        if np.allclose(previous, reliabilities, rtol=0, atol=1e-9):
            break
    return reliabilities


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of the spans' end offsets, including the current span."""
    return prefix_scan(transform(spans, lambda span: span.end), greatest)


def _drop_nested_spans(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: span.is_base | (i == 0) | (span.end > get(max_ends, i - 1)),
        )

    return let(_running_max_end(spans), filter_spans)


def _train_classifier(groups: list[Row], soft_labels: np.ndarray) -> dict[str, float]:
    """Fit a logistic regression on soft labels and return its weights by feature name.

    Each evidence group is also added with its votes masked, at a tenth of the weight, so the model
    learns to rely on the non-voting features when the labelers abstain.
    """
    if not groups:
        return {_BIAS: float(_log_odds(PRIOR_PROBABILITY))}
    names = sorted({name for group in groups for name in group.evidence})
    features = np.hstack(
        [np.ones((len(groups), 1)), _build_indicator_matrix(groups, names)]
    )
    masked = features * [name not in LABELER_VOTES for name in (_BIAS, *names)]
    counts = np.array([group.n for group in groups], float)
    model = fit_logistic(
        np.vstack([features, masked]),
        np.tile(soft_labels, 2),
        np.r_[counts, counts / 10],
        _PENALTY,
    )
    return dict(zip((_BIAS, *names), model.coefficients.tolist()))


def _build_indicator_matrix(groups: list[Row], names: list[str]) -> np.ndarray:
    indicators = [[name in group.evidence for name in names] for group in groups]
    return np.array(indicators, float).reshape(len(groups), len(names))


def _log_odds(probability: float | np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
