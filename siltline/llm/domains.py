"""A classifier that estimates domain probabilities for each text using only DataFrame functions.

The model is naive Bayes over markers: features (words and bucketed text statistics) that are far more common in one
domain than in the rest. Excluding all other features prevents their noise from accumulating in long texts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    log2,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    when,
    xxhash64,
)

from siltline.frames import materialize
from siltline.llm.columns import DOCUMENT_KEY, document_key
from siltline.llm.joins import sized_lookup
from siltline.llm.scratch import scratch_tables

# Minimum ratio of a marker's frequency in its domain to its frequency in the other domains.
_MIN_ENRICHMENT = 8
# Significance threshold for that enrichment, as an approximate negative log p-value.
_MIN_SURPRISE = 11
_SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """The fitted model returned by `fit_domains`.

    Attributes:
        domains: Domain names, in the order used by all other lists and by the posteriors.
        examples: The number of training examples per domain.
        unmarked: The number of training examples per domain that have no marker.
        markers: Each marker's `feature` and its `evidence`, an array of per-domain log-likelihoods.
    """

    domains: list[str]
    examples: list[int]
    unmarked: list[int]
    markers: DataFrame


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    *,
    max_examples: int = 20_000,
) -> DomainClassifier:
    """Fit a classifier for `domains` on document `text`, joining on `doc_id` to get each `domain` from `labels`.

    At most `max_examples` labels are sampled by id hash, which makes them safe to broadcast. All markers found
    in the sample are kept. Null and unlisted domains are ignored, and duplicates are counted once.
    """
    domains = list(domains)
    valid_labels = labels.select("doc_id", "domain").where(col("domain").isin(domains))
    valid_labels = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    sampled_labels = broadcast(
        valid_labels.orderBy(xxhash64("doc_id"), "domain").limit(max_examples)
    )
    count_by_domain = array(*(count_if(col("domain") == domain) for domain in domains))

    with scratch_tables(docs.sparkSession, "domains") as store:
        texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id").distinct()
        examples = store(_with_features(texts).select("doc_id", "domain", "features"))
        domain_sizes = examples.agg(count_by_domain).first()[0]
        doc_features = examples.select(
            "doc_id", "domain", explode("features").alias("feature")
        )
        feature_counts = doc_features.groupBy("feature").agg(
            count_by_domain.alias("counts")
        )
        markers = materialize(_select_markers(feature_counts, domain_sizes), "markers")
        matched_df = _with_evidence(doc_features, markers, len(domains)).where(
            col("evidence").isNotNull()
        )
        matched_df = matched_df.select("doc_id", "domain").distinct()
        unmarked = [
            size - count
            for size, count in zip(
                domain_sizes, matched_df.agg(count_by_domain).first()[0], strict=True
            )
        ]
    return DomainClassifier(domains, domain_sizes, unmarked, markers)


def predict_domains(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Return one row per `DOCUMENT_KEY` and `source`, with the text's `n_tokens`, `n_rows` and `posteriors`.

    Tokens are split on whitespace. Texts without markers, such as null or empty ones, get the domain distribution
    of the training examples without markers. If there were no training examples, the posteriors are uniform.
    """
    group_keys = [*DOCUMENT_KEY, "source", "n_tokens"]
    featurized_df = _with_features(docs.select(*document_key(), "source", "text"))
    # `features` is never empty, but a non-outer explode would make Spark evaluate it again to check for that.
    doc_features = featurized_df.select(
        *group_keys, posexplode_outer("features").alias("place", "feature")
    )
    doc_features = _with_evidence(
        doc_features, classifier.markers, len(classifier.domains)
    )
    is_first = col("place") == 0
    domain_indices = range(len(classifier.domains))
    evidence_sums = array(*(F.sum(col("evidence")[i]) for i in domain_indices))
    aggregated = doc_features.where(is_first | col("evidence").isNotNull()).groupBy(
        *group_keys
    )
    aggregated = aggregated.agg(
        count_if(is_first).alias("n_rows"), evidence_sums.alias("sums")
    )

    priors = _smoothed_proportions(
        classifier.examples, [1 / len(domain_indices)] * len(domain_indices)
    )
    logits = array(
        *(col("sums")[i] / col("n_rows") + math.log(priors[i]) for i in domain_indices)
    )
    exp_logits = [exp(col("logits")[i] - array_max("logits")) for i in domain_indices]
    softmax = array(*(x / sum(exp_logits[1:], exp_logits[0]) for x in exp_logits))
    posteriors = when(
        col("sums")[0].isNull(), lit(_smoothed_proportions(classifier.unmarked, priors))
    ).otherwise(softmax)
    return aggregated.withColumn("logits", logits).select(
        *group_keys, "n_rows", posteriors.alias("posteriors")
    )


def _with_evidence(
    doc_features: DataFrame, markers: DataFrame, num_domains: int
) -> DataFrame:
    """Replace each `feature` with its hash and look up its `evidence`, which is null for non-markers."""
    doc_features, markers = (
        df.withColumn("feature", xxhash64("feature")) for df in (doc_features, markers)
    )
    return sized_lookup(
        doc_features,
        markers,
        "feature",
        numbers=markers.count() * (1 + num_domains),
        row_id=["doc_id"],
    )


def _smoothed_proportions(
    counts: Sequence[int], priors: Sequence[float]
) -> list[float]:
    """Normalize counts to proportions, with additive smoothing towards `priors`."""
    total = sum(counts) + _SMOOTHING
    return [
        (count + _SMOOTHING * prior) / total
        for count, prior in zip(counts, priors, strict=True)
    ]


def _with_features(docs: DataFrame) -> DataFrame:
    """Add `n_tokens` and `features`: the distinct words, plus buckets for repetition and average word length."""
    text = coalesce("text", lit(""))
    tokenized_df = docs.withColumn("words", regexp_extract_all(text, lit(r"\S+"), 0))
    tokenized_df = tokenized_df.withColumns(
        {
            "n_tokens": F.size("words").cast("bigint"),
            "distinct": array_distinct("words"),
        }
    )

    def bucket_ratio(name: str, numerator: Column, denominator: Column) -> Column:
        # The space prevents collisions with word features, which never contain whitespace.
        return concat(
            lit(f"{name} "),
            floor(2 * log2((numerator + 1) / (denominator + 1))).cast("string"),
        )

    n_tokens = col("n_tokens")
    text_stats = array(
        bucket_ratio("repetition", n_tokens, F.size("distinct")),
        bucket_ratio("length", octet_length(text), n_tokens),
    )
    return tokenized_df.withColumn(
        "features", concat(text_stats, col("distinct"))
    ).drop("words", "distinct")


def _select_markers(
    feature_counts: DataFrame, domain_sizes: Sequence[int]
) -> DataFrame:
    """Select marker features from their per-domain example `counts` and compute their log-likelihoods."""
    domain_counts = [col("counts")[i] for i in range(len(domain_sizes))]
    total_count = sum(domain_counts[1:], domain_counts[0])
    num_examples = max(sum(domain_sizes), 1)
    significance_scores = [lit(0.0), lit(0.0)]
    for count, size in zip(domain_counts, domain_sizes, strict=True):
        if size:
            is_enriched = count * (num_examples - size) >= _MIN_ENRICHMENT * size * (
                total_count - count
            )
            significance_scores.append(
                when(
                    is_enriched,
                    count * log(count / total_count * (num_examples / size)),
                )
            )
    likelihoods = [
        (count + _SMOOTHING * total_count / num_examples) / (size + _SMOOTHING)
        for count, size in zip(domain_counts, domain_sizes)
    ]
    markers = feature_counts.where(greatest(*significance_scores) >= _MIN_SURPRISE)
    return markers.select("feature", array(*map(log, likelihoods)).alias("evidence"))
