"""Corpus resampling to target token shares by domain and source, using only DataFrame functions.

Each document belongs to one source and is softly assigned to domains by a classifier's posteriors. Its sampling
rate is its expected number of copies in the mix. The rates minimise the squared error between each group's expected
and target token counts, normalised by group size. They start at 1 and are fitted by projected gradient descent.

Documents with the same membership (source and posteriors) have the same gradient at every step, so their token
counts are pre-aggregated into one row. Memberships and sources stay on the executors, so neither has a cardinality
limit. Each step needs one lookup and one partial aggregation.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from siltline.frames import materialize, create_report_df
from siltline.llm.columns import DOCUMENT_KEY, join_document_results, unpack_row_columns
from siltline.llm.domains import fit_domains, predict_domains
from siltline.llm.joins import sized_lookup
from siltline.llm.scratch import Materializer, scratch_tables

log = logging.getLogger(__name__)

# Each pass tries every combination of step size and momentum, which speeds up convergence when many rates are
# clipped to zero. The first step size with the first momentum never increases the loss.
_STEP_SIZES = (0.5, 1.0, 4.0)
_MOMENTA = (0.0, 1.0, 2.0)
# The solver's intermediate tables are narrow and read repeatedly, so they are coalesced into a few files.
_ROWS_PER_FILE = 250_000
# The fit has stalled when a step reduces the loss by less than this fraction.
_MIN_IMPROVEMENT = 0.02
_MEMBERSHIP_KEY = ("source_hash", "posteriors")
_GROUP_COLUMNS = (
    "kind string, name string, available double, target double, expected double"
)


@dataclass(frozen=True)
class MixTargets:
    """Target composition and stopping criteria for a mix.

    Attributes:
        domains: Weight of each domain. Domains without labelled examples are excluded from the fit.
        sources: Weight of each source; unlisted sources get 0. Defaults to each source's token count raised to
            `source_exponent`, which downweights large sources. Documents with a null source count as one source.
        size: Token count of the mix, as a multiple of the corpus token count.
        max_rate: Maximum expected number of copies of a document.
        tolerance: Convergence threshold, as a fraction of the mix's tokens, for the total absolute error over domains
            and over sources. Fitting stops when both are within it, when the loss stalls, or after `max_steps`.
    """

    domains: Mapping[str, float]
    sources: Mapping[str, float] | None = None
    source_exponent: float = 0.5
    size: float = 1.0
    max_rate: float = 8.0
    tolerance: float = 0.002
    max_steps: int = 20

    def __post_init__(self) -> None:
        for weights in (self.domains, self.sources):
            if weights is not None and not (
                sum(weights.values()) > 0 and min(weights.values()) >= 0
            ):
                raise ValueError(
                    "weights must not be negative, and one must be positive"
                )


@dataclass(frozen=True)
class Mix:
    """A fitted mix.

    Attributes:
        documents: One row per `DOCUMENT_KEY` and `source`, with `n_tokens`, domain `posteriors`, the sampling `rate`
            and `copies`, which is the rate after stochastic rounding and is reproducible across runs.
        groups: One row per domain and source (`kind`, `name`) that has a target, with token counts: `available`
            in the corpus, `target`, and `expected` under the fitted rates.
        gap: Remaining error as a fraction of the mix's tokens, measured as for `MixTargets.tolerance`.
    """

    documents: DataFrame
    groups: DataFrame
    gap: float

    def resample(self, docs: DataFrame) -> DataFrame:
        """Repeat each row `copies` times. `docs` must be the documents that the mix was fitted on."""
        copy_counts = self.documents.where(col("copies") > 0).select(
            *DOCUMENT_KEY, "source", "copies"
        )
        sampled_df = join_document_results(docs, copy_counts).where(
            col("row.source").eqNullSafe(col("source"))
        )
        replicated_df = sampled_df.select("row", explode(sequence(lit(1), "copies")))
        return replicated_df.select(unpack_row_columns(docs.columns))


def fit_mix(
    docs: DataFrame, labels: DataFrame, targets: MixTargets, *, seed: int = 0
) -> Mix:
    """Fit sampling rates for documents (`doc_id`, `text`, `source`), given `labels` with a `domain` for a subset.

    Texts are tokenized on whitespace and counted without truncation. Null and blank texts get a rate of 0. Null ids
    and sources are allowed. Duplicate rows are all counted and share the same rate and number of copies. Without
    labels, only source targets are fitted. See `MixTargets` for the stopping criteria. Logs a warning if the final
    error exceeds the tolerance or if `max_rate` makes any target unreachable.
    """
    classifier = fit_domains(docs, labels, list(targets.domains))
    with scratch_tables(docs.sparkSession, "mixing") as store:
        predictions = store(
            predict_domains(docs, classifier).withColumn(
                "source_hash", xxhash64("source")
            )
        )
        solver = _LeastSquaresSolver(
            store(_aggregate_memberships(predictions)),
            targets,
            classifier.examples,
            store,
        )
        fit = solver.solve()

        uniform_sample = pmod(xxhash64(*DOCUMENT_KEY, lit(seed)), lit(1 << 30)) / (
            1 << 30
        )
        documents = solver.with_rates(predictions, fit).select(
            *[*DOCUMENT_KEY, "source", "n_tokens"],
            map_from_arrays(lit(classifier.domains), "posteriors").alias("posteriors"),
            "rate",
            floor(col("rate") + uniform_sample).alias("copies"),
        )
        mix = Mix(
            materialize(documents, "mix"),
            materialize(solver.groups(fit), "mix-groups"),
            solver.gap(fit),
        )
    # A small group can fall far short of its target even when the overall error is within tolerance.
    if n_unreachable := mix.groups.where(
        col("target") > col("available") * targets.max_rate
    ).count():
        log.warning(
            "max_rate=%g keeps %d of the mix's groups below their targets",
            targets.max_rate,
            n_unreachable,
        )
    return mix


def _aggregate_memberships(documents: DataFrame) -> DataFrame:
    """Return the `source` and total `tokens` per membership, excluding documents with no tokens."""
    tokens = F.sum(col("n_tokens") * col("n_rows")).alias("tokens")
    return (
        documents.where(col("n_tokens") > 0)
        .groupBy(*_MEMBERSHIP_KEY)
        .agg(F.min("source").alias("source"), tokens)
    )


class _FitState(NamedTuple):
    """Solver state: each membership's `rate` and last update (`move`), and the resulting token counts.

    Attributes:
        sources: One row per source that has tokens.
        domains: Expected token count of each domain.
        misplaced: Total absolute error in tokens over domains or over sources, whichever is larger.
    """

    rows: DataFrame
    sources: DataFrame
    domains: list[float]
    loss: float
    misplaced: float


class _LeastSquaresSolver:
    """Fits sampling rates to the output of `_aggregate_memberships`."""

    def __init__(
        self,
        rows: DataFrame,
        targets: MixTargets,
        example_counts: Sequence[int],
        store: Materializer,
    ) -> None:
        self._rows = rows
        self._targets = targets
        self._store = store
        self._domains = range(len(targets.domains))
        self._row_count = rows.count()

        weight = _source_weight(targets)
        totals = (
            self._by_source(rows, [lit(1.0)])
            .agg(F.count("*"), F.sum(weight), *self._domain_sums())
            .first()
        )
        self._source_count, total_source_weight, *self._available = (
            total or 0 for total in totals
        )
        self._budget = targets.size * sum(self._available)
        self._source_target = weight * lit(
            self._budget / total_source_weight if total_source_weight else None
        )

        domain_weights = dict(enumerate(targets.domains.values()))
        active_weights = {
            domain: domain_weights[domain]
            for domain in self._domains
            if example_counts[domain] and self._available[domain]
        }
        total = sum(active_weights.values())
        self._wanted = {
            domain: self._budget * weight / total
            for domain, weight in active_weights.items()
            if total
        }

    def solve(self) -> _FitState:
        """Run projected gradient descent until it converges, stalls or reaches `max_steps`."""
        rate = col("rate")
        gradient = col("slope")
        last_update = col("move")
        trial_rates = [
            rate - step_size * gradient + momentum * last_update
            for step_size in _STEP_SIZES
            for momentum in _MOMENTA
        ]
        fit = self._best_fit(self._rows.withColumn("rate", lit(1.0)), [rate])
        last_loss = math.inf
        token_tolerance = self._targets.tolerance * self._budget
        stop_reason = f"reached max_steps={self._targets.max_steps}"
        for step in range(self._targets.max_steps):
            if fit.misplaced <= token_tolerance:
                break
            if fit.loss > (1 - _MIN_IMPROVEMENT) * last_loss:
                stop_reason = f"stalled at step {step}"
                break
            fit, last_loss = (
                self._best_fit(
                    self._packed(self._with_slope(fit), self._row_count), trial_rates
                ),
                fit.loss,
            )
        if fit.misplaced > token_tolerance:
            percentages = 100 * self.gap(fit), 100 * self._targets.tolerance
            log.warning(
                "The mix %s with %.3g%% of its tokens misplaced; the tolerance is %.3g%%",
                stop_reason,
                *percentages,
            )
        return fit

    def gap(self, fit: _FitState) -> float:
        """Return the fit's absolute error as a fraction of the token budget."""
        return fit.misplaced / self._budget if self._budget else 0.0

    def with_rates(self, documents: DataFrame, fit: _FitState) -> DataFrame:
        """Join each document to its membership's `rate`, using 0 for documents with no tokens."""
        join_key = struct(*_MEMBERSHIP_KEY).alias("membership")
        documents = documents.select("*", join_key)
        rates = fit.rows.select(join_key, "rate")
        n_values = self._row_count * (len(self._domains) + 2)
        joined_df = sized_lookup(
            documents, rates, "membership", numbers=n_values, row_id=DOCUMENT_KEY
        )
        return joined_df.withColumn(
            "rate", when(col("n_tokens") > 0, col("rate")).otherwise(0.0)
        )

    def groups(self, fit: _FitState) -> DataFrame:
        """Report available, target and expected token counts per group; see `Mix.groups`."""
        domain_names = list(self._targets.domains)
        report_rows = [
            (
                "domain",
                domain_names[domain],
                self._available[domain],
                target,
                fit.domains[domain],
            )
            for domain, target in self._wanted.items()
        ]
        domains = create_report_df(fit.rows.sparkSession, report_rows, _GROUP_COLUMNS)
        sources = fit.sources.dropna(subset="target").withColumn("kind", lit("source"))
        return domains.unionByName(sources.select(domains.columns))

    def _with_slope(self, fit: _FitState) -> DataFrame:
        """Add the per-token gradient (`slope`): the membership-weighted sum of the groups' relative errors."""
        source_errors = fit.sources.select(
            "source_hash", (col("gap") / col("available")).alias("excess")
        )
        rows = sized_lookup(
            fit.rows,
            source_errors,
            "source_hash",
            numbers=2 * self._source_count,
            row_id=["posteriors"],
        )
        domain_errors = self._domain_gaps(fit.domains)
        terms = (
            col("posteriors")[domain] * (error / self._available[domain])
            for domain, error in domain_errors.items()
        )
        return rows.withColumn("slope", sum(terms, col("excess"))).drop("excess")

    def _best_fit(self, rows: DataFrame, trial_rates: Sequence[Column]) -> _FitState:
        """Clip the trial rates to [0, `max_rate`], evaluate them in one pass and return the lowest-loss fit."""
        rates = [
            least(greatest(rate, lit(0.0)), lit(float(self._targets.max_rate)))
            for rate in trial_rates
        ]
        sources = self._packed(
            self._by_source(rows, rates), self._source_count * len(rates)
        )
        sources = sources.withColumn("target", self._source_target)
        sources = sources.withColumn(
            "gap", coalesce(col("expected") - col("target"), lit(0.0))
        )
        aggregations = [
            F.sum(col("gap") ** 2 / col("available")),
            F.sum(F.abs("gap")),
            *self._domain_sums(),
        ]

        def build_fit_state(
            trial: int, source_loss: float, source_error: float, *domain_tokens: float
        ) -> _FitState:
            domain_errors = self._domain_gaps(domain_tokens)
            return _FitState(
                rows.withColumns(
                    {"rate": rates[trial], "move": rates[trial] - col("rate")}
                ),
                sources.where(col("trial") == trial),
                list(domain_tokens),
                loss=source_loss
                + sum(
                    error**2 / self._available[domain]
                    for domain, error in domain_errors.items()
                ),
                misplaced=max(source_error, sum(map(abs, domain_errors.values()))),
            )

        trial_metrics = sorted(
            sources.groupBy("trial").agg(*aggregations).coalesce(1).collect()
        ) or [(0, 0.0, 0.0)]
        return min(
            (build_fit_state(*metrics) for metrics in trial_metrics),
            key=lambda fit: fit.loss,
        )

    def _by_source(self, rows: DataFrame, rates: Sequence[Column]) -> DataFrame:
        """Aggregate the `available`, `expected` and `by_domain` token counts per source and `trial`."""
        domain_tokens = [
            col("tokens") * col("posteriors")[domain] for domain in self._domains
        ]
        sums = array(
            *(
                array(*(F.sum(rate * tokens) for tokens in domain_tokens))
                for rate in rates
            )
        )
        grouped = rows.groupBy(
            "source_hash", col("source").cast("string").alias("name")
        )
        totals = grouped.agg(
            F.sum("tokens").cast("double").alias("available"), sums.alias("sums")
        )
        trials = totals.select(
            "source_hash",
            "name",
            "available",
            posexplode("sums").alias("trial", "by_domain"),
        )
        return trials.withColumn(
            "expected", aggregate("by_domain", lit(0.0), lambda acc, x: acc + x)
        )

    def _packed(self, rows: DataFrame, count: int) -> DataFrame:
        return self._store(rows.coalesce(1 + count // _ROWS_PER_FILE))

    def _domain_sums(self) -> list[Column]:
        return [F.sum(col("by_domain")[domain]) for domain in self._domains]

    def _domain_gaps(self, expected: Sequence[float]) -> dict[int, float]:
        return {
            domain: expected[domain] - target for domain, target in self._wanted.items()
        }


def _source_weight(targets: MixTargets) -> Column:
    """Return a source's weight, looked up by `name` or derived from its `available` token count."""
    if targets.sources is None:
        return col("available") ** targets.source_exponent
    weights = map_from_arrays(
        lit(list(targets.sources)),
        lit([float(weight) for weight in targets.sources.values()]),
    )
    return coalesce(weights[col("name")], lit(0.0))
