"""Resample a corpus to target domain and source weights, given probabilistic domain labels.

A document contributes to each domain in proportion to its posterior probability, so one sampling
rate per domain is not enough and each document gets its own. The rates minimise the squared error
of the expected token totals, using accelerated projected gradient descent over all documents.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natledger.functions.measures import coalesce_zero
from natledger.llm.domains import DomainClassifier
from natledger.llm.frames import (
    DOC_KEY,
    document_key,
    apply_arrow_udf,
    unused_column_name,
    hash_uniform,
    enrich_documents,
    workspace,
)
from natledger.operators.joins import BROADCAST_LIMIT_BYTES, broadcast_if_small
from natledger.session import Materializer, checkpoint, materialize_with_metrics

# Stop once every error is within this fraction of the mix size, or the totals stop changing.
# Source errors are summed, since with many sources each one alone would be within tolerance.
TOLERANCE = 1e-3
# With size=None, shrink the mix if this many steps like the last wouldn't close the largest error.
MAX_STALLED_STEPS = 5
# Cap that reduction at this multiple of the error, since a near-zero slope would overshoot.
MAX_ERROR_REDUCTION = 3
# Ship the source state in the task closure if the names and step history fit in this many bytes.
FEW_SOURCES_BYTES = 1024 * 1024

_MEMBERSHIP_COLUMNS = ["member.n_tokens", "member.chances"]


@dataclass(frozen=True)
class MixingConfig:
    """Relative target weights, measured in tokens (words separated by ASCII whitespace).

    ``size`` is the mix size as a fraction of the corpus's tokens, and ``max_rate`` caps the
    expected copies of a document. Unlisted domains have weight 0. ``sources`` is a mapping, or a
    DataFrame of any size with ``source`` and ``weight`` columns, where None covers null and all
    unlisted sources. Without ``sources``, the source distribution is unconstrained. Weights with no
    available tokens are dropped and the rest are renormalised.

    ``size=None`` selects the largest mix that meets the targets, but at least ``min_size``. The
    sources that are exhausted first don't limit that size as long as together they hold less than
    the fraction ``scarce`` of the tokens: they are used in full and the others cover the shortfall.

    If the fit hasn't converged after ``max_steps``, a warning reports the remaining error.
    """

    domains: Mapping[str, float]
    sources: Mapping[str | None, float] | DataFrame | None = None
    size: float | None = 1.0
    max_rate: float = 4.0
    seed: int = 0
    min_size: float = 0.0
    scarce: float = 0.02
    max_steps: int = 60

    def __post_init__(self) -> None:
        sources = self.sources if isinstance(self.sources, Mapping) else {}
        sizes = self.size or 0, self.min_size
        values = [*self.domains.values(), *sources.values(), *sizes, self.max_rate]
        if not all(0 <= value < np.inf for value in values):
            raise ValueError(
                "weights, sizes and max_rate must be finite and not negative"
            )
        if not 0 <= self.scarce < 1 or self.max_steps < 1:
            raise ValueError("scarce must be a share below 1, and max_steps at least 1")


def compute_temperature_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Return a ``weight`` per ``source``: its text size in bytes raised to ``exponent``.

    This keeps large sources from dominating the mix. The null source gets a row like any other.
    """
    text_bytes = coalesce_zero(F.sum(F.octet_length("text")))
    return docs.groupBy("source").agg((text_bytes**exponent).alias("weight"))


def compute_mixing_rates(
    docs: DataFrame, classifier: DomainClassifier, config: MixingConfig
) -> DataFrame:
    """Add ``n_tokens``, the domain ``posteriors``, the sampling ``rate`` and sampled ``copies``.

    ``copies`` is the rate after stochastic rounding, which depends only on the row and the seed.
    If the targets can't all be met, the error is minimised.

    Null or blank text gets rate 0. A null id or source is treated as an ordinary value. Duplicate
    rows all count and get the same result. If the classifier has none of the weighted domains, only
    the source weights apply. Empty input gives an empty result.
    """
    key = document_key("text", "source")
    return enrich_documents(docs, _sample_copies(docs, classifier, config, key), key)


def mix_documents(
    docs: DataFrame, classifier: DomainClassifier, config: MixingConfig
) -> DataFrame:
    """Repeat each row, unchanged, once per copy sampled by ``compute_mixing_rates``."""
    key = document_key("text", "source")
    copies_col = unused_column_name(docs, "copies")
    sampled = _sample_copies(docs, classifier, config, key).select(
        *DOC_KEY, F.col("copies").alias(copies_col)
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.col(copies_col).cast("int")))
    return (
        enrich_documents(docs, sampled, key)
        .withColumn(copies_col, repeats)
        .drop(copies_col)
    )


@dataclass(frozen=True)
class _DescentState:
    """History of the per-domain gradient steps.

    A document's rate is determined by these steps, its source's steps and its domain probabilities.
    Tasks replay the history, so no rate table is rewritten between iterations and a failed task
    loses no state.
    """

    n_domains: int
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def matrix(self, posteriors: pa.Array) -> np.ndarray:
        return posteriors.flatten().to_numpy().reshape(len(posteriors), self.n_domains)

    def rates(
        self,
        n_tokens: pa.Array,
        posteriors: pa.Array,
        initial_rates: np.ndarray,
        source_steps: Iterable,
    ) -> np.ndarray:
        rates = lookahead = initial_rates
        posteriors = self.matrix(posteriors)
        for iteration, (domain_step, source_step) in enumerate(
            zip(self.steps, source_steps, strict=True)
        ):
            new_rates = (lookahead - posteriors @ domain_step - source_step).clip(
                0, self.max_rate
            )
            rates, lookahead = new_rates, _apply_momentum(new_rates, rates, iteration)
        return np.where(n_tokens.to_numpy() > 0, rates, 0)


@dataclass(frozen=True)
class _DistributedSourceState:
    """Per-source steps and totals in a ``table`` of any size, rematerialised every iteration."""

    table: DataFrame
    join_hint: str
    stage: Materializer

    def rated(self, df: DataFrame, descent: _DescentState) -> DataFrame:
        """Add each row's ``rate``, computed from its source's ``first_rate`` and ``steps``."""

        def compute_rates(
            n_tokens: pa.Array,
            posteriors: pa.Array,
            initial_rates: pa.Array,
            steps: pa.Array,
        ):
            source_steps = (
                steps.flatten().to_numpy().reshape(len(steps), len(descent.steps))
            )
            return descent.rates(
                n_tokens, posteriors, initial_rates.to_numpy(), source_steps.T
            )

        source_history = self.table.select("source", "first_rate", "steps").hint(
            self.join_hint
        )
        with_rates = _with_rate(
            df.join(source_history, "source"), compute_rates, "first_rate", "steps"
        )
        return with_rates.select(*df.columns, "rate")

    def missed(self, target_tokens: float) -> float:
        """Return the total absolute error of the sources against their shares of the target."""
        return self.table.agg(
            F.sum(F.abs(F.col("total") - target_tokens * F.col("share")))
        ).first()[0]

    def stepped(
        self, df: DataFrame, descent: _DescentState, target_tokens: float
    ) -> tuple:
        """Apply the latest step and return the new state, domain totals and convergence metrics.

        The metrics are the sums of the terms from ``_compute_convergence_terms``.
        """
        share, step_size, total, previous, lookahead = map(
            F.col, ("share", "step_length", "total", "before", "ahead")
        )
        steps = F.array_append("steps", step_size * (lookahead - target_tokens * share))
        table = self.table.withColumns({"steps": steps, "before": total}).drop(
            "total", "by_domain"
        )
        source_totals = _aggregate_tokens_by_source(
            replace(self, table=table).rated(df, descent), descent.n_domains
        )
        by_domain = _elementwise_sum("by_domain", descent.n_domains)
        metrics = map(
            F.sum,
            _compute_convergence_terms(
                target_tokens, share, step_size, total, previous, lookahead, F.abs
            ),
        )
        table, by_domain, *metrics = materialize_with_metrics(
            source_totals.join(table, "source"),
            by_domain,
            *metrics,
            materialize=self.stage,
        )
        table = table.withColumn(
            "ahead", _apply_momentum(total, previous, len(descent.steps) - 1)
        )
        return replace(self, table=table), np.array(by_domain, float), *metrics


@dataclass(frozen=True)
class _LocalSourceState:
    """Array-backed ``_DistributedSourceState``: a step is one scan with no join, shuffle or write.

    This matters because Spark retains the plans and broadcasts of past queries, and gradient
    descent runs dozens of steps.
    """

    names: pa.Array
    first_rate: np.ndarray
    share: np.ndarray
    step_length: np.ndarray
    total: np.ndarray
    ahead: np.ndarray
    steps: tuple[np.ndarray, ...] = ()

    @classmethod
    def of(cls, table: DataFrame) -> _LocalSourceState:
        table = table.select(
            "source", "first_rate", "share", "step_length", "total", "ahead"
        )
        names, *numeric_columns = table.toArrow().sort_by("source").columns
        return cls(
            names.combine_chunks(), *(column.to_numpy() for column in numeric_columns)
        )

    def rated(self, df: DataFrame, descent: _DescentState) -> DataFrame:
        return _with_rate(
            df, lambda *columns: self._replay(descent, *columns)[1], "source"
        )

    def missed(self, target_tokens: float) -> float:
        return np.abs(self.total - target_tokens * self.share).sum()

    def stepped(
        self, df: DataFrame, descent: _DescentState, target_tokens: float
    ) -> tuple:
        share = self.share
        step_size = self.step_length
        previous = self.total
        lookahead = self.ahead
        updated = replace(
            self, steps=(*self.steps, step_size * (lookahead - target_tokens * share))
        )
        by_domain, total = np.split(updated._expected(df, descent), [descent.n_domains])
        metrics = map(
            np.sum,
            _compute_convergence_terms(
                target_tokens, share, step_size, total, previous, lookahead, np.abs
            ),
        )
        lookahead = _apply_momentum(total, previous, len(self.steps))
        return replace(updated, total=total, ahead=lookahead), by_domain, *metrics

    def _replay(
        self,
        descent: _DescentState,
        n_tokens: pa.Array,
        posteriors: pa.Array,
        source_names: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's source index and sampling rate."""
        source_indices = pc.index_in(source_names, self.names).to_numpy()
        source_steps = (step[source_indices] for step in self.steps)
        return source_indices, descent.rates(
            n_tokens, posteriors, self.first_rate[source_indices], source_steps
        )

    def _expected(self, df: DataFrame, descent: _DescentState) -> np.ndarray:
        """Return expected tokens per domain, then per source, from one partial sum per core."""
        n_totals = descent.n_domains + len(self.names)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(n_totals)
            for n_tokens, posteriors, source_names in (
                batch.columns for batch in batches
            ):
                source_indices, rates = self._replay(
                    descent, n_tokens, posteriors, source_names
                )
                expected_tokens = rates * n_tokens.to_numpy()
                by_source = np.bincount(
                    source_indices, expected_tokens, len(self.names)
                )
                sums += np.concatenate(
                    [expected_tokens @ descent.matrix(posteriors), by_source]
                )
            yield pa.RecordBatch.from_pydict({"sums": [sums.tobytes()]})

        parallelism = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.select(*_MEMBERSHIP_COLUMNS, "source").coalesce(parallelism)
        partitions = partitions.mapInArrow(sum_partition, "sums binary").collect()
        return sum(
            (np.frombuffer(partition.sums) for partition in partitions),
            np.zeros(n_totals),
        )


def _with_rate(
    df: DataFrame, rate_fn: Callable[..., np.ndarray], *columns: str
) -> DataFrame:
    """Add ``rate`` by applying ``rate_fn`` to arrays of token counts, posteriors and ``columns``."""

    def compute_batch_rates(batches: Iterator[pa.StructArray]) -> Iterator[pa.Array]:
        return (pa.array(rate_fn(*batch.flatten())) for batch in batches)

    packed = df.withColumn("course", F.struct(*_MEMBERSHIP_COLUMNS, *columns))
    return packed.select(
        *df.columns,
        apply_arrow_udf(compute_batch_rates, "course", "double").alias("rate"),
    )


def _compute_convergence_terms(
    target_tokens: float, share, step_size, total, previous, lookahead, abs_fn: Callable
) -> tuple:
    """Return each source's loss, slope, absolute error and two deltas, as arrays or columns."""
    residual = target_tokens * share - total
    differences = residual, total - previous, total - lookahead
    return (
        step_size * residual**2,
        step_size * residual * share,
        *map(abs_fn, differences),
    )


def _apply_momentum(
    current: np.ndarray | Column, previous: np.ndarray | Column, iteration: int
) -> np.ndarray | Column:
    return current + iteration / (iteration + 3) * (current - previous)


def _sample_copies(
    docs: DataFrame,
    classifier: DomainClassifier,
    config: MixingConfig,
    key: list[Column],
) -> DataFrame:
    domain_weights = np.array(
        [config.domains.get(name, 0) for name in classifier.domains], float
    )
    with workspace(docs.sparkSession) as stage:
        source_weights = _load_source_weights(docs.sparkSession, config, stage)
        listed_sources = broadcast_if_small(
            source_weights.select(F.col("source").alias("named"))
        )
        classified = docs.select(
            *key, _source_join_key(), classifier.memberships().alias("member")
        )
        classified = classified.join(
            listed_sources, F.col("source") == F.col("named"), "left"
        )
        classified = stage(
            classified.select(
                *DOC_KEY, F.coalesce("named", F.lit("")).alias("source"), "member"
            )
        )
        descent, sources = _run_gradient_descent(
            classified, domain_weights, source_weights, config, stage
        )
        domains = F.lit(list(classifier.domains)).cast("array<string>")
        with_rates = sources.rated(classified.dropDuplicates(DOC_KEY), descent).select(
            *DOC_KEY,
            "member.n_tokens",
            F.map_from_arrays(domains, "member.chances").alias("posteriors"),
            "rate",
        )
        copies = F.floor(F.col("rate") + hash_uniform(F.lit(config.seed), *DOC_KEY))
        return checkpoint(with_rates.withColumn("copies", copies))


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``: empty for null, otherwise prefixed with "="."""
    prefixed = F.concat(F.lit("="), F.col("source").cast("string"))
    return F.coalesce(prefixed, F.lit("")).alias("source")


def _load_source_weights(
    spark: SparkSession, config: MixingConfig, stage: Materializer
) -> DataFrame:
    raw_weights = config.sources
    if not isinstance(raw_weights, DataFrame):
        pairs = [(name, float(weight)) for name, weight in (raw_weights or {}).items()]
        raw_weights = spark.createDataFrame(pairs, "source string, weight double")
    weight = F.col("weight").cast("double")
    is_valid = F.every(weight.isNotNull() & (weight >= 0) & (weight < np.inf)).alias(
        "is_valid"
    )
    weights = stage(
        raw_weights.groupBy(_source_join_key()).agg(
            F.sum(weight).alias("weight"), is_valid
        )
    )
    if not weights.filter("NOT is_valid").isEmpty():
        raise ValueError("weights must be finite and not negative")
    return weights.drop("is_valid")


def _aggregate_tokens_by_source(df: DataFrame, n_domains: int) -> DataFrame:
    """Sum each source's expected tokens, overall (``total``) and per domain (``by_domain``)."""
    expected_tokens = F.col("rate") * F.col("member.n_tokens")
    by_domain = _elementwise_sum("member.chances", n_domains, expected_tokens).alias(
        "by_domain"
    )
    return df.groupBy("source").agg(F.sum(expected_tokens).alias("total"), by_domain)


def _elementwise_sum(
    array_col: str, length: int, factor: Column | float = 1.0
) -> Column:
    return F.array(*(F.sum(factor * F.col(array_col)[i]) for i in range(length))).cast(
        "array<double>"
    )


def _aggregate_source_totals(
    sources: DataFrame, n_domains: int, *aggregates: Column
) -> tuple:
    """Return the token total per domain, followed by ``aggregates`` computed over all sources."""
    by_domain, *results = sources.agg(
        _elementwise_sum("by_domain", n_domains), *aggregates
    ).first()
    return np.array([value or 0 for value in by_domain], float), *(
        value or 0 for value in results
    )


def _run_gradient_descent(
    df: DataFrame,
    domain_weights: np.ndarray,
    source_weights: DataFrame,
    config: MixingConfig,
    stage: Materializer,
) -> tuple[_DescentState, _LocalSourceState | _DistributedSourceState]:
    """Minimise the sum of each target's squared error divided by its available tokens.

    In the token-weighted norm, the curvature of this loss is bounded by the number of target types,
    which gives a safe step size without a line search. With many sources, only global aggregates
    are collected to the driver.
    """
    n_domains = len(domain_weights)
    total = F.col("total")
    source_supply = F.col("available")
    sources = _aggregate_tokens_by_source(df.withColumn("rate", F.lit(1.0)), n_domains)
    sources = sources.join(source_weights, "source", "left")
    weight = F.when(total > 0, coalesce_zero("weight")).otherwise(0)
    sources = stage(sources.withColumns({"available": total, "weight": weight}))
    if config.size is None:
        sources = _cap_weights_to_supply(sources, config.scarce)
    row_bytes = F.octet_length("source") + 8 * (config.max_steps + 6)
    supply_per_weight = F.try_divide(source_supply, F.col("weight"))
    domain_supply, corpus_tokens, weight_sum, min_supply_per_weight, state_bytes = (
        _aggregate_source_totals(
            sources,
            n_domains,
            F.sum(source_supply),
            F.sum("weight"),
            F.min(supply_per_weight),
            F.sum(row_bytes),
        )
    )
    domain_shares = domain_weights * (domain_supply > 0)
    domain_shares = domain_shares / (domain_shares.sum() or 1)
    source_share = F.col("weight") / (weight_sum or 1)
    has_domain_targets = float(domain_shares.any())
    has_source_targets = float(weight_sum > 0)
    n_target_types = max(has_domain_targets + has_source_targets, 1)
    domain_step_sizes = (
        has_domain_targets / n_target_types / np.maximum(domain_supply, 1)
    )
    source_step_size = (
        has_source_targets / n_target_types / F.greatest(source_supply, F.lit(1))
    )
    if config.size is None:
        # The feasible mix size is bounded by the first target to exhaust its available tokens.
        size_limits = [
            corpus_tokens,
            *domain_supply[domain_shares > 0] / domain_shares[domain_shares > 0],
        ]
        size_limits += (
            [min_supply_per_weight * weight_sum] if has_source_targets else []
        )
        min_tokens = config.min_size * corpus_tokens
        target_tokens = max(config.max_rate * float(min(size_limits)), min_tokens)
    else:
        target_tokens = min_tokens = config.size * corpus_tokens

    # Initialise each source at its target, so even one far below the tolerance gets its share.
    target_rate = (
        target_tokens * source_share / F.greatest(source_supply, F.lit(1))
        if has_source_targets
        else target_tokens / (corpus_tokens or 1)
    )
    initial_rate = F.least(F.lit(target_rate), F.lit(float(config.max_rate)))
    sources = sources.withColumns(
        {
            "first_rate": initial_rate,
            "share": source_share,
            "step_length": source_step_size,
            "steps": F.array().cast("array<double>"),
            "total": initial_rate * source_supply,
            "ahead": initial_rate * source_supply,
            "by_domain": F.transform(
                "by_domain", lambda n_tokens: initial_rate * n_tokens
            ),
        }
    )
    totals, source_error = _aggregate_source_totals(
        sources, n_domains, F.sum(F.abs(total - target_tokens * source_share))
    )
    if state_bytes <= FEW_SOURCES_BYTES:
        sources = _LocalSourceState.of(sources)
    else:
        join_hint = "broadcast" if state_bytes <= BROADCAST_LIMIT_BYTES else "merge"
        sources = _DistributedSourceState(sources, join_hint, stage)
    descent = _DescentState(n_domains, config.max_rate)
    lookahead = totals
    for iteration in range(config.max_steps):
        errors = [
            has_source_targets * source_error,
            *has_domain_targets * np.abs(totals - target_tokens * domain_shares),
        ]
        if max(errors) <= TOLERANCE * target_tokens:
            break
        descent = replace(
            descent,
            steps=(
                *descent.steps,
                domain_step_sizes * (lookahead - target_tokens * domain_shares),
            ),
        )
        sources, new_totals, loss, slope, source_error, *source_deltas = (
            sources.stepped(df, descent, target_tokens)
        )
        residuals = has_domain_targets * (target_tokens * domain_shares - new_totals)
        loss = loss + domain_step_sizes @ residuals**2
        slope = slope + domain_step_sizes @ (residuals * domain_shares)
        max_error = max([has_source_targets * source_error, *np.abs(residuals)])
        max_delta = max(
            *source_deltas,
            *np.abs(new_totals - totals),
            *np.abs(new_totals - lookahead),
        )
        if (
            target_tokens > min_tokens
            and slope > 0
            and max_error
            > max(MAX_STALLED_STEPS * max_delta, TOLERANCE * target_tokens)
        ):
            # Targets that share documents exhaust their tokens sooner than each would alone.
            # Half a Newton step on the mix size approaches the feasible size from above.
            reduction = float(min(loss / slope / 2, MAX_ERROR_REDUCTION * max_error))
            target_tokens = max(target_tokens - reduction, min_tokens)
            source_error = sources.missed(target_tokens)
        elif max_delta < TOLERANCE * target_tokens / 20:
            break
        totals, lookahead = new_totals, _apply_momentum(new_totals, totals, iteration)
    else:
        if max_error > TOLERANCE * target_tokens:
            warnings.warn(
                f"after {iteration + 1} steps a target is missed by {max_error / target_tokens:.2%}"
            )
    return descent, sources


def _cap_weights_to_supply(sources: DataFrame, scarce_fraction: float) -> DataFrame:
    """Cap the scarcest sources' weights so they are exhausted no earlier than the next source."""
    supply_per_weight = F.try_divide("available", "weight")
    # Rounding keeps the cardinality low enough for an exact quantile over any number of sources.
    rounded = F.pow(2, F.floor(1024 * F.log2(supply_per_weight)) / 1024)
    cutoff = sources.agg(
        F.percentile(rounded, scarce_fraction, F.col("available").cast("long"))
    ).first()[0]
    max_weight = F.try_divide("available", F.lit(cutoff or 0))
    return sources.withColumn("weight", F.least("weight", max_weight))
