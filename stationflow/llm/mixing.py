"""Mixes sources to target weights by entropy balancing, using only DataFrame functions.

Document sampling rates stay as close to 1 as possible in relative entropy, subject to each source meeting its target
word count and no rate exceeding `max_copies`. The optimal rates are exponentially tilted:

    rate = min(max_copies, exp(multiplier * size))

Each source's multiplier minimises the convex dual. Newton's method solves for all multipliers at once; each iteration
is one aggregation of gradients and curvatures over the document size histogram. The fractional parts of the rates are
then rounded by Pareto sampling (Rosen, 1997), with the cutoff that brings each source closest to its target.

Sources are never collected to the driver, and texts are not shuffled: the plan is a lookup table keyed by source.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    exp,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stationflow.llm.words import WORD_PATTERN
from stationflow.operators.joins import broadcast_if_small, skew_join
from stationflow.runtime import materialize

# Relative tolerance on each source's target. The rounding step compensates for the residual error.
TOLERANCE = 1e-6
MAX_ITERATIONS = 100


def with_word_count(documents: DataFrame) -> DataFrame:
    """Add `size`, the word count of the full `text`, or 0 if the text is null."""
    return documents.withColumn(
        "size", coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    )


@dataclass(frozen=True)
class Mix:
    """Document sampling plan. `sources` holds each source's size, target, multiplier and priority cutoff."""

    sources: DataFrame
    max_copies: int
    seed: int

    @classmethod
    def plan(
        cls,
        doc_sizes: DataFrame,
        weights: DataFrame,
        scale: float = 1.0,
        max_copies: int = 2,
        seed: int = 0,
    ) -> Self:
        """Allocate `scale` times the total word count across sources, using the (source, weight) rows in `weights`.

        `doc_sizes` has the doc_id, source and size of every document. Each target is capped at `max_copies` times the
        source's size, and the excess is redistributed by weight. A source's sampled word count is then within half a
        document of its target.

        Null is treated as a regular source. Sources without a positive weight are not sampled, and multiple weights
        for a source are summed. Duplicate rows are rounded identically, so together they act as a single document.
        """
        if scale < 0 or max_copies < 1:
            raise ValueError(
                "scale must not be negative, and max_copies must be at least 1"
            )
        df = doc_sizes.select(
            _source_key(), "doc_id", coalesce("size", lit(0)).alias("size")
        )
        histogram = materialize(
            df.groupBy("_source", "size").agg(count("*").alias("n_docs"))
        )
        sources = histogram.groupBy("_source").agg(
            expr("sum(size * n_docs)").alias("source_size"),
            F.sum("n_docs").alias("n_docs"),
            expr("min(nullif(size, 0))").alias("smallest"),
            F.max("size").alias("largest"),
        )
        weights = (
            weights.filter("weight > 0")
            .groupBy(_source_key())
            .agg(F.sum("weight").cast("double").alias("weight"))
        )
        sources = materialize(
            sources.join(weights, "_source", "left").fillna({"weight": 0})
        )
        n_words, n_docs = (
            total or 0
            for total in sources.agg(F.sum("source_size"), F.sum("n_docs")).first()
        )

        targets = _with_targets(sources, scale * n_words, max_copies)
        unrounded_mix = cls(
            _with_multipliers(targets, histogram, max_copies), max_copies, seed
        )
        cutoffs = unrounded_mix._cuts(
            df, buckets_per_unit=2 ** max(n_docs.bit_length() // 2 - 4, 0)
        )
        return cls(
            materialize(unrounded_mix.sources.join(cutoffs, "_source", "left")),
            max_copies,
            seed,
        )

    def with_copies(self, doc_sizes: DataFrame) -> DataFrame:
        """Add each row's sampling `rate` and integer `copies`, plus its source's `source_size` and `target`.

        Documents with no words, or whose source is not in the plan, get zero copies.
        """
        df = self._with_rates(doc_sizes.drop("_source").select("*", _source_key()))
        round_up = coalesce(self._priority() < col("_plan.cut"), lit(False))
        plan_columns = {
            "source_size": col("_plan.source_size"),
            "target": col("_plan.target"),
        }
        return df.withColumns(
            {**plan_columns, "copies": floor("rate") + round_up.cast("long")}
        ).drop("_source", "_plan")

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each input row repeated, unchanged, as many times as the plan specifies."""
        df = with_word_count(
            documents.select("doc_id", "source", "text", struct("*").alias("row"))
        )
        return self.with_copies(df).select(
            inline(array_repeat("row", col("copies").cast("int")))
        )

    def _with_rates(self, df: DataFrame) -> DataFrame:
        plans = broadcast_if_small(self.sources).select(
            "_source", struct("*").alias("_plan")
        )
        joined = df.drop("_plan").join(plans, "_source", "left")
        return joined.withColumn(
            "rate", _sampling_rate(col("_plan.multiplier"), self.max_copies)
        )

    def _priority(self) -> Column:
        """Return logit(uniform) - logit(frac(rate)), or null for integer rates. The lowest priorities round up."""
        uniform = (
            shiftrightunsigned(xxhash64("doc_id", "size", lit(self.seed)), 12) + 0.5
        ) / 2.0**52
        fraction = col("rate") - floor("rate")
        return log(uniform) - log1p(-uniform) - log(fraction) + log1p(-fraction)

    def _cuts(self, df: DataFrame, buckets_per_unit: int) -> DataFrame:
        """Find the priority cutoff for rounding up that brings each source's word count closest to its target.

        Word counts are first aggregated into narrow priority buckets, and only the bucket containing the cutoff is
        sorted. Neither step sorts more than about sqrt(n) rows for a source with n documents, and the bucket width
        does not affect the result.
        """
        ranked = self._with_rates(df).withColumn("priority", self._priority())
        ranked = ranked.withColumn("bucket", floor(col("priority") * buckets_per_unit))
        buckets = ranked.groupBy(
            "_source", col("_plan.target").alias("target"), "bucket"
        ).agg(
            F.sum("size").alias("words"),
            F.sum(floor("rate") * col("size")).alias("certain"),
        )
        shortfall = greatest(
            col("target") - F.sum("certain").over(Window.partitionBy("_source")), lit(0)
        )
        buckets = buckets.withColumn("missing", shortfall).dropna(subset="bucket")
        eligible_buckets = buckets.withColumn(
            "missing", col("missing") - _preceding_word_count("bucket")
        ).filter("missing >= 0")
        cutoff_buckets = eligible_buckets.groupBy("_source").agg(
            F.max("bucket").alias("bucket"), F.min("missing").alias("missing")
        )

        boundary_docs = ranked.join(
            broadcast_if_small(cutoff_buckets), ["_source", "bucket"]
        )
        words_by_priority = boundary_docs.groupBy(
            "_source", "bucket", "missing", "priority"
        ).agg(F.sum("size").alias("words"))
        exceeds_target = _preceding_word_count("priority") + col("words") / 2 > col(
            "missing"
        )
        cutoff = when(exceeds_target, col("priority")).otherwise(
            (col("bucket") + 1) / buckets_per_unit
        )
        return (
            words_by_priority.withColumn("cut", cutoff)
            .groupBy("_source")
            .agg(F.min("cut").alias("cut"))
        )


def _source_key() -> Column:
    """Build a null-safe join key from `source`."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "_source"
    )


def _sampling_rate(multiplier: Column, max_copies: int) -> Column:
    capped_rate = least(exp(multiplier * col("size")), lit(float(max_copies)))
    return when((col("size") > 0) & multiplier.isNotNull(), capped_rate).otherwise(0.0)


def _preceding_word_count(order_col: str) -> Column:
    return F.sum("words").over(Window.partitionBy("_source").orderBy(order_col)) - col(
        "words"
    )


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so that the result is independent of row order and bit-identical across reruns."""
    return F.sum(values.cast("decimal(38, 12)")).cast("double")


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until the capped sources meet the budget."""
    capacity = col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= col("weight") * words_per_weight
        totals = sources.agg(
            F.sum(when(is_capped, capacity)),
            _deterministic_sum(when(~is_capped, col("weight"))),
        )
        capped_words, uncapped_weight = totals.first()
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (budget - (capped_words or 0))
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, capacity)
            )
        words_per_weight = next_words_per_weight


def _with_multipliers(
    sources: DataFrame, histogram: DataFrame, max_copies: int
) -> DataFrame:
    """Solve the dual by Newton's method, falling back to bisection when a step would leave the bracketing interval."""
    target = col("target")
    multiplier = col("multiplier")
    words = col("words")
    log_ratio = log(try_divide(target, "source_size"))
    bounds = [try_divide(log_ratio, size_col) for size_col in ("smallest", "largest")]
    initial_multiplier = when(target <= 0, -math.inf).when(
        target >= col("source_size") * max_copies, math.inf
    )
    state = sources.select(
        "_source",
        "source_size",
        "target",
        initial_multiplier.otherwise(
            try_divide(log_ratio * col("n_docs"), "source_size")
        ).alias("multiplier"),
        least(*bounds).alias("low"),
        greatest(*bounds).alias("high"),
    )

    rate = _sampling_rate(multiplier, max_copies)
    expected_words = rate * col("size") * col("n_docs")
    moments = [
        _deterministic_sum(expected_words).alias("words"),
        _deterministic_sum(when(rate < max_copies, expected_words * col("size"))).alias(
            "curvature"
        ),
    ]
    converged = F.abs(words - target) <= TOLERANCE * greatest(target, lit(1))
    low = when(words < target, multiplier).otherwise(col("low"))
    high = when(words > target, multiplier).otherwise(col("high"))
    newton_estimate = multiplier - try_divide(words - target, "curvature")
    next_multiplier = (
        when(converged, multiplier)
        .when((low < newton_estimate) & (newton_estimate < high), newton_estimate)
        .otherwise((low + high) / 2)
    )

    for _ in range(MAX_ITERATIONS):
        sums = (
            skew_join(histogram, state, "_source").groupBy(*state.columns).agg(*moments)
        )
        state = sums.withColumns(
            {
                "solved": converged,
                "multiplier": next_multiplier,
                "low": low,
                "high": high,
            }
        )
        state = materialize(state.drop("words", "curvature"))
        if state.filter("NOT solved").isEmpty():
            return state.select("_source", "source_size", "target", "multiplier")
    raise RuntimeError(
        f"Entropy balancing did not converge in {MAX_ITERATIONS} iterations"
    )
