"""Column expressions for sampling without replacement. Samples are deterministic for a given seed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    concat,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from flatlens.llm.columns import let, uniform

# Outcomes more than _MAX_STDDEVS * (stddev + 1) from the mean are too improbable to be selected by any double
# between 0 and 1.
_MAX_STDDEVS = 12


def array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda total, count: total + count)


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws from ``total`` items, of which ``successes`` are successes.

    Uses weighted reservoir sampling over the outcomes in order. Each outcome's weight is derived from the previous
    one, and the outcome replaces the current choice with probability weight / cumulative weight.
    """
    population = greatest(total, lit(1))
    mean = successes / population * draws
    max_deviation = _MAX_STDDEVS * (
        sqrt(mean * (1 - successes / population) * (1 - draws / population)) + 1
    )
    lower_bound = greatest(
        lit(0), draws + successes - total, floor(mean - max_deviation)
    )
    upper_bound = least(successes, draws, ceil(mean + max_deviation))

    def make_state(chosen: Column, cumulative_weight: Column, weight: Column) -> Column:
        return struct(
            chosen.alias("chosen"),
            cumulative_weight.alias("seen"),
            weight.alias("weight"),
        )

    def update_state(acc: Column, outcome: Column) -> Column:
        weight = acc["weight"]
        cumulative_weight = acc["seen"] + acc["weight"]
        chosen = when(
            uniform(seed, outcome) * cumulative_weight <= weight, outcome
        ).otherwise(acc["chosen"])
        ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (total - successes - draws + outcome + 1)
        )
        return make_state(chosen, cumulative_weight, weight * ratio)

    return aggregate(
        sequence(lower_bound, upper_bound),
        make_state(lower_bound, lit(0.0), lit(1.0)),
        update_state,
    )["chosen"]


def sample_multivariate_hypergeometric(
    counts: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of items per category in ``draws`` draws, given the category sizes in ``counts``."""

    def make_state(
        sampled_counts: Column, remaining_items: Column, remaining_draws: Column
    ) -> Column:
        return struct(
            sampled_counts.alias("taken"),
            remaining_items.alias("unseen"),
            remaining_draws.alias("wanted"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        def update_state(sampled: Column) -> Column:
            return make_state(
                concat(acc["taken"], array(sampled)),
                acc["unseen"] - count,
                acc["wanted"] - sampled,
            )

        category_seed = xxhash64(seed, size(acc["taken"]))
        return let(
            sample_hypergeometric(acc["unseen"], count, acc["wanted"], category_seed),
            update_state,
        )

    initial_state = make_state(
        array().cast("array<bigint>"), array_sum(counts), draws.cast("long")
    )
    return aggregate(counts, initial_state, sample_category)["taken"]
