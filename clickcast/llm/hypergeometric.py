"""Seeded hypergeometric sampling (without replacement) from counts, as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickcast.llm.frames import let

# Truncate the tails this far from the mean; the remaining probability is below double precision.
_TAIL_DEVIATIONS = 9
_TAIL_MARGIN = 20


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of ``draws`` items, drawn from ``total``, are among the ``successes``.

    Uses weighted reservoir sampling in one pass over the support. Each value replaces the current
    sample with probability PMF / CDF, which needs only the ratio of consecutive probabilities.
    """

    def sample(params: Column) -> Column:
        total, successes, draws, seed = (params[i] for i in range(4))
        size = F.greatest(total, F.lit(1))
        mean = successes / size * draws
        stddev = F.sqrt(mean * (1 - successes / size) * (1 - draws / size))
        tail_cutoff = _TAIL_DEVIATIONS * stddev + _TAIL_MARGIN
        low = F.greatest(
            F.lit(0), successes + draws - total, F.floor(mean - tail_cutoff)
        )
        high = F.least(successes, draws, F.ceil(mean + tail_cutoff))

        def make_state(prob: Column, selected: Column) -> Column:
            return F.struct(prob.alias("share"), selected.alias("pick"))

        def update_state(acc: Column, value: Column) -> Column:
            remaining_failures = total - successes - draws + value
            pmf_ratio = (
                (successes - value + 1)
                / value
                * (draws - value + 1)
                / remaining_failures
            )
            uniform = F.shiftrightunsigned(F.xxhash64(seed, value), 11) / float(2**53)
            return let(
                1 - 1 / (1 + acc["share"] * pmf_ratio),
                lambda prob: make_state(
                    prob, F.when(uniform < prob, value).otherwise(acc["pick"])
                ),
            )

        result = F.aggregate(
            F.sequence(low + 1, high), make_state(F.lit(1.0), low), update_state
        )
        return F.when(low < high, result["pick"]).otherwise(low)

    return let(F.array(total, successes, draws, seed).cast("array<bigint>"), sample)


def sample_multivariate_hypergeometric(
    cum_counts: Column, depth: int, draws: Column, seed: Column
) -> Column:
    """Sample ``draws`` items without replacement from ``2 ** depth`` categories.

    Both ``cum_counts`` and the result are cumulative counts over the categories, starting with 0.
    The draws are split recursively between the left and right halves of the categories.
    """

    def split_level(cum_draws: Column, half_width: Column) -> Column:
        def split_segment(draws_before: Column, segment_idx: Column) -> Column:
            start = segment_idx * 2 * half_width
            left_draws = sample_hypergeometric(
                cum_counts[start + 2 * half_width] - cum_counts[start],
                cum_counts[start + half_width] - cum_counts[start],
                cum_draws[segment_idx + 1] - draws_before,
                F.xxhash64(seed, half_width, segment_idx),
            )
            offsets = F.array(draws_before, draws_before + left_draws)
            return F.when(segment_idx < F.size(cum_draws) - 1, offsets).otherwise(
                F.array(draws_before)
            )

        return F.flatten(F.transform(cum_draws, split_segment))

    half_widths = F.array(
        *(F.lit(2**level) for level in reversed(range(depth)))
    ).cast("array<int>")
    return F.aggregate(
        half_widths, F.array(F.lit(0), draws).cast("array<bigint>"), split_level
    )
