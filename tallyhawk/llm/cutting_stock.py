"""Plan sequence packing using only a histogram of item lengths.

A configuration is a multiset of lengths that fits in one sequence. The configuration linear program
(Gilmore and Gomory, 1961) chooses a multiplicity for each configuration to cover the histogram with
the fewest sequences. Its size depends only on the sequence capacity, so planning for a billion items
takes no longer than for a million.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Configuration = tuple[int, ...]

# Maximum fraction of a length's demand covered per step. Covering all of it divides its price by e ** _DECAY.
_STEP_SIZE = 0.5
_DECAY = 0.1
_CORE_SIZE = 8
_TOLERANCE = 1e-9


def plan_sequences(counts: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration that packs exactly ``counts[length]`` items of each length.

    The capacity is ``len(counts) - 1``. The solver's final steps have few lengths to choose from, so two variants
    are also rounded: only the zero-waste configurations, and those scaled down to leave slack. The plan with
    the fewest sequences is returned.
    """
    solution = solve_configurations(counts)
    zero_waste = {
        lengths: multiplicity
        for lengths, multiplicity in solution.items()
        if sum(lengths) == len(counts) - 1
    }
    with_slack = {
        lengths: multiplicity * 7 / 8 for lengths, multiplicity in zero_waste.items()
    }
    return min(
        (
            round_fractional_solution(candidate, counts)
            for candidate in (solution, zero_waste, with_slack)
        ),
        key=Counter.total,
    )


def solve_configurations(counts: np.ndarray) -> dict[Configuration, float]:
    """Compute a fractional cover using multiplicative weights, following Garg and Könemann (1998).

    Each length's price is initialized to the length itself. Each step increases the multiplicity of the
    highest-priced configuration containing the length with the highest price per token, then lowers the
    price of each of its lengths by a factor that grows with the fraction of demand covered. This gives
    priority to lengths that are hard to pack.
    """
    remaining = counts.astype(float)
    price_per_token = np.where(counts > 0, 1.0, 0.0)
    solution = Counter()
    while price_per_token.any():
        configuration = find_max_price_configuration(price_per_token)
        lengths, copies = np.unique(configuration, return_counts=True)
        increment = (
            np.minimum(remaining[lengths], np.maximum(_STEP_SIZE * counts[lengths], 1))
            / copies
        ).min()
        solution[configuration] += increment
        remaining[lengths] -= increment * copies
        price_per_token[lengths] *= np.exp(
            -_DECAY * increment * copies / counts[lengths]
        )
        price_per_token[lengths[remaining[lengths] <= _TOLERANCE * counts[lengths]]] = 0
    return solution


def find_max_price_configuration(
    price_per_token: np.ndarray, core: int = _CORE_SIZE
) -> Configuration:
    """Select the length with the highest price per token (longest on ties) and fill the remaining capacity.

    Filling it for maximum price is an unbounded knapsack problem, solved by dynamic programming. The table
    is initialized with the best single item, and lengths are added in descending order of price per token.
    After the first ``core`` lengths, any zero-waste solution is accepted. Otherwise the search continues
    until no improvement is possible.
    """
    candidate_lengths = np.flatnonzero(price_per_token)[::-1]
    sorted_lengths = candidate_lengths[
        np.argsort(-price_per_token[candidate_lengths].round(9), kind="stable")
    ]
    free_space = len(price_per_token) - 1 - int(sorted_lengths[0])
    sizes = np.arange(free_space + 1)
    prices = sizes * price_per_token[: free_space + 1]
    best_value = np.maximum.accumulate(prices)
    last_length = np.maximum.accumulate(
        np.where((prices == best_value) & (prices > 0), sizes, 0)
    )
    for rank, length in enumerate(
        sorted_lengths[sorted_lengths <= free_space].tolist()
    ):
        unit_price = price_per_token[length]
        is_full = best_value[free_space] > best_value[free_space - 1] + _TOLERANCE
        if (
            is_full
            and rank >= core
            or (best_value + unit_price * sizes[::-1]).max()
            <= best_value[free_space] + _TOLERANCE
        ):
            break
        span = length
        while span <= free_space:
            candidate_value = best_value[:-span] + unit_price * span
            is_improved = candidate_value > best_value[span:] + _TOLERANCE
            np.copyto(best_value[span:], candidate_value, where=is_improved)
            np.copyto(last_length[span:], length, where=is_improved)
            span *= 2
    selected_lengths = [int(sorted_lengths[0])]
    while last_length[free_space]:
        selected_lengths.append(int(last_length[free_space]))
        free_space -= last_length[free_space]
    return tuple(sorted(selected_lengths, reverse=True))


def round_fractional_solution(
    solution: dict[Configuration, float], counts: np.ndarray
) -> Counter[Configuration]:
    """Round each multiplicity down and pack the remaining items using best-fit decreasing."""
    remaining, plan = counts.copy(), Counter()
    for configuration, multiplicity in solution.items():
        lengths, copies = np.unique(configuration, return_counts=True)
        if num_sequences := int(
            min(multiplicity + 1e-6, (remaining[lengths] // copies).min())
        ):
            plan[configuration] = num_sequences
            remaining[lengths] -= num_sequences * copies
    return pack_best_fit(plan, remaining)


def pack_best_fit(
    plan: Counter[Configuration], counts: np.ndarray
) -> Counter[Configuration]:
    """Add items to a plan using best-fit decreasing. Sequences with the same configuration are filled in bulk."""
    capacity = len(counts) - 1
    bins = sorted(
        (capacity - sum(configuration), configuration, n)
        for configuration, n in plan.items()
    )
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            index = bisect_left(bins, (length,))
            free_space, configuration, num_available = (
                bins.pop(index) if index < len(bins) else (capacity, (), remaining)
            )
            copies = min(free_space // length, remaining)
            num_filled = min(num_available, remaining // copies)
            insort(
                bins,
                (
                    free_space - copies * length,
                    configuration + (length,) * copies,
                    num_filled,
                ),
            )
            if configuration and num_filled < num_available:
                insort(bins, (free_space, configuration, num_available - num_filled))
            remaining -= num_filled * copies
    updated_plan = Counter()
    for _, configuration, n in bins:
        updated_plan[configuration] += n
    return updated_plan
