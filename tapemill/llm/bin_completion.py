"""Bin packing by bin completion (Korf, 2002): a branch-and-bound search that fills one whole bin per step."""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

Bin = tuple[int, ...]


def best_fit(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Pack with best-fit decreasing: place each item, longest first, in the fullest bin that can hold it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        if (best_position := bisect_left(open_bins, (length, 0))) < len(open_bins):
            free_space, index = open_bins.pop(best_position)
        else:
            free_space, index = capacity, len(bins)
            bins.append(())
        bins[index] += (length,)
        if free_space > length:
            insort(open_bins, (free_space - length, index))
    return bins


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count by splitting short items across the gaps they fit beside long items."""
    short_items = sorted(
        (length for length in lengths if 2 * length <= capacity), reverse=True
    )
    waste = available = 0
    for free_space in sorted(
        capacity - length for length in lengths if 2 * length > capacity
    ):
        while short_items and short_items[-1] <= free_space:
            available += short_items.pop()
        waste += max(free_space - available, 0)
        available = max(available - free_space, 0)
    return -(-(sum(lengths) + waste) // capacity)


def _subsets(sizes: list[int], reachable: list[int], target: int) -> Iterator[Bin]:
    """Yield the distinct subsets of the ascending ``sizes`` that sum to ``target``, those with longer items first.

    Bit ``s`` of ``reachable[i]`` is set if a subset of the first ``i`` sizes sums to ``s``, so only feasible
    branches are explored.
    """
    stack = [((), len(sizes), target)]
    while stack:
        subset, end, remaining = stack.pop()
        if not remaining:
            yield subset
            continue
        last = next(
            i
            for i in reversed(range(end))
            if sizes[i] <= remaining and reachable[i] >> remaining - sizes[i] & 1
        )
        if reachable[shorter_end := bisect_left(sizes, sizes[last])] >> remaining & 1:
            stack.append((subset, shorter_end, remaining))
        stack.append(((*subset, sizes[last]), last, remaining - sizes[last]))


def _iter_fillings(counts: list[int], free_space: int, slack: int) -> Iterator[Bin]:
    """Yield the combinations of available items that fill ``free_space`` to within ``slack``, fullest first."""
    if counts[free_space]:
        yield (free_space,)
        return
    sizes = [
        size
        for size in range(1, free_space)
        if counts[size]
        for _ in range(min(counts[size], free_space // size))
    ]
    reachable, mask = [1], (2 << free_space) - 1
    for size in sizes:
        reachable.append((reachable[-1] | reachable[-1] << size) & mask)
    for target in range(free_space, max(free_space - slack, *sizes[-1:], 0) - 1, -1):
        if reachable[-1] >> target & 1:
            yield from _subsets(sizes, reachable, target)


def _is_dominated(filling: Bin, counts: list[int], free_space: int) -> bool:
    """Check whether an unpacked item could be added to the filling or replace items of no greater total length."""
    unused_space = free_space - sum(filling)
    single_item_sums = 0
    multi_item_sums = 0
    for size in filling:
        multi_item_sums |= (multi_item_sums | single_item_sums) << size
        single_item_sums |= 1 << size
    dominating_sizes = 1 | multi_item_sums
    for extra in range(1, unused_space + 1):
        dominating_sizes |= (1 | multi_item_sums | single_item_sums) << extra
    return any(
        counts[size] and dominating_sizes >> size & 1
        for size in range(1, free_space + 1)
    )


def _completions(
    counts: list[int], longest: int, capacity: int, slack: int
) -> Iterator[Bin | None]:
    """Yield each undominated bin containing the longest item, deducting its items from ``counts`` until resumed.

    A dominated filling yields None so that the caller can count it as a step. The first is never dominated.
    """
    other_counts = counts.copy()
    other_counts[longest] -= 1
    for index, filling in enumerate(
        _iter_fillings(other_counts, capacity - longest, slack)
    ):
        for size in (longest, *filling):
            counts[size] -= 1
        yield (
            None
            if index and _is_dominated(filling, counts, capacity - longest)
            else (longest, *filling)
        )
        for size in (longest, *filling):
            counts[size] += 1


def complete_bins(lengths: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Pack items of length 1 to ``capacity`` into the fewest bins found by trying at most ``steps`` fillings.

    Best fit provides the initial incumbent. A branch is pruned once it wastes too much space to use fewer bins
    than the incumbent. If the search finishes within the step budget, the result is optimal.
    """
    best = best_fit(lengths, capacity)
    min_bins = lower_bound(lengths, capacity)
    total_length = sum(lengths)
    counts = [0] * (capacity + 1)
    for length in lengths:
        counts[length] += 1

    path: list[Bin] = []
    branches: list[Iterator[Bin | None]] = []
    packed_length = 0
    while len(best) > min_bins and steps > 0:
        slack = (len(best) - 1 - len(path)) * capacity - (total_length - packed_length)
        if len(branches) == len(path):
            longest = next(
                size
                for size in range(path[-1][0] if path else capacity, 0, -1)
                if counts[size]
            )
            branches.append(_completions(counts, longest, capacity, slack))
        candidate = next(branches[-1], ())
        steps = steps - 1
        if candidate == ():
            if not path:
                break
            branches.pop()
            packed_length -= sum(path.pop())
        elif candidate and capacity - sum(candidate) <= slack:
            if packed_length + sum(candidate) == total_length:
                best = [*path, candidate]
            else:
                path.append(candidate)
                packed_length += sum(candidate)
    return best
