"""Bin completion (Korf 2002) for packing the items of one shard.

Only item sizes matter here. ``counts[size]`` is the number of unpacked items of that size, so
equal-sized items add no extra branches. Sets of sizes or sums are bitsets in Python integers.
"""

import bisect
import itertools
from collections.abc import Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins_by_free_space: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    free_space_mask = 1 << capacity
    for size in sorted(sizes, reverse=True):
        fit_mask = free_space_mask >> size
        free_space = size + (fit_mask & -fit_mask).bit_length() - 1
        target_bin = (
            bins_by_free_space[free_space].pop() if free_space < capacity else []
        )
        if free_space < capacity and not bins_by_free_space[free_space]:
            free_space_mask ^= 1 << free_space
        target_bin.append(size)
        bins_by_free_space[free_space - size].append(target_bin)
        free_space_mask |= 1 << free_space - size
    return [tuple(contents) for bins in bins_by_free_space for contents in bins]


def waste_lower_bound(counts: np.ndarray) -> int:
    """Return the space that smaller items cannot fill in bins holding an item over half capacity."""
    free_spaces = np.arange(len(counts) // 2)
    return int(
        np.cumsum(free_spaces * (counts[::-1] - counts)[: len(free_spaces)]).max()
    )


def generate_completions(
    counts: np.ndarray, free_space: int, max_waste: int
) -> Iterator[Bin]:
    """Yield completions of ``free_space`` within ``max_waste``, fullest first, then by larger items.

    A single item that fits exactly dominates all other completions and is then the only one yielded.
    """
    if counts[free_space]:
        yield (free_space,)
        return
    sizes = np.flatnonzero(counts[:free_space]).tolist()
    size_counts = counts[:free_space].tolist()
    # reachable[n] holds the subset sums of the n smallest sizes, so no branch is a dead end.
    reachable, sum_mask = [1], (2 << free_space) - 1
    for size in sizes:
        sums = reachable[-1]
        prev_sums = 0
        remaining = size_counts[size]
        while remaining and sums != prev_sums:
            sums, prev_sums, remaining = (
                (sums | sums << size) & sum_mask,
                sums,
                remaining - 1,
            )
        reachable.append(sums)

    def generate_subsets(target: int, num_sizes: int) -> Iterator[Bin]:
        if target == 0:
            yield ()
        for index in reversed(range(bisect.bisect_right(sizes, target, hi=num_sizes))):
            if not reachable[index + 1] >> target & 1:
                return
            size = sizes[index]
            for copies in range(min(size_counts[size], target // size), 0, -1):
                if reachable[index] >> target - copies * size & 1:
                    for rest in generate_subsets(target - copies * size, index):
                        yield (size,) * copies + rest

    for target_sum in range(
        reachable[-1].bit_length() - 1, max(free_space - max_waste, 0) - 1, -1
    ):
        yield from generate_subsets(target_sum, len(sizes))


def is_dominated(completion: Bin, counts: np.ndarray, free_space: int) -> bool:
    """Check if an unused item can be added, or replace a smaller one or several no larger in total."""
    has_unused = counts > np.bincount(
        np.array(completion, np.int64), minlength=len(counts)
    )
    unused_sizes = int.from_bytes(np.packbits(has_unused, bitorder="little"), "little")
    subset_sums = multi_item_sums = 0
    for size in completion:
        multi_item_sums |= subset_sums << size
        subset_sums |= (subset_sums | 1) << size
    dominating_sizes = multi_item_sums
    for gain in range(1, free_space - sum(completion) + 1):
        dominating_sizes |= (subset_sums | 1) << gain
    return bool(unused_sizes & dominating_sizes)


def pack_by_bin_completion(
    sizes: Sequence[int], capacity: int, search_steps: int
) -> list[Bin]:
    """Pack ``sizes``, each from 1 to ``capacity``, into as few bins as the search can find.

    Best-fit decreasing gives the initial incumbent. Each search level takes the largest remaining
    item and branches on the undominated completions of its bin. A branch is pruned once its waste,
    plus the lower bound for the remaining items, rules out using fewer bins than the incumbent. The
    result is optimal unless the budget (one completion per bin plus ``search_steps``) runs out first.
    """
    best = best_fit_decreasing(sizes, capacity)
    total_size = sum(sizes)
    counts = np.bincount(np.array(sizes, np.int64), minlength=capacity + 1)
    min_bins = -(-(total_size + waste_lower_bound(counts)) // capacity)
    steps_left = len(best) + search_steps

    # Each level stores only how many completions it has tried, and regenerates them on backtracking.
    path: list[tuple[Bin, int]] = []
    unpacked_size, num_tried = total_size, 0
    while len(best) > min_bins:
        max_waste = (len(best) - 1 - len(path)) * capacity - unpacked_size
        next_bin = None
        if unpacked_size == 0:
            best = [contents for contents, _ in path]
        elif steps_left == 0:
            break
        elif waste_lower_bound(counts) <= max_waste:
            largest = int(np.flatnonzero(counts)[-1])
            other_counts = counts.copy()
            free_space = capacity - largest
            other_counts[largest] -= 1
            completions = itertools.islice(
                generate_completions(other_counts, free_space, max_waste), steps_left
            )
            for attempt, completion in enumerate(completions, start=1):
                steps_left -= 1
                if attempt > num_tried and not is_dominated(
                    completion, other_counts, free_space
                ):
                    next_bin = (largest, *completion)
                    path.append((next_bin, attempt))
                    break
        if next_bin:
            np.subtract.at(counts, list(next_bin), 1)
            unpacked_size = unpacked_size - sum(next_bin)
            num_tried = 0
        elif path:
            last_bin, num_tried = path.pop()
            np.add.at(counts, list(last_bin), 1)
            unpacked_size += sum(last_bin)
        else:
            break
    return best
