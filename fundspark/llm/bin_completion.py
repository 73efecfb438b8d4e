"""Bin completion (Korf, 2002) for bin packing, starting from a best-fit decreasing solution."""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

BinContents = tuple[int, ...]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items longest first into the fullest bin that fits; return each bin's item indexes."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lambda index: -lengths[index]):
        position = bisect_left(open_bins, (lengths[item], 0))
        if position < len(open_bins):
            free_space, bin_index = open_bins.pop(position)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(item)
        if free_space > lengths[item]:
            insort(open_bins, (free_space - lengths[item], bin_index))
    return bins


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total length plus unavoidable waste."""
    free_spaces = sorted(
        capacity - length for length in lengths if 2 * length > capacity
    )
    short_lengths = sorted(
        (length for length in lengths if 2 * length <= capacity), reverse=True
    )
    waste = carryover = 0
    for free_space in free_spaces:
        while short_lengths and short_lengths[-1] <= free_space:
            carryover += short_lengths.pop()
        waste += max(0, free_space - carryover)
        carryover = max(0, carryover - free_space)
    return -(-(sum(lengths) + waste) // capacity)


def improve_packing(
    lengths: Sequence[int], capacity: int, incumbent: list[list[int]], steps: float
) -> list[list[int]]:
    """Search for packings with fewer bins than `incumbent` and return the best one found.

    The result always contains every item, and is optimal unless the `steps` budget is exhausted.
    """
    lower_bound = bin_count_lower_bound(lengths, capacity)
    while len(incumbent) > lower_bound:
        search = _BinCompletionSearch(lengths, capacity, steps)
        solution = search.solve((len(incumbent) - 1) * capacity - sum(lengths))
        if solution is None:
            break
        items_by_length = defaultdict(list)
        for item, length in enumerate(lengths):
            items_by_length[length].append(item)
        incumbent = [
            [items_by_length[length].pop() for length in contents]
            for contents in solution
        ]
        steps = search.steps
    return incumbent


class _BinCompletionSearch:
    """Depth-first search that fills one bin per level. Sets of lengths are stored as bitmasks."""

    def __init__(self, lengths: Sequence[int], capacity: int, steps: float):
        self.capacity = capacity
        self.steps = steps
        self.counts = Counter(lengths)
        self.available = sum(1 << length for length in self.counts)

    def solve(self, allowed_waste: int) -> list[BinContents] | None:
        """Return a packing with total waste of at most `allowed_waste`, or None if not found."""
        solution: list[BinContents] = []
        stack = [self._fillings(allowed_waste)]
        while stack and self.steps > 0:
            if completion := next(stack[-1], None):
                solution.append(completion)
                if not self.available:
                    return solution
                allowed_waste -= self.capacity - sum(completion)
                stack.append(self._fillings(allowed_waste))
            else:
                stack.pop()
                if solution:
                    allowed_waste += self.capacity - sum(solution.pop())
        return None

    def _fillings(self, allowed_waste: int) -> Iterator[BinContents]:
        """Yield undominated bin completions that contain the longest item, fullest first.

        The items of a yielded completion remain unavailable until the generator resumes.
        """
        longest = self.available.bit_length() - 1
        self._adjust(longest, -1)
        free_space = self.capacity - longest
        for waste in self._possible_wastes(free_space, allowed_waste):
            for subset in self._adding_up_to(free_space - waste):
                if not self._is_dominated(subset, waste):
                    yield (longest, *subset)
        self._adjust(longest, 1)

    def _possible_wastes(self, free_space: int, allowed_waste: int) -> Iterator[int]:
        """Yield achievable waste values in ascending order, computing subset sums lazily."""
        subset_sums, mask, found_exact_fit = 1, (2 << free_space) - 1, False
        length = self._longest_up_to(free_space)
        while length:
            self.steps -= 1
            for _ in range(min(self.counts[length], free_space // length)):
                subset_sums |= (subset_sums << length) & mask
            if subset_sums >> free_space and not found_exact_fit:
                found_exact_fit = True
                yield 0
            length = self._longest_up_to(length - 1)
        waste_range = range(int(found_exact_fit), min(free_space, allowed_waste) + 1)
        yield from (
            waste for waste in waste_range if subset_sums >> (free_space - waste) & 1
        )

    def _adding_up_to(self, target: int) -> Iterator[BinContents]:
        subset: list[int] = []
        limit = target
        while self.steps > 0:
            self.steps -= 1
            if target == 0:
                yield tuple(subset)
            if length := self._longest_up_to(min(limit, target)):
                self._adjust(length, -1)
                subset.append(length)
                target, limit = target - length, length
            elif subset:
                length = subset.pop()
                self._adjust(length, 1)
                target, limit = target + length, length - 1
            else:
                return

    def _is_dominated(self, subset: BinContents, waste: int) -> bool:
        """Check if an unpacked item could be added, or replace a shorter item or several items."""
        single_sums = multi_sums = 0
        for length in subset:
            multi_sums |= (single_sums | multi_sums) << length
            single_sums |= 1 << length
        subset_sums = 1 | single_sums | multi_sums
        return bool(multi_sums & self.available) or any(
            (subset_sums << gain) & self.available for gain in range(1, waste + 1)
        )

    def _longest_up_to(self, limit: int) -> int:
        return max(0, (self.available & ((2 << limit) - 1)).bit_length() - 1)

    def _adjust(self, length: int, delta: int) -> None:
        self.counts[length] += delta
        if self.counts[length] == max(delta, 0):
            self.available ^= 1 << length
