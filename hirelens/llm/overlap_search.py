"""Find sets that overlap enough, by the lists of sets that hold each element.

For a query set, the longest lists are put aside. The short ones are merged with a
heap that skips sets too rare to matter; what remains is looked up in the long
lists by binary search until its overlap is known.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

#: Cost of merging a list's entry against that of probing a long list; larger values put fewer lists aside.
MERGE_WEIGHT = 0.01
PROBES_AT_ONCE = 1 << 22


def in_several(runs: list[list[int]], least: int) -> Iterator[tuple[int, int]]:
    """Numbers found in at least so many of the ascending runs, and in how many."""
    heap = [(run[0], i, 0) for i, run in enumerate(runs) if run]
    heapify(heap)
    while len(heap) >= least:
        number = heap[0][0]
        taken = []
        while heap and heap[0][0] == number:
            taken.append(heappop(heap))
        if len(taken) >= least:
            yield number, len(taken)
            goal = number + 1
        else:
            # A number below the next head could now be in less than the wanted runs only.
            while heap and len(taken) < least - 1:
                taken.append(heappop(heap))
            if not heap:
                return
            goal = heap[0][0]
        for _, i, place in taken:
            place = bisect_left(runs[i], goal, place)
            if place < len(runs[i]):
                heappush(heap, (runs[i][place], i, place))


def groups_of_similar(
    sizes: np.ndarray, owners: np.ndarray, elements: np.ndarray, percent: int
) -> np.ndarray:
    """For each set the least number of a set it is linked with, directly or through others.

    Two sets are linked when 100 * common elements >= percent * elements of both
    together. sizes: elements of each set. owners and elements: one entry for each
    element that may be shared; elements of one set only may be left out. Sets
    already known to be connected are not compared again, so a large group of
    near copies costs little more than reading it.
    """
    group = np.arange(len(sizes))
    _, elements = np.unique(elements, return_inverse=True)
    order = np.lexsort((owners, elements))
    listed = owners[order]
    entries = elements[order] * len(sizes) + listed
    starts = np.searchsorted(elements[order], np.arange(elements.max(initial=-1) + 2))
    lengths = np.diff(starts)
    of_set = np.argsort(owners, kind="stable")
    bounds = np.searchsorted(owners[of_set], np.arange(len(sizes) + 1))
    # A list is settled once all its sets are connected: it can't lead to a new link.
    settled = lengths < 2
    for query, size in enumerate(sizes.tolist()):
        own = elements[of_set[bounds[query] : bounds[query + 1]]]
        own = own[~settled[own]]
        least = max(1, -(-percent * size // 100))
        if len(own) < least:
            continue
        own = own[np.argsort(lengths[own], kind="stable")]
        aside = min(least - 1, int(least / (MERGE_WEIGHT * log2(lengths[own[-1]]) + 1)))
        short, long = own[: len(own) - aside], own[len(own) - aside :]
        runs = [listed[starts[i] : starts[i + 1]] for i in short]
        runs = [run[group[run] != group[query]] for run in runs]
        settled[short] = [len(run) == 0 for run in runs]
        found = list(in_several([run.tolist() for run in runs if len(run)], least - aside))
        if not found:
            continue
        others, common = np.array(found).T
        for start in range(0, len(others), PROBES_AT_ONCE // len(own)):
            some = slice(start, start + PROBES_AT_ONCE // len(own))
            wanted = long[:, None] * len(sizes) + others[some]
            place = np.minimum(np.searchsorted(entries, wanted), len(entries) - 1)
            common[some] += (entries[place] == wanted).sum(axis=0)
        linked = others[100 * common >= percent * (size + sizes[others] - common)]
        if len(linked):
            joined = np.append(group[linked], group[query])
            group[np.isin(group, joined)] = joined.min()
    return group
