"""Suffix array construction by Lyndon grouping, for one shard of many short strings.

Based on Baier, "Linear-time Suffix Sorting - A New Approach for Suffix Array Construction" (2016).
The Lyndon prefix of a suffix extends up to the next smaller suffix. Pointers to the previous
smaller suffix form a tree, in which a node's Lyndon prefix is its byte followed by the Lyndon
prefixes of its children. The algorithm has two phases and needs no renaming or recursion:

1. Process suffix groups in descending order. Each group appends its prefix to those of its
   members' parents, which move to the end of their own group. This sorts all Lyndon prefixes.
2. Process groups in ascending order, sorting each by the suffixes that follow its prefix.

Adjacent independent groups are processed in a single vectorized NumPy step.
"""

import numpy as np

from orderflow.llm.arrays import uint64_prefixes, sizes_to_offsets, run_offsets


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of null-terminated byte strings. Equal suffixes keep their order."""
    return _sort_within_groups(
        *_group_by_lyndon_prefix(text, find_previous_smaller_suffixes(text))
    )


def find_previous_smaller_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the nearest earlier position with a smaller suffix, for each position.

    The search never passes the terminator preceding the string. The first string wraps around to
    the last terminator, and each terminator points to itself.
    """
    prefixes = uint64_prefixes(text)
    position = np.arange(len(text))
    previous = np.where(text == 0, position, position - 1)
    previous[previous < 0] = len(text) - 1
    pending = (text[previous] >= np.maximum(text, 1)).nonzero()[0]
    while len(pending):
        pending = pending.compress(_is_larger(prefixes, previous[pending], pending))
        previous[pending] = previous[previous[pending]]
    return previous


def _is_larger(prefixes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return whether each `left` suffix is larger than the corresponding `right` suffix.

    Both must belong to the same string, so they differ no later than the end of the shorter one.
    """
    lhs, rhs = prefixes[left], prefixes[right]
    larger = lhs > rhs
    tied = (lhs == rhs).nonzero()[0]
    offset = 8
    while len(tied):
        lhs = prefixes[left[tied] + offset]
        rhs = prefixes[right[tied] + offset]
        larger[tied] = lhs > rhs
        tied, offset = tied[lhs == rhs], offset + 8
    return larger


def _group_by_lyndon_prefix(
    text: np.ndarray, parent: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return suffixes sorted by Lyndon prefix, plus each suffix's group start and prefix end."""
    size = len(text)
    position = np.arange(size)
    last_child = np.zeros(size, np.int64)
    np.maximum.at(last_child, parent, position)
    incomplete = (last_child > position) & (text > 0)
    end = np.where(text > 0, position + 1, -1)

    # Start by bucketing on the first byte, with incomplete prefixes after complete ones.
    buckets = text.astype(np.uint16) * 2 + incomplete
    order = buckets.argsort(kind="stable")
    bounds = sizes_to_offsets(np.bincount(buckets, minlength=1))
    group = bounds[buckets]
    group[order[: bounds[1]]] = position[: bounds[1]]
    group_end = np.zeros(size + 1, np.int64)
    np.maximum.at(group_end, bounds[:-1], bounds[1:])
    incomplete_buffer = bytearray(incomplete[order].tobytes())
    incomplete_slots = np.frombuffer(incomplete_buffer, bool)

    def append_next_child(nodes: np.ndarray) -> np.ndarray:
        """Move nodes to new groups at the end of their old ones; return those still incomplete."""
        children = end[nodes]
        keys = (group[nodes] * size + group[children]) * 2 + (
            children != last_child[nodes]
        )
        end[nodes] = end[children]
        by_key = keys.argsort()
        nodes, keys = nodes[by_key], keys[by_key]
        old_groups = group[nodes]
        group_offsets = run_offsets(old_groups)
        key_offsets = run_offsets(keys)
        n_moved = group_offsets[1:] - group_offsets[:-1]
        new_sizes = key_offsets[1:] - key_offsets[:-1]
        old_groups = old_groups[group_offsets[:-1]]
        group_end[old_groups] -= n_moved
        slots = (group_end[old_groups] - group_offsets[:-1]).repeat(n_moved) + position[
            : len(nodes)
        ]
        new_groups = slots[key_offsets[:-1]]
        group[nodes], group_end[new_groups] = (
            new_groups.repeat(new_sizes),
            new_groups + new_sizes,
        )
        still_incomplete = (keys & 1).astype(bool)
        order[slots], incomplete_slots[slots] = nodes, still_incomplete
        return nodes.compress(still_incomplete)

    high = size
    while high > bounds[1]:
        low = max(incomplete_buffer.rfind(1, 0, high) + 1, bounds[1])
        members = order[low:high]
        parents = parent[members]
        parents = parents.compress(end[parents] == members)
        while len(parents):
            parents = append_next_child(parents)
            parents = parents.compress(group[end[parents]] >= low)
        high = low
    return order, group, end


def _sort_within_groups(
    order: np.ndarray, group: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Sort each group by prefix repeat count, then by the suffix following the repeats."""
    size = len(order)
    group_sizes = np.diff(run_offsets(group[order]))
    slots = np.repeat(group_sizes > 1, group_sizes).nonzero()[0]
    nodes = order[slots]
    first_slot, successor = group[nodes], end[nodes]
    repeats = np.zeros(len(nodes), np.int64)
    periodic = (group[successor] == first_slot).nonzero()[0]
    while len(periodic):
        repeats[periodic] += 1
        successor[periodic] = end[successor[periodic]]
        periodic = periodic[group[successor[periodic]] == first_slot[periodic]]

    keys = (first_slot + repeats) * size
    max_dependency = np.maximum.accumulate(group[successor])
    rank, low = group.copy(), 0
    while low < len(nodes):
        blocked = max_dependency.searchsorted(first_slot[low])
        high = (
            first_slot.searchsorted(first_slot[blocked])
            if blocked < len(nodes)
            else len(nodes)
        )
        sorted_nodes = nodes[low:high][
            (keys[low:high] + rank[successor[low:high]]).argsort()
        ]
        order[slots[low:high]], rank[sorted_nodes] = sorted_nodes, slots[low:high]
        low = high
    return order
