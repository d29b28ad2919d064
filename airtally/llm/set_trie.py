"""Per-task set similarity join: index one block of sets in a trie and probe it with another.

Sets with a common prefix share a path, so their overlap with a probe is computed once per path.
All probes traverse the trie together as columns of a bit matrix. A probe is pruned from a subtree
as soon as its current overlap plus the maximum remaining overlap falls below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from airtally.llm.words import find_run_starts, sorted_unique

_WORD_BITS = 64


class SetBlock(NamedTuple):
    """A block of sets stored as sorted arrays.

    ``sets`` may omit elements that occur in no other set; ``sizes`` holds the full cardinalities.
    """

    sets: Sequence[np.ndarray]
    sizes: np.ndarray


def find_similar_sets(
    indexed: SetBlock,
    probes: SetBlock,
    threshold: Fraction,
    allowed_first: np.ndarray | None = None,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield indexed set positions with the positions of probes that meet the Jaccard threshold.

    If ``allowed_first`` is given, it must contain a pair's smallest common element for that pair
    to be reported.
    """
    if not indexed.sets or not probes.sets:
        return
    vocabularies = (
        sorted_unique(np.concatenate(block.sets)) for block in (indexed, probes)
    )
    common = np.intersect1d(*vocabularies, assume_unique=True)
    if not len(common):
        return
    matrix = _BitMatrix(
        [_lookup_ranks(elements, common) for elements in probes.sets], len(common)
    )
    allowed = (
        None
        if allowed_first is None
        else _BitMatrix([_lookup_ranks(allowed_first, common)], len(common))
    )
    # Jaccard >= threshold is equivalent to denom * overlap >= numer * (the sum of both sizes).
    numer = threshold.numerator
    denom = threshold.numerator + threshold.denominator

    root = _build_trie(
        [_lookup_ranks(elements, common) for elements in indexed.sets], indexed.sizes
    )
    stack = [(root, np.arange(len(probes.sets)), np.zeros(len(probes.sets), np.int64))]
    while stack:
        node, active, overlap = stack.pop()
        if len(node.words):
            hits = matrix.words[node.words].take(active, axis=1) & node.masks[:, None]
            had_no_overlap = overlap == 0
            overlap = overlap + np.bitwise_count(hits).sum(axis=0, dtype=np.int64)
            max_overlap = overlap
            if node.longest_rest:
                max_overlap = overlap + np.minimum(
                    matrix.after(node.last, active), node.longest_rest
                )
            keep = denom * max_overlap >= numer * (
                probes.sizes[active] + node.least_size
            )
            if allowed is not None:
                new_matches = np.flatnonzero(keep & had_no_overlap & (overlap > 0))
                keep[new_matches] = _is_lowest_bit_allowed(
                    hits[:, new_matches], allowed.words[node.words, 0]
                )
            active, overlap = active[keep], overlap[keep]
        if len(active):
            for member in node.members:
                size_sums = probes.sizes[active] + indexed.sizes[member]
                yield member, active[denom * overlap >= numer * size_sums]
            stack += [(child, active, overlap) for child in node.children]


@dataclass(slots=True)
class _TrieNode:
    """A trie node with the sets that end at it and pruning bounds for its subtree.

    The incoming edge's elements are stored as bit ``masks`` at the word indices in ``words``.
    """

    words: np.ndarray
    masks: np.ndarray
    last: int
    least_size: int
    longest_rest: int
    members: list[int]
    children: list[_TrieNode] = field(default_factory=list)


class _BitMatrix:
    """A membership bitmap with one bit per element and set, indexed as ``words[word, set]``."""

    def __init__(self, sets: Sequence[np.ndarray], num_elements: int):
        self.words = np.zeros((num_elements // _WORD_BITS + 1, len(sets)), np.uint64)
        set_indices = np.repeat(np.arange(len(sets)), [len(ranks) for ranks in sets])
        words, bits = _words_and_bits(np.concatenate(sets))
        np.bitwise_or.at(self.words.reshape(-1), words * len(sets) + set_indices, bits)
        cumulative_counts = np.bitwise_count(self.words).cumsum(axis=0, dtype=np.int32)
        self._in_later_words = cumulative_counts[-1] - cumulative_counts

    def after(self, element: int, set_indices: np.ndarray) -> np.ndarray:
        """Count the elements greater than ``element`` in each of the given sets."""
        word, bit = divmod(element, _WORD_BITS)
        count_in_word = np.bitwise_count(self.words[word, set_indices] >> bit >> 1)
        return self._in_later_words[word, set_indices] + count_in_word


def _lookup_ranks(elements: np.ndarray, common: np.ndarray) -> np.ndarray:
    ranks = np.minimum(np.searchsorted(common, elements), len(common) - 1)
    return ranks[common[ranks] == elements]


def _words_and_bits(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return ranks // _WORD_BITS, 1 << (ranks % _WORD_BITS).astype(np.uint64)


def _is_lowest_bit_allowed(hits: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Check whether the lowest set bit of each column of ``hits`` is also set in ``allowed``."""
    first_nonzero = (hits != 0).argmax(axis=0)
    word = hits[first_nonzero, np.arange(len(first_nonzero))]
    return (word & ~(word - 1) & allowed[first_nonzero]) != 0


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length


def _build_trie(sets: Sequence[np.ndarray], sizes: np.ndarray) -> _TrieNode:
    """Build a path-compressed trie. In lexicographic order, each subtree is a contiguous range."""
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
    paths = [sets[i] for i in order]
    sizes = sizes[order]
    lengths = np.array([len(path) for path in paths])
    lcp_lengths = np.array(
        [_common_prefix_length(*pair) for pair in pairwise(paths)], np.int64
    )

    roots: list[_TrieNode] = []
    stack = [(roots, 0, len(paths), 0)]
    while stack:
        siblings, low, high, parent_depth = stack.pop()
        depth = lcp_lengths[low : high - 1].min(initial=lengths[low])
        edge = paths[low][parent_depth:depth]
        words, bits = _words_and_bits(edge)
        run_starts = find_run_starts(words)
        child_start = low + np.count_nonzero(lengths[low:high] == depth)
        node = _TrieNode(
            words=words[run_starts],
            masks=np.bitwise_or.reduceat(bits, run_starts),
            last=int(edge.max(initial=0)),
            least_size=sizes[low:high].min(),
            longest_rest=lengths[low:high].max() - depth,
            members=order[low:child_start],
        )
        siblings.append(node)
        if child_start < high:
            splits = (
                child_start
                + 1
                + np.flatnonzero(lcp_lengths[child_start : high - 1] == depth)
            )
            stack += [
                (node.children, *span, depth)
                for span in pairwise([child_start, *splits, high])
            ]
    return roots[0]
