"""Local modularity optimisation for community detection, run on one graph block per task."""

import sys
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OPTIMIZED_BLOCK_SCHEMA = (
    "node long, degree long, region long, group long, mass long, own long, "
    "outside array<struct<dst: long, weight: long>>"
)

_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


@dataclass(frozen=True)
class GroupAssignment:
    """Each node's ``group``, group degree (``mass``), current score (``own``) and best move."""

    group: np.ndarray
    mass: np.ndarray
    own: np.ndarray
    choice: np.ndarray
    gain: np.ndarray


@dataclass(frozen=True)
class Block:
    """A subgraph of whole groups and the links among them. Nodes and groups are indexed from 0."""

    degree: np.ndarray
    seed: np.ndarray
    src: np.ndarray
    dst: np.ndarray
    weight: np.ndarray
    scale: int

    def settle(self, group: np.ndarray) -> GroupAssignment:
        """Iterate until no node can improve modularity by moving to another group in the block.

        Moves that each improve modularity can together make a group too large. Such a sweep is
        discarded and retried with half the move probability. The node with the highest gain
        always moves, and moving it alone is guaranteed to be an improvement.
        """
        best, move_probability = self._assess(group), 1.0
        for sweep in count():
            if not best.gain.any():
                return best
            candidate = self._assess(
                self._move(best, _draw(self.seed, sweep) <= move_probability)
            )
            if (candidate.own - best.own).sum() > 0:
                best = candidate
                move_probability = min(2 * move_probability, 1.0)
            else:
                move_probability /= 2

    def _assess(self, group: np.ndarray) -> GroupAssignment:
        """Score every node in its own group and in each neighbouring one."""
        node_count = len(group)
        nodes = np.arange(node_count)
        keys = np.concatenate(
            [self.src * node_count + group[self.dst], nodes * node_count + group]
        )
        unique_keys, key_index = np.unique(keys, return_inverse=True)
        node, candidate_group = np.divmod(unique_keys, node_count)
        weight_to_group = _sum_by_index(
            key_index[: len(self.src)], self.weight, len(unique_keys)
        )
        group_degree = _sum_by_index(group, self.degree, node_count)
        is_current = candidate_group == group[node]
        degree = self.degree[node]
        score = weight_to_group * self.scale - degree * (
            group_degree[candidate_group] - is_current * degree
        )
        offsets = np.searchsorted(node, nodes)
        best_score = np.maximum.reduceat(score, offsets)
        best_group = np.maximum.reduceat(
            np.where(score == best_score[node], candidate_group, -1), offsets
        )
        return GroupAssignment(
            group,
            group_degree[group],
            score[is_current],
            best_group,
            best_score - score[is_current],
        )

    def _move(self, assignment: GroupAssignment, is_sampled: np.ndarray) -> np.ndarray:
        """Move the sampled nodes with a positive gain to their best groups.

        If a node would join the group a neighbour is leaving, only the higher-gain node moves.
        """
        group = assignment.group
        best_group = assignment.choice
        gain = assignment.gain
        should_move = is_sampled & (gain > 0)
        should_move[np.flatnonzero(gain == gain.max())[-1]] = True
        both_move = should_move[self.src] & should_move[self.dst]
        src = self.src[both_move]
        dst = self.dst[both_move]
        has_conflict = (best_group[src] == group[dst]) | (best_group[dst] == group[src])
        has_lower_priority = (gain[src] < gain[dst]) | (
            (gain[src] == gain[dst]) & (src < dst)
        )
        should_move[src[has_conflict & has_lower_priority]] = False
        return np.where(should_move, best_group, group)


def optimize_block(nodes: pa.Table, scale: int) -> pa.Table:
    """Optimise one block, keeping ``outside`` links for nodes that might move to another block."""
    nodes = nodes.sort_by("node")
    node, degree, seed = (nodes[name].to_numpy() for name in ("node", "degree", "seed"))
    adjacency_lists = nodes["ties"].combine_chunks()
    src = adjacency_lists.value_parent_indices().to_numpy()
    links = adjacency_lists.flatten()
    neighbour, weight = (links.field(name).to_numpy() for name in ("dst", "weight"))
    total_degree = int(degree.sum())
    if total_degree * max(total_degree, scale) >= 2**60:
        # Scores could overflow 64 bits, so use Python's arbitrary-precision integers.
        degree = degree.astype(object)
        weight = weight.astype(object)
    dst = np.searchsorted(node, neighbour) % len(node)
    is_internal = node[dst] == neighbour
    labels, group = np.unique(nodes["group"].to_numpy(), return_inverse=True)
    assignment = Block(
        degree, seed, src[is_internal], dst[is_internal], weight[is_internal], scale
    ).settle(group)
    may_leave_block = (
        _sum_by_index(src[~is_internal], weight[~is_internal], len(node)) * scale
        > assignment.own
    )
    external_mask = ~is_internal & may_leave_block[src]
    offsets = np.searchsorted(src[external_mask], np.arange(len(node) + 1))
    return pa.table(
        {
            **{name: nodes[name] for name in ("node", "degree", "region")},
            "group": labels[assignment.group],
            "mass": pa.array(assignment.mass, pa.int64()),
            "own": pa.array(assignment.own, pa.int64()),
            "outside": pa.ListArray.from_arrays(offsets, links.filter(external_mask)),
        }
    )


def _sum_by_index(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Return the exact sum of the values at each index below ``size``."""
    sums = np.zeros(size, values.dtype)
    np.add.at(sums, index, values)
    return sums


def _draw(seed: np.ndarray, sweep: int) -> np.ndarray:
    """Return a pseudorandom number in [0, 1] per seed, from the seeded XXH64 hash of ``sweep``."""
    mixed = (seed.view(np.uint64) + _PRIMES[4] + np.uint64(4)) ^ (
        _PRIMES[:1] * np.uint64(sweep)
    )
    mixed = (mixed << 23 | mixed >> 41) * _PRIMES[1] + _PRIMES[2]
    mixed = (mixed ^ mixed >> 33) * _PRIMES[1]
    mixed = (mixed ^ mixed >> 29) * _PRIMES[2]
    return (mixed ^ mixed >> 32).view(np.int64) / 2.0**64 + 0.5
