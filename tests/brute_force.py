"""Single-machine reference implementations, written for clarity rather than performance."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations, groupby

import numpy as np
import pandas as pd

Edge = tuple[int, int]


def host_board(
    entries: Iterable[tuple[str, int]], k: int | None = 10
) -> list[tuple[str, int]]:
    ordered = sorted(entries, key=lambda entry: (-entry[1], entry[0]))
    return [next(run) for _, run in groupby(ordered, key=lambda entry: entry[0])][:k]


def roc_auc(scores: Sequence[float], labels: Sequence[bool]) -> float:
    is_positive = np.asarray(labels, dtype=bool)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


class ReferenceGraph:
    def __init__(self, edges: Iterable[Edge], rooms: Iterable[int] = ()):
        self.edges = list(edges)
        self.vertices = sorted(
            {*rooms, *(vertex for edge in self.edges for vertex in edge)}
        )
        self.friends, self.followers, self.neighbours = (
            defaultdict(set) for _ in range(3)
        )
        for src, dst in self.edges:
            if src != dst:
                self.friends[src].add(dst)
                self.followers[dst].add(src)
                self.neighbours[src].add(dst)
                self.neighbours[dst].add(src)

    @staticmethod
    def distances(
        source: int, adj: dict[int, set[int]], max_hops: float = np.inf
    ) -> dict[int, int]:
        dist, queue = {source: 0}, [source]
        for vertex in queue:
            if dist[vertex] < max_hops:
                unvisited = [
                    neighbour for neighbour in adj[vertex] if neighbour not in dist
                ]
                dist.update(dict.fromkeys(unvisited, dist[vertex] + 1))
                queue.extend(unvisited)
        return dist

    def pagerank(self, iterations: int, reset_prob: float) -> dict[int, float]:
        out_degree = Counter(src for src, _ in self.edges)
        scores = dict.fromkeys(self.vertices, 1.0)
        for _ in range(iterations):
            contributions = Counter()
            for src, dst in self.edges:
                contributions[dst] += scores[src] / out_degree[src]
            scores = {
                v: reset_prob + (1 - reset_prob) * contributions[v]
                for v in self.vertices
            }
        mean = sum(scores.values()) / len(scores)
        return {v: score / mean for v, score in scores.items()}

    def components(self) -> list[tuple]:
        rows = {}
        for vertex in self.vertices:
            if vertex not in rows:
                component = self.distances(vertex, self.neighbours)
                rows.update(
                    {member: (member, vertex, len(component)) for member in component}
                )
        return list(rows.values())

    def strong_components(self) -> list[tuple]:
        rows = {}
        for vertex in self.vertices:
            if vertex not in rows:
                reachable = self.distances(vertex, self.friends).keys()
                component = reachable & self.distances(vertex, self.followers).keys()
                is_closed = len(component) > 1 and component == reachable
                rows.update(
                    {v: (v, vertex, len(component), is_closed) for v in component}
                )
        return list(rows.values())

    def cores(self) -> list[tuple]:
        remaining_degrees = {v: len(self.neighbours[v]) for v in self.vertices}
        rows, k = [], 0
        while remaining_degrees:
            k = max(k, min(remaining_degrees.values()))
            for vertex in [v for v, degree in remaining_degrees.items() if degree <= k]:
                rows.append((vertex, len(self.neighbours[vertex]), k))
                del remaining_degrees[vertex]
                for neighbour in self.neighbours[vertex]:
                    if neighbour in remaining_degrees:
                        remaining_degrees[neighbour] -= 1
        return rows

    def hops_to_top(self, k: int = 10) -> list[tuple]:
        top = sorted(self.vertices, key=lambda v: (-len(self.followers[v]), v))[:k]
        dist_to = {target: self.distances(target, self.followers) for target in top}
        return [
            (
                v,
                *min(
                    ((dist_to[t][v], t) for t in top if v in dist_to[t]),
                    default=(None, None),
                ),
            )
            for v in self.vertices
        ]

    def reach(self, vertex: int, max_hops: int) -> int:
        return len(self.distances(vertex, self.followers, max_hops))

    def betweenness(self) -> dict[int, float]:
        """Compute betweenness by summing each pair's fraction of shortest paths through a vertex."""
        index = {vertex: i for i, vertex in enumerate(self.vertices)}
        path_lengths = np.full((len(index), len(index)), np.nan)
        n_paths = np.zeros_like(path_lengths)
        for source, s in index.items():
            dist = self.distances(source, self.neighbours)
            for vertex, hops in dist.items():
                predecessors = [
                    index[v] for v in self.neighbours[vertex] if dist[v] == hops - 1
                ]
                path_lengths[s, index[vertex]] = hops
                n_paths[s, index[vertex]] = n_paths[s, predecessors].sum() or 1
        np.fill_diagonal(path_lengths, np.nan)
        scores = {}
        for vertex, v in index.items():
            on_path = np.add.outer(path_lengths[v], path_lengths[v]) == path_lengths
            scores[vertex] = (
                np.outer(n_paths[v], n_paths[v])[on_path] / n_paths[on_path]
            ).sum() / 2
        return scores

    def suggestions(self, k: int = 10) -> list[tuple]:
        rows = []
        for vertex in self.vertices:
            excluded = self.friends[vertex] | {vertex}
            n_paths = Counter(
                c for v in self.friends[vertex] for c in self.friends[v] - excluded
            )
            top = sorted(
                n_paths, key=lambda candidate: (-n_paths[candidate], candidate)
            )[:k]
            rows += [(vertex, rank, c, n_paths[c]) for rank, c in enumerate(top, 1)]
        return rows

    def similar_pairs(self, threshold: float, min_friends: int) -> list[tuple]:
        sets = {
            v: self.friends[v]
            for v in self.vertices
            if len(self.friends[v]) >= min_friends
        }
        scored_pairs = (
            (
                a,
                b,
                len(sets[a] & sets[b]),
                len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
            )
            for a, b in combinations(sets, 2)
        )
        return [row for row in scored_pairs if row[3] >= threshold]
