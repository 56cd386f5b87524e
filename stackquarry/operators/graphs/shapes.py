"""Small connected graphs of typed nodes (shapes): canonical labelling, one-edge extensions and subgraph matching."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import permutations
from typing import NamedTuple

Edge = tuple[int, int]


class Shape(NamedTuple):
    """A directed graph whose nodes are indices into ``types`` and whose ``edges`` are (source, target) pairs."""

    types: tuple[str, ...]
    edges: tuple[Edge, ...]

    @classmethod
    def read(cls, types: Sequence[str], code: str) -> "Shape":
        return cls(
            tuple(types),
            tuple(tuple(map(int, edge.split(">"))) for edge in code.split(",")),
        )

    @property
    def code(self) -> str:
        """The edges serialized as a string, such as ``1>0,1>2``."""
        return ",".join(f"{source}>{target}" for source, target in self.edges)

    def neighbors(self) -> tuple[list[set[int]], list[set[int]]]:
        """Return the predecessors and the successors of each node."""
        predecessors = [set() for _ in self.types]
        successors = [set() for _ in self.types]
        for source, target in self.edges:
            predecessors[target].add(source)
            successors[source].add(target)
        return predecessors, successors

    def earlier_twins(self) -> list[int | None]:
        """Return each node's closest preceding twin, or ``None`` if it has none.

        Twins have the same type and neighbours, so they are interchangeable.
        """
        last_seen, twins = {}, []
        for node, (node_type, predecessors, successors) in enumerate(
            zip(self.types, *self.neighbors())
        ):
            signature = node_type, frozenset(predecessors), frozenset(successors)
            twins.append(last_seen.get(signature))
            last_seen[signature] = node
        return twins


def canonical(shape: Shape) -> Shape:
    """Return the canonical form: types sorted, and nodes labelled so that the sorted edges give the smallest code.

    The code is built one edge at a time, tracking every partial labelling that gives the smallest prefix so far.
    """
    types = tuple(sorted(shape.types))
    twins = shape.earlier_twins()
    labels_by_type = {}
    for label, node_type in enumerate(types):
        labels_by_type.setdefault(node_type, []).append(str(label))
    # Sources and targets need separate orders: as strings, "10>" sorts before "1>", whereas "10" sorts after "1".
    label_orders = [
        {
            node_type: sorted(labels, key=lambda label: label + suffix)
            for node_type, labels in labels_by_type.items()
        }
        for suffix in (">", "")
    ]

    def extend_labelling(
        labelling: dict[int, str], edge: Edge
    ) -> dict[int, str] | None:
        for node, by_type in zip(edge, label_orders):
            if node not in labelling:
                if twins[node] is not None and twins[node] not in labelling:
                    return None
                unused = (
                    label
                    for label in by_type[shape.types[node]]
                    if label not in labelling.values()
                )
                labelling = {**labelling, node: next(unused)}
        return labelling

    fixed_labels = {
        node: labels_by_type[t][0]
        for node, t in enumerate(shape.types)
        if len(labels_by_type[t]) == 1
    }
    states, edge_codes = [(fixed_labels, frozenset(shape.edges))], []
    for _ in shape.edges:
        options = [
            (f"{extended[edge[0]]}>{extended[edge[1]]}", extended, remaining, edge)
            for labelling, remaining in states
            for edge in remaining
            if (extended := extend_labelling(labelling, edge))
        ]
        edge_codes.append(min(option[0] for option in options))
        states = [
            (extended, remaining - {edge})
            for code, extended, remaining, edge in options
            if code == edge_codes[-1]
        ]
    return Shape.read(types, ",".join(edge_codes))


def extend_shape(shape: Shape, edge_kinds: Iterable[tuple[str, str]]) -> set[Shape]:
    """Return the canonical shapes formed by adding one edge whose (source type, target type) is in ``edge_kinds``."""
    edge_kinds = set(edge_kinds)
    new_node = len(shape.types)
    extensions = []
    for edge in permutations(range(new_node), 2):
        if (
            shape.types[edge[0]],
            shape.types[edge[1]],
        ) in edge_kinds and edge not in shape.edges:
            extensions.append(Shape(shape.types, (*shape.edges, edge)))
    for node, twin in enumerate(shape.earlier_twins()):
        for source_type, target_type in edge_kinds if twin is None else ():
            if source_type == shape.types[node]:
                extensions.append(
                    Shape((*shape.types, target_type), (*shape.edges, (node, new_node)))
                )
            if target_type == shape.types[node]:
                extensions.append(
                    Shape((*shape.types, source_type), (*shape.edges, (new_node, node)))
                )
    return set(map(canonical, extensions))


def connected_subshapes(shape: Shape) -> Iterator[Shape]:
    """Yield the canonical form of each connected shape obtained by removing one edge."""
    for removed_edge in shape.edges:
        edges = [edge for edge in shape.edges if edge != removed_edge]
        nodes = list(edges[0])
        for node in nodes:
            nodes += {
                endpoint for edge in edges if node in edge for endpoint in edge
            }.difference(nodes)
        if all(source in nodes for source, _ in edges):
            relabelled = tuple(
                (nodes.index(source), nodes.index(target)) for source, target in edges
            )
            yield canonical(
                Shape(tuple(shape.types[node] for node in nodes), relabelled)
            )


class HostGraph:
    """A graph to search for shapes. Node sets are represented as bitmasks."""

    def __init__(
        self, types: Sequence[str], sources: Iterable[int], targets: Iterable[int]
    ) -> None:
        self._of_type = {}
        self._neighbors = ([0] * len(types), [0] * len(types))
        for node, node_type in enumerate(types):
            self._of_type[node_type] = self._of_type.get(node_type, 0) | 1 << node
        for source, target in zip(sources, targets):
            self._neighbors[0][target] |= 1 << source
            self._neighbors[1][source] |= 1 << target

    def holds(self, shape: Shape) -> bool:
        """Return whether the shape's nodes map to distinct host nodes of the same types, preserving every edge.

        The search stops at the first match and breaks symmetry by trying interchangeable nodes in one order only, so
        it never enumerates the combinations of a hub's neighbours.
        """
        adjacency = shape.neighbors()
        domains = self._possible_places(shape, adjacency)
        return self._place(dict(enumerate(domains)), adjacency, shape.earlier_twins())

    def _possible_places(
        self, shape: Shape, adjacency: tuple[list[set[int]], ...]
    ) -> list[int]:
        """Return each node's candidate host nodes, pruning those with too few matching neighbours to a fixed point."""
        domains = [self._of_type.get(node_type, 0) for node_type in shape.types]
        previous = None
        while domains != previous and all(domains):
            previous = list(domains)
            for shape_adj, host_adj in zip(adjacency, self._neighbors):
                for node, neighbors in enumerate(shape_adj):
                    for candidate in _iter_set_bits(domains[node]) if neighbors else ():
                        if not _has_enough_candidates(
                            [
                                domains[other] & host_adj[candidate]
                                for other in neighbors
                            ]
                        ):
                            domains[node] ^= 1 << candidate
        return domains

    def _place(
        self,
        domains: dict[int, int],
        adjacency: tuple[list[set[int]], ...],
        twins: list[int | None],
    ) -> bool:
        if not domains or not _has_enough_candidates(domains.values()):
            return not domains
        node = min(domains, key=lambda node: domains[node].bit_count())
        for candidate in _iter_set_bits(domains[node]):
            bit = 1 << candidate
            pruned = {
                other: mask & ~(2 * bit - 1 if twins[other] == node else bit)
                for other, mask in domains.items()
            }
            del pruned[node]
            for shape_adj, host_adj in zip(adjacency, self._neighbors):
                for other in shape_adj[node] & pruned.keys():
                    pruned[other] &= host_adj[candidate]
            if self._place(pruned, adjacency, twins):
                return True
        return False


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1


def _has_enough_candidates(domains: Iterable[int]) -> bool:
    """Check a cheap necessary condition for assigning a distinct host node to every shape node."""
    union_mask = 0
    for n_required, mask in enumerate(sorted(domains, key=int.bit_count), 1):
        union_mask |= mask
        if union_mask.bit_count() < n_required:
            return False
    return True
