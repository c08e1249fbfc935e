"""Brute-force reference implementations used to verify the operators."""

from collections.abc import Hashable, Iterable


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> list[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    unique_components = {
        id(component): component for component in component_by_node.values()
    }
    return [frozenset(component) for component in unique_components.values()]


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def slugify(name: str | None) -> str:
    return "-".join((name or "").split()).lower()
