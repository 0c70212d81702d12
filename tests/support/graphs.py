"""In-memory connected components for small graphs."""


def connected_components(nodes, edges):
    """Return each connected component as a set of nodes, ignoring edges with a None endpoint."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if a is not None and b is not None and components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return list(
        {id(component): component for component in components.values()}.values()
    )
