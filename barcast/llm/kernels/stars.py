"""Connected components of a graph whose edges fit in a single task's memory."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each `node` to the smallest node in its component (`parent`), omitting self-loops."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["parent"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, len(edges))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    parents = nodes[roots]
    yield pa.record_batch(
        {"node": nodes[parents < nodes], "parent": parents[parents < nodes]}
    )
