"""Connected components of a distributed graph."""

from pyspark.sql import DataFrame

from barcast.llm.kernels.stars import contract_links
from barcast.llm.rows import coalesce_to_cores
from barcast.operators import keyed
from barcast.operators.frames import aggregate, project
from barcast.session import checkpoint


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its component, given edges from a `node` to a smaller `parent`.

    Each iteration attaches a node's other parents to its smallest parent, then applies pointer jumping to halve
    long chains. Edges are grouped only by child, so the children of a high-degree parent are never collected into
    one group. They are matched in a regular join, where adaptive query execution splits skewed partitions.

    Each iteration takes several shuffles regardless of graph size, so an edge list small enough to broadcast (at
    most 8 MB) is contracted in a single task instead.
    """
    edges = checkpoint(edges.select("node", "parent"))
    if coalesce_to_cores(edges).count() <= keyed.BROADCAST_KEY_LIMIT:
        return checkpoint(edges.coalesce(1).mapInArrow(contract_links, edges.schema))
    edges = _add_min_parent(project(edges, "node", "parent", moved="true"))
    while edges.filter("moved OR parent != lowest").count():
        reparented = project(
            edges,
            child="if(parent = lowest, node, parent)",
            moved="parent != lowest",
            node="lowest",
        )
        joined = reparented.join(
            project(edges.filter("parent = lowest"), "node", grandparent="lowest"),
            "node",
            "left",
        )
        moved_expr = "moved OR grandparent IS NOT NULL"
        edges = _add_min_parent(
            project(
                joined,
                parent="coalesce(grandparent, node)",
                node="child",
                moved=moved_expr,
            )
        )
    return edges.select("node", "parent")


def _add_min_parent(edges: DataFrame) -> DataFrame:
    distinct_edges = aggregate(edges, ["node", "parent"], moved="max(moved)")
    return checkpoint(
        project(distinct_edges, "*", lowest="min(parent) OVER (PARTITION BY node)")
    )
