"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the node with the smallest hash among itself and its neighbours.
The graph shrinks by a constant factor regardless of its shape, so even long chains converge in a
logarithmic number of iterations, and no component is ever collected into a single task.
"""

from pyspark.sql import DataFrame

from salesmart.functions.expressions import aggregate
from salesmart.operators.skew import skew_join
from salesmart.session import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of edges ``a``-``b`` with its ``component`` (min node) and ``size``."""
    edges_df = materialize(
        edges_df.where("a <> b").select("a", "b").distinct(), "edges"
    )
    merge_dfs = [_find_merge_targets(edges_df, seed=0)]
    while not (
        edges_df := materialize(_contract_edges(edges_df, merge_dfs[-1]), "edges")
    ).isEmpty():
        merge_dfs.append(_find_merge_targets(edges_df, seed=len(merge_dfs)))

    roots_df = merge_dfs.pop()
    for merge_df in reversed(merge_dfs):
        root_lookup_df = roots_df.selectExpr("node AS target", "target AS root")
        resolved_df = skew_join(merge_df, root_lookup_df, ["target"], "left")
        roots_df = materialize(
            resolved_df.selectExpr("node", "coalesce(root, target) target"), "roots"
        )
    components_df = aggregate(
        roots_df, ["target"], component="min(node)", size="count(*)"
    )
    return skew_join(roots_df, components_df, ["target"], "left").drop("target")


def _find_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    def rank_expr(node_col: str) -> str:
        return f"struct(xxhash64({seed}, {node_col}), {node_col})"

    candidates_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node",
        f"if({rank_expr('a')} < {rank_expr('b')}, a, b) AS candidate",
    )
    targets_df = aggregate(
        candidates_df, ["node"], target=f"min_by(candidate, {rank_expr('candidate')})"
    )
    return materialize(targets_df, "merges")


def _contract_edges(edges_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        mapping_df = targets_df.selectExpr(
            f"node AS {endpoint}", f"target AS new_{endpoint}"
        )
        edges_df = skew_join(edges_df, mapping_df, [endpoint], "inner")
    contracted_df = edges_df.where("new_a <> new_b")
    return contracted_df.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
