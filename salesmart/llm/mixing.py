"""Sample a corpus to target mixture weights using hierarchical token budgets.

Documents are grouped into the leaves of a tree, such as domain > language > source. Each node
splits its budget among its children by weight. Budget that a child cannot fill is redistributed to
its siblings first, and only moves to the parent's siblings once all of those are exhausted. Each
leaf then samples its documents until its budget is met, with a new seeded shuffle for every epoch.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from salesmart.functions.expressions import aggregate, listed, literal, with_columns
from salesmart.llm.corpus import TEXT_EXPR, WORD_PATTERN, pack_row, unpack_row
from salesmart.operators.skew import skew_join
from salesmart.session import materialize

WORD_COUNT = f"regexp_count({TEXT_EXPR}, {literal(WORD_PATTERN)})"

# Weights are fixed-point with six decimal places, so shares use exact integer arithmetic.
_WEIGHT_UNITS = 1_000_000
# A leaf's sampling cutoff is refined using the top 10, top 20, then all bits of the random key.
_HISTOGRAM_SHIFTS = (54, 44, 0)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree: a SQL expression for a document's branch, and branch weights.

    Weights are normalized over the siblings present in the data. Branches with weight 0 are
    excluded, and null or unlisted branches use ``default_weight``.
    """

    branch: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if min([self.default_weight, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")

    def weight_of(self, name: str) -> str:
        """Return a SQL expression for the weight of the branch that ``name`` evaluates to."""
        weight_exprs = (
            f"if({name} = {literal(branch)}, {round(weight * _WEIGHT_UNITS)}L, NULL)"
            for branch, weight in self.weights.items()
        )
        default_expr = f"{round(self.default_weight * _WEIGHT_UNITS)}L"
        return f"coalesce({listed([*weight_exprs, default_expr])})"


def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    tokens: str = WORD_COUNT,
) -> DataFrame:
    """Sample the mixture, returning each row once per zero-based ``epoch`` in which it is selected.

    The total budget is ``budget`` tokens if given, otherwise ``budget_share`` of the corpus, capped
    at what ``max_epochs`` passes can supply. Documents are never split, so a leaf includes the
    whole document that reaches its budget. Besides ``epoch``, the output adds ``leaf`` (the
    slash-separated branch path), ``leaf_budget``, ``n_tokens`` and ``draw`` (the sort key within
    the epoch), overwriting any existing columns with those names.

    Null is treated as a regular branch. Documents with no tokens are never selected. Duplicate rows
    each count towards the budget and are selected together. The result does not depend on the input
    partitioning.
    """
    return unpack_row(
        _sample_rows_by_epoch(
            docs, levels, budget, budget_share, max_epochs, seed, tokens
        ),
        leaf="array_join(path, '/', '')",
        leaf_budget="budget",
        epoch="pos",
        n_tokens="tokens",
        draw="xxhash64(identity, CAST(pos AS bigint))",
    )


def filter_to_mixture(
    docs: DataFrame, levels: Sequence[MixtureLevel], budget_share: float, seed: int = 0
) -> DataFrame:
    """Return the rows that ``mix_sources`` selects with ``max_epochs=1``, without added columns."""
    return unpack_row(
        _sample_rows_by_epoch(docs, levels, None, budget_share, 1, seed, WORD_COUNT)
    )


def compute_leaf_budgets(
    leaves: DataFrame, levels: Sequence[MixtureLevel], budget: int, max_epochs: int
) -> DataFrame:
    """Compute the ``budget`` of each ``path`` whose token ``supply`` and weights are positive."""
    weight_exprs = [
        level.weight_of(f"path[{depth}]") for depth, level in enumerate(levels)
    ]
    eligible_leaves = leaves.where(
        " AND ".join(f"{expr} > 0" for expr in ["supply", *weight_exprs])
    )
    budgets = None
    for depth, weight_expr in enumerate(weight_exprs):
        nodes = with_columns(eligible_leaves, path=f"slice(path, 1, {depth + 1})")
        nodes = aggregate(nodes, ["path"], capacity=f"sum(supply) * {max_epochs}")
        nodes = with_columns(
            nodes, parent=f"slice(path, 1, {depth})", weight=weight_expr
        )
        if budgets is None:
            nodes = with_columns(nodes, pool=f"{budget}L")
        else:
            nodes = nodes.join(
                budgets.selectExpr("path AS parent", "budget AS pool"), "parent"
            )
        budgets = _allocate_sibling_budgets(nodes)
    return budgets


def _sample_rows_by_epoch(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | None,
    budget_share: float,
    max_epochs: int,
    seed: int,
    tokens: str,
) -> DataFrame:
    """Return each sampled ``row`` once per epoch ``pos``. Planning shuffles only document sizes."""
    if not levels or max_epochs < 1 or min(budget or 0, budget_share) < 0:
        raise ValueError(
            "a mixture needs a level, an epoch and a budget that is not negative"
        )
    packed_rows = pack_row(
        docs,
        path=f"array({listed(f'CAST({level.branch} AS string)' for level in levels)})",
        tokens=f"greatest(CAST({tokens} AS bigint), 0)",
        identity=f"xxhash64({seed}, doc_id, text)",
    )
    doc_sizes = materialize(packed_rows.drop("row"), "sizes")
    leaves = materialize(aggregate(doc_sizes, ["path"], supply="sum(tokens)"), "leaves")
    if budget is None:
        budget = round(
            budget_share * leaves.selectExpr("coalesce(sum(supply), 0)").first()[0]
        )
    budgets = compute_leaf_budgets(leaves, levels, budget, max_epochs).join(
        leaves, "path"
    )
    budgets = materialize(with_columns(budgets, epochs="budget DIV supply"), "budgets")
    plan = materialize(
        budgets.join(_find_sampling_cutoffs(doc_sizes, budgets), "path", "left"), "plan"
    )

    rows_with_plan = skew_join(
        packed_rows, plan, ["path"], "inner", spread_by=["identity"]
    )
    repeat_count = (
        "CAST(epochs AS int) + if(xxhash64(identity, epochs) <= last_draw, 1, 0)"
    )
    return rows_with_plan.selectExpr(
        "*", f"posexplode(array_repeat(0, if(tokens > 0, {repeat_count}, 0)))"
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate each parent's budget among its children by water-filling.

    Nodes saturate in order of capacity / weight, and the others split the remainder by weight.
    Shares are differences of rounded running totals, so they sum to the pool exactly.
    """
    sibling_window = "PARTITION BY parent"
    running_window = f"{sibling_window} ORDER BY capacity / weight, path"
    nodes = with_columns(
        nodes,
        pool_left=f"pool - sum(capacity) OVER ({running_window}) + capacity",
        weight_left=f"sum(weight) OVER ({sibling_window}) - sum(weight) OVER ({running_window}) + weight",
    )
    is_full = f"{_to_decimal('capacity')} * weight_left <= {_to_decimal('pool_left')} * weight"
    nodes = with_columns(
        with_columns(nodes, is_full=is_full),
        rest=_to_decimal(
            f"pool - sum(if(is_full, capacity, 0)) OVER ({sibling_window})"
        ),
        open_weight=f"sum(if(is_full, 0, weight)) OVER ({sibling_window})",
        upto=f"sum(if(is_full, 0, weight)) OVER ({running_window})",
    )
    share_expr = "rest * upto DIV open_weight - rest * (upto - weight) DIV open_weight"
    return nodes.selectExpr("path", f"if(is_full, capacity, {share_expr}) AS budget")


def _find_sampling_cutoffs(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each leaf with a partial epoch, find the random key at which its budget is met.

    Each pass builds a histogram of the keys and narrows the search to the bucket containing the
    cutoff. This avoids sorting a leaf's documents, however much of the corpus it holds.
    """
    cutoffs = budgets.selectExpr(
        "path", "epochs", "budget % supply AS needed", "0L AS last_draw"
    )
    cutoffs = cutoffs.where("needed > 0")
    bucket_filter = "true"
    for shift in _HISTOGRAM_SHIFTS:
        bucket_expr = f"shiftright(xxhash64(identity, epochs), {shift})"
        candidates = skew_join(
            doc_sizes, cutoffs, ["path"], "inner", bucket_filter, spread_by=["identity"]
        )
        histogram = aggregate(
            with_columns(candidates, last_draw=bucket_expr),
            ["path", "epochs", "needed", "last_draw"],
            tokens="sum(tokens)",
        )
        preceding_tokens = (
            "sum(tokens) OVER (PARTITION BY path ORDER BY last_draw) - tokens"
        )
        cutoffs = with_columns(histogram, needed=f"needed - ({preceding_tokens})")
        cutoffs = materialize(
            cutoffs.where("needed BETWEEN 1 AND tokens").drop("tokens"), "ends"
        )
        bucket_filter = f"{bucket_expr} = last_draw"
    return cutoffs.select("path", "last_draw")


def _to_decimal(expr: str) -> str:
    return f"CAST({expr} AS decimal(18, 0))"
