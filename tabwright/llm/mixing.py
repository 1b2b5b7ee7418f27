"""Sample a corpus to target mixture weights with hierarchical token budgets, using built-in Spark functions.

Documents are grouped into a hierarchy, for example by domain, language and source. The token budget is allocated
top-down, with each node splitting its budget among its children by weight. A child that cannot fill its share is
capped at its capacity and the shortfall is redistributed to its siblings. Only the shortfall that the siblings
cannot cover is redistributed to their parent's siblings.

Each leaf then samples its documents in a new seeded order every epoch until its budget is reached. The cutoff is
computed from token counts per hash range, so even very large leaves never need a full sort.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    asc,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    from_json,
    greatest,
    lag,
    least,
    lit,
    map_from_arrays,
    posexplode,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from tabwright.functions.base import ColumnLike
from tabwright.functions.randomness import DEFAULT_SEED
from tabwright.llm.texts import text_or_empty
from tabwright.operators.joins import fits_broadcast, join_lookup
from tabwright.storage import checkpoint

_DOCUMENTS_PER_RANGE = 256


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column that assigns documents to branches, and each branch's relative weight.

    NULL is treated as its own branch. It uses ``default_weight``, as do unlisted branches. A weight of 0 excludes a
    branch, even when its siblings cannot fill the budget.
    """

    branch: ColumnLike
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (*self.weights.values(), self.default_weight)
        ):
            raise ValueError("Weights must be finite and not negative.")

    def weight_of(self, name: Column) -> Column:
        """Look up a branch's weight, falling back to ``default_weight``."""
        names = lit(list(self.weights))
        weights = lit([float(weight) for weight in self.weights.values()])
        configured_weight = try_element_at(
            map_from_arrays(names, weights).cast("map<string, double>"), name
        )
        return coalesce(configured_weight, lit(float(self.default_weight)))


@dataclass(frozen=True)
class Mixture:
    """Hierarchical sampling weights and a token budget.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count. Each document is
    sampled at most ``max_epochs`` times, so the output is under budget if the total capacity is too small. Tokens are
    counted as whitespace-separated words, unless ``tokens`` names a column of precomputed counts.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 2
    tokens: str | None = None
    seed: int = DEFAULT_SEED


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per sampled document and ``epoch``, with ``n_tokens`` and ``tokens_taken``.

    The two counts differ only for the document at a leaf's cutoff, so ``tokens_taken`` sums to the budget. Rows with
    the same ``doc_id`` and ``text`` share a sampling key and are sampled together. If they fall on the cutoff, the
    remaining budget is split equally among them, rounded up.

    Documents without tokens, such as NULL or empty texts, are never sampled, and long documents are counted in full.
    IDs and branches may be NULL. Input columns are preserved unless they share a name with the three added columns.
    Empty input returns an empty result.
    """
    measured_docs = _measure_documents(docs, mixture)
    doc_sizes = checkpoint(measured_docs.drop("row"))
    budgets = _allocate_leaf_budgets(doc_sizes, mixture)
    with_cutoffs = join_lookup(
        measured_docs,
        _find_sampling_cutoffs(doc_sizes, budgets, mixture.seed),
        ["leaf"],
        "inner",
    )

    sampling_key = _sampling_key(mixture.seed)
    tokens = col("n_tokens")
    epoch = col("epoch")
    in_partial_epoch = coalesce(sampling_key <= col("last_draw"), lit(False))
    num_epochs = when(
        tokens > 0, col("full_epochs") + in_partial_epoch.cast("int")
    ).cast("int")
    exploded = with_cutoffs.select(
        "*", posexplode(array_repeat(lit(True), num_epochs)).alias("epoch", "taken")
    )
    is_cutoff = (epoch == col("full_epochs")) & (sampling_key == col("last_draw"))
    tokens_taken = when(is_cutoff, least("last_tokens", tokens)).otherwise(tokens)
    row = (
        col("row").withField("epoch", epoch.cast("long")).withField("n_tokens", tokens)
    )
    return exploded.select(
        row.withField("tokens_taken", tokens_taken).alias("row")
    ).select("row.*")


def leaf_budgets(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the allocation ``mix_sources`` uses: each leaf's ``path``, ``documents``, ``tokens`` and ``budget``."""
    return _allocate_leaf_budgets(_measure_documents(docs, mixture), mixture).select(
        "path", "documents", "tokens", "budget"
    )


def _measure_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    word_count = regexp_count(text_or_empty(), lit(r"\S+"))
    token_count = (
        word_count if mixture.tokens is None else greatest(mixture.tokens, lit(0))
    )
    return docs.select(
        to_json(
            array(*(coalesce(level.branch).cast("string") for level in mixture.levels))
        ).alias("leaf"),
        token_count.cast("long").alias("n_tokens"),
        xxhash64("doc_id", "text").alias("identity"),
        struct("*").alias("row"),
    )


def _allocate_leaf_budgets(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    leaves = doc_sizes.groupBy("leaf").agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )
    leaves = checkpoint(leaves.withColumn("path", from_json("leaf", "array<string>")))
    weights = [
        level.weight_of(col("path")[depth])
        for depth, level in enumerate(mixture.levels)
    ]
    capacity = when(
        array_min(array(*weights)) > 0, col("tokens") * mixture.max_epochs
    ).otherwise(0)
    # No level has more nodes than there are leaves, so one broadcast size check covers all the joins.
    can_broadcast = fits_broadcast(leaves)

    total_budget = (
        F.sum("tokens") * mixture.corpus_share
        if mixture.total_tokens is None
        else lit(mixture.total_tokens)
    )
    budgets = leaves.groupBy(_node_key(0).alias("node")).agg(
        F.round(total_budget).cast("long").alias("budget")
    )
    for depth, weight in enumerate(weights):
        by_node = leaves.groupBy(
            _node_key(depth).alias("parent"),
            _node_key(depth + 1).alias("node"),
            weight.alias("weight"),
        )
        children = by_node.agg(F.sum(capacity).alias("capacity")).filter(
            col("capacity") > 0
        )
        parents = budgets.withColumnRenamed("node", "parent")
        budgets = _allocate_sibling_budgets(
            join_lookup(children, parents, ["parent"], "inner", can_broadcast)
        )
    allocated = join_lookup(
        leaves.withColumn("node", col("leaf")),
        checkpoint(budgets),
        ["node"],
        "left",
        can_broadcast,
    )
    return allocated.fillna({"budget": 0})


def _node_key(depth: int) -> Column:
    return to_json(F.slice("path", 1, depth))


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` among its children by weight, in whole tokens and capped at their capacities.

    Uses water-filling: sort the children by capacity / weight and, for each one, compute a candidate rate (remaining
    budget / remaining weight) assuming all preceding children are at capacity. The true rate is the largest candidate.
    """
    capacity = col("capacity")
    weight = col("weight")
    budget = col("budget")
    sibling_window = Window.partitionBy("parent")
    asc_window, desc_window = (
        sibling_window.orderBy(
            direction(capacity / weight), direction("node")
        ).rowsBetween(Window.unboundedPreceding, 0)
        for direction in (asc, desc)
    )
    remaining_budget = budget - (F.sum(capacity).over(asc_window) - capacity)
    with_rate = children.withColumn(
        "rate", remaining_budget / F.sum(weight).over(desc_window)
    )
    with_share = with_rate.withColumn(
        "share", least(capacity, weight * F.max("rate").over(sibling_window))
    )
    # Round the running total rather than each share, so that the child budgets sum to the parent's.
    with_total = with_share.withColumn(
        "reached", F.round(F.sum("share").over(asc_window)).cast("long")
    )
    previous_total = lag("reached", 1, 0).over(
        sibling_window.orderBy(capacity / weight, "node")
    )
    return with_total.select(
        "node", least(capacity, col("reached") - previous_total).alias("budget")
    )


def _sampling_key(seed: int) -> Column:
    """Return a seeded sort key in [0, 2 ** 63) that orders documents in their leaf's final, partial epoch."""
    return shiftrightunsigned(xxhash64(lit(seed), "full_epochs", "identity"), 1)


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return ``full_epochs`` per leaf with a budget, plus ``last_draw`` and ``last_tokens`` for any partial epoch."""
    num_ranges = ceil(least(col("documents") / _DOCUMENTS_PER_RANGE, sqrt("documents")))
    active_leaves = budgets.filter(col("budget") > 0).select(
        "leaf",
        expr("budget div tokens").alias("full_epochs"),
        (col("budget") % col("tokens")).alias("needed"),
        num_ranges.alias("ranges"),
    )
    active_leaves = checkpoint(active_leaves)
    keyed_docs = join_lookup(doc_sizes, active_leaves, ["leaf"], "inner").withColumn(
        "draw", _sampling_key(seed)
    )
    keyed_docs = keyed_docs.withColumn(
        "range", floor(col("draw") / 2.0**63 * col("ranges"))
    )

    cutoff_ranges = checkpoint(
        _find_budget_crossing(keyed_docs, "range").select("leaf", "range", "needed")
    )
    cutoff_keys = _find_budget_crossing(
        join_lookup(
            keyed_docs.drop("needed"), cutoff_ranges, ["leaf", "range"], "inner"
        ),
        "draw",
    )
    tokens_per_doc = ceil(col("needed") / col("documents"))
    cutoffs = cutoff_keys.select(
        "leaf", col("draw").alias("last_draw"), tokens_per_doc.alias("last_tokens")
    )
    return checkpoint(
        active_leaves.select("leaf", "full_epochs").join(cutoffs, "leaf", "left")
    )


def _find_budget_crossing(keyed_docs: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value where each leaf's cumulative tokens reach ``needed``, and the budget left for it."""
    aggregates = F.sum("n_tokens").alias("tokens"), count("*").alias("documents")
    totals = keyed_docs.groupBy("leaf", "needed", order_col).agg(*aggregates)
    prior_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - col("tokens")
    return totals.withColumn("needed", col("needed") - prior_tokens).filter(
        col("needed").between(1, col("tokens"))
    )
