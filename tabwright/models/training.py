"""Train gradient-boosted trees with early stopping."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from queue import SimpleQueue
from threading import Lock
from typing import NamedTuple, Self

from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tabwright.concurrency import map_concurrently, run_concurrently
from tabwright.functions.metrics import RMSE, Metric
from tabwright.kernels.tree_tables import Tree
from tabwright.models.boosting import (
    BinnedRows,
    ValidationSet,
    grow_ensembles,
    should_monitor_validation,
)
from tabwright.models.inputs import InputEncoder
from tabwright.models.model import BoostedModel, BoostingParams, Task
from tabwright.models.trees import (
    confusion_by_round,
    count_leaf_rows,
    mean_loss_by_round,
    with_round_scores,
)
from tabwright.operators.columns import ColumnRoles
from tabwright.operators.evaluation import TIE_TOLERANCE, metric_by_round
from tabwright.operators.splits import holdout_parts, holdout_split
from tabwright.storage import checkpoint

# Every tree level is a Spark stage. Tasks are sized by feature value count (1-2 bytes each after binning): large
# enough to justify being scheduled thousands of times, and small enough to fit in executor memory.
_FEWEST_VALUES_PER_TASK = 1_000_000
_MAX_VALUES_PER_TASK = 16_000_000

# The first early stopping attempt assumes the best round occurs by the time the cumulative learning rate reaches this.
_FIRST_ALLOWANCE = 8.0
# A curve has plateaued once its relative improvement over a full patience window is below this.
_PLATEAU_TOLERANCE = 0.002
# Attempts grow by at least this factor, so evaluating all their curves costs at most three times the last one.
_MIN_GROWTH_FACTOR = 1.5
# With multiple partitions, a few rounds cost as much as evaluating a full curve, so cap the overshoot at this factor.
_FINE_GROWTH_FACTOR = 1.15


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows, encoded once and checkpointed to shared storage for reuse across fits.

    Training resumes from ``grown``, the trees of an earlier fit with the same hyperparameters. If ``watched``
    is set, the Spark task scores the validation rows after every round and stops as soon as patience is exhausted.
    """

    task: Task
    classes: list
    encoder: InputEncoder
    row_count: int
    rows: DataFrame
    validation: DataFrame | None
    grown: Sequence[list[Tree]] = field(default=(), repr=False, compare=False)
    watched: bool = False
    _watches: dict[tuple, RDD] = field(default_factory=dict, repr=False, compare=False)
    _binned: dict[int, BinnedRows] = field(
        default_factory=dict, repr=False, compare=False
    )
    _binning: Lock = field(default_factory=Lock, repr=False, compare=False)

    @classmethod
    def build(
        cls,
        train: DataFrame,
        roles: ColumnRoles,
        label: str,
        task: Task,
        validation: DataFrame | None = None,
        max_classes: int | None = None,
    ) -> Self:
        """Encode the data with an encoder fitted on the labelled rows of ``train``.

        Validation rows are only used to select the number of rounds. Sums and random sampling depend on the
        partitioning, so rows are repartitioned and sorted by row hash, with a partition count that depends only
        on the data. The same rows therefore produce the same trees on any cluster.
        """
        if label in roles.features:
            raise ValueError(f"The label {label!r} must not be a feature.")
        train = train.dropna(subset=[label])
        (row_count, classes), encoder = run_concurrently(
            train.sparkSession,
            lambda: _inspect_labels(train, label, task, max_classes),
            lambda: InputEncoder.fit(train, roles),
        )
        num_tasks = get_num_tasks(row_count * len(encoder.slots))

        def prepare_train() -> DataFrame:
            encoded_df = _encode(
                train.withColumn("_place", expr("xxhash64(*)")),
                encoder,
                label,
                "_place",
            )
            return checkpoint(
                encoded_df.repartition(num_tasks, "_place")
                .sortWithinPartitions("_place")
                .drop("_place")
            )

        def prepare_validation() -> DataFrame | None:
            if validation is None:
                return None
            encoded_df = checkpoint(_encode(validation, encoder, label))
            count = encoded_df.count()
            if not count:
                raise ValueError(f"No validation row has a value for {label!r}.")
            return encoded_df.coalesce(
                max(num_tasks, get_num_tasks(count * len(encoder.slots)))
            )

        return cls(
            task,
            classes,
            encoder,
            row_count,
            *run_concurrently(train.sparkSession, prepare_train, prepare_validation),
        )

    def only(self, features: Sequence[str]) -> Self | None:
        """Select a subset of the features without re-encoding. Return None if the subset needs fewer partitions."""
        encoder = self.encoder.only(features)
        slots = self.encoder.slots
        if get_num_tasks(self.row_count * len(encoder.slots)) != get_num_tasks(
            self.row_count * len(slots)
        ):
            return None
        vector = expr(
            f"array({', '.join(f'features[{slots.index(slot)}]' for slot in encoder.slots)})"
        )
        train_df = self.rows.withColumn("features", vector)
        validation_df = (
            None
            if self.validation is None
            else self.validation.withColumn("features", vector)
        )
        return type(self)(
            self.task, self.classes, encoder, self.row_count, train_df, validation_df
        )

    @property
    def positives(self) -> list[int | None]:
        """Each ensemble's positive class, as encoded by ``numbered``; ``None`` for regression."""
        return {
            Task.REGRESSION: [None],
            Task.BINARY: [1],
            Task.MULTICLASS: list(range(len(self.classes))),
        }[self.task]

    @property
    def is_spread(self) -> bool:
        """Whether the training rows span multiple partitions, so that trees are grown across Spark stages."""
        return self.rows.rdd.getNumPartitions() > 1

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Cast labels to double. A multiclass label becomes its class index, or -1 if unseen in training."""
        label = col("label")
        if self.task is Task.MULTICLASS:
            label = coalesce(
                *(when(label == value, i) for i, value in enumerate(self.classes)),
                lit(-1),
            )
        return rows.withColumn("label", label.cast("double"))

    def binned(self, max_bins: int) -> BinnedRows:
        """Return the binned training rows, cached across fits.

        ``max_bins`` is raised to at least the highest categorical cardinality, then capped at the row count.
        A categorical feature with more codes than there are rows is treated as ordinal.
        """
        cardinalities = [slot.codes for slot in self.encoder.slots]
        max_bins = min(max([max_bins, *filter(None, cardinalities)]), self.row_count)
        with self._binning:
            if max_bins not in self._binned:
                usable_cardinalities = [
                    count if count and count <= self.row_count else None
                    for count in cardinalities
                ]
                self._binned[max_bins] = BinnedRows.build(
                    self.numbered(self.rows),
                    self.row_count,
                    usable_cardinalities,
                    max_bins,
                )
            return self._binned[max_bins]

    @property
    def is_watchable(self) -> bool:
        """Whether early stopping can run inside a single Spark task and would save rounds by doing so."""
        is_single_partition = (
            not self.is_spread and self.validation.rdd.getNumPartitions() == 1
        )
        return (
            self.task is Task.REGRESSION
            and is_single_partition
            and should_monitor_validation(self.row_count)
        )

    def watch(self, params: BoostingParams) -> ValidationSet:
        """The validation rows in the bins of a fit, shared by all fits with those bins."""
        binned = self.binned(params.max_bins)
        with self._binning:
            if (cache_key := (binned.blocks, self.validation)) not in self._watches:
                self._watches[cache_key] = binned.like(self.numbered(self.validation))
            return ValidationSet(self._watches[cache_key], params.patience)


def get_num_tasks(values: int) -> int:
    """Return the number of Spark tasks for a training set with the given number of feature values.

    Every tree level runs an all-to-all shuffle. Scaling the task count with the square root of the input size keeps
    the number of shuffle blocks from growing faster than the input, until tasks reach their maximum size.
    """
    return max(
        math.isqrt(values // _FEWEST_VALUES_PER_TASK),
        math.ceil(values / _MAX_VALUES_PER_TASK),
    )


class EarlyStoppingResult(NamedTuple):
    """The best and stopping rounds of a curve. ``final`` is false if the curve ended before patience was exhausted."""

    best_round: int
    stop_round: int
    final: bool


def find_early_stop(
    curve: Sequence[float | None], patience: int | None, maximize: bool = False
) -> EarlyStoppingResult:
    """Find the best round (the earliest on ties), stopping after ``patience`` rounds without improvement."""
    best_round, loss_threshold = 0, math.inf
    for round_idx, score in enumerate(curve):
        loss = math.inf if score is None else -score if maximize else score
        if loss < loss_threshold:
            best_round = round_idx
            loss_threshold = loss - TIE_TOLERANCE * abs(loss)
        if patience is not None and round_idx - best_round >= patience:
            return EarlyStoppingResult(best_round, round_idx, True)
    return EarlyStoppingResult(best_round, len(curve) - 1, False)


def compute_learning_curve(
    model: BoostedModel, df: DataFrame, label: str, metric: Metric = RMSE
) -> list[float | None]:
    """Compute the metric on the labelled rows of ``df`` after each boosting round, in a single pass."""
    return _metric_curve(model, _encode(df, model.encoder, label), metric)


def training_rmse(model: BoostedModel, dataset: TrainingSet) -> float:
    """Compute a regressor's training RMSE, reusing the already encoded rows."""
    return _metric_curve(model, dataset.rows, RMSE)[-1]


def fit_with_early_stopping(
    dataset: TrainingSet,
    params: BoostingParams,
    metric: Metric | None = None,
    likely_best: int | None = None,
) -> tuple[BoostedModel, EarlyStoppingResult]:
    """Train until patience is exhausted or the round limit is reached, keeping all trees up to that round.

    Validation runs after each multi-round attempt. If the score may still improve, training resumes up to a
    round count estimated from the learning curve. The result is the same as validating after every round.
    The score is ``metric``, which defaults to the training loss function. ``likely_best`` is an estimate of the
    best round, e.g. from a similar fit; it sizes the first attempt and never changes the result.
    """
    state = _FitState(dataset, params, metric, likely_best)
    while state.outcome is None:
        state.judge(*_fit_rounds(state.data, params, state.rounds))
    return state.outcome


def fit_many_with_early_stopping(
    dataset: TrainingSet, param_sets: Sequence[BoostingParams]
) -> list[tuple[BoostedModel, EarlyStoppingResult]]:
    """Fit each parameter set as in ``fit_with_early_stopping``. With multiple partitions, the fits share Spark stages."""
    states = [_FitState(dataset, params) for params in param_sets]

    def evaluate(state: _FitState) -> None:
        ensembles = [growth.trees for growth in growths[state]]
        state.judge(_build_model(dataset, state.params, ensembles), ensembles)

    while pending := [state for state in states if state.outcome is None]:
        growths = {
            state: dataset.binned(state.params.max_bins).growths(
                state.params, dataset.positives, state.data.grown, state.rounds
            )
            for state in pending
        }
        grow_ensembles(
            [growth for fit_growths in growths.values() for growth in fit_growths]
        )
        map_concurrently(dataset.rows.sparkSession, evaluate, pending)
    return [state.outcome for state in states]


class _FitState:
    """Early stopping state between attempts: the next target for ``rounds`` and, once finished, the ``outcome``."""

    def __init__(
        self,
        dataset: TrainingSet,
        params: BoostingParams,
        metric: Metric | None = None,
        likely_best: int | None = None,
    ):
        if dataset.validation is None:
            raise ValueError("Choosing the number of rounds needs validation rows.")
        expected_best = likely_best or math.ceil(
            _FIRST_ALLOWANCE / params.learning_rate
        )
        self.data = dataset
        self.params = params
        self.metric = metric
        self.rounds = (
            min(params.rounds, params.patience + expected_best)
            if params.patience
            else params.rounds
        )
        if params.patience and metric in (None, RMSE) and dataset.is_watchable:
            self.data = replace(dataset, watched=True)
            self.rounds = params.rounds
        self.outcome: tuple[BoostedModel, EarlyStoppingResult] | None = None

    def judge(
        self, model: BoostedModel, grown: list[list[Tree]]
    ) -> EarlyStoppingResult:
        """Score an attempt on the validation rows, and end the fit or size its next attempt."""
        dataset = self.data
        maximize = self.metric is not None and self.metric.maximize
        if self.metric is None and dataset.task is not Task.REGRESSION:
            curve = mean_loss_by_round(
                dataset.numbered(dataset.validation), model.tables, dataset.positives
            )
        else:
            curve = _metric_curve(model, dataset.validation, self.metric or RMSE)
        early_stop = find_early_stop(curve, self.params.patience, maximize)
        if early_stop.final or len(curve) == self.params.rounds:
            rounds_kept = early_stop.stop_round + 1
            self.outcome = (
                replace(model.truncated(rounds_kept), curve=curve[:rounds_kept]),
                early_stop,
            )
        else:
            self.data, self.rounds = replace(dataset, grown=grown), _plan_next_rounds(
                dataset, self.params, curve, maximize
            )
        return early_stop


def _plan_next_rounds(
    dataset: TrainingSet,
    params: BoostingParams,
    curve: Sequence[float | None],
    maximize: bool,
) -> int:
    """Return the total number of rounds to reach before the next validation."""
    if dataset.is_spread:
        min_rounds = (
            find_early_stop(curve, None, maximize).best_round + 1 + params.patience
        )
        return min(
            params.rounds, max(min_rounds, math.ceil(_FINE_GROWTH_FACTOR * len(curve)))
        )
    target_rounds = estimate_retry_rounds(
        curve,
        params.patience,
        maximize,
        _estimate_extrapolation_factor(dataset.row_count, params),
    )
    # Stopping just short of the limit saves little, and an underestimate would cost another full curve evaluation.
    return (
        params.rounds
        if _MIN_GROWTH_FACTOR * target_rounds > params.rounds
        else target_rounds
    )


def estimate_retry_rounds(
    curve: Sequence[float | None],
    patience: int,
    maximize: bool = False,
    extrapolation_factor: float = 1.0,
) -> int:
    """Estimate the total rounds for the next attempt, given a curve that ended before patience was exhausted.

    Improvement per round decays roughly as the inverse square of the round number, so the last third of the curve
    predicts where it plateaus. The fit is expected to keep improving for ``extrapolation_factor`` times as long.
    """
    window = max(1, len(curve) // 3)
    prev_best, curr_best = (
        curve[find_early_stop(prefix, None, maximize).best_round]
        for prefix in (curve[:-window], curve)
    )
    improvement_rate = (
        abs(curr_best - prev_best) / max(abs(curr_best), abs(prev_best)) / window
        if curr_best and prev_best
        else 0
    )
    plateau_round = len(curve) * math.sqrt(
        improvement_rate * patience / _PLATEAU_TOLERANCE
    )
    likely_best = max(
        find_early_stop(curve, None, maximize).best_round + 1,
        extrapolation_factor * min(plateau_round, 4 * len(curve)),
    )
    return math.ceil(max(likely_best + patience, _MIN_GROWTH_FACTOR * len(curve)))


def _estimate_extrapolation_factor(row_count: int, params: BoostingParams) -> float:
    """Estimate how long a fit keeps improving, as a multiple of the round at which its curve plateaus.

    A round helps while its gain exceeds the loss from fitting noise. That loss grows with the learning rate and leaf
    count and shrinks with the row count, so large datasets benefit from gains that noise would mask in small ones.
    """
    noise = params.learning_rate * 2 ** (params.max_depth - 1) / row_count
    return max(1.0, math.sqrt(_PLATEAU_TOLERANCE / params.patience / noise))


def fit(
    dataset: TrainingSet,
    params: BoostingParams,
    metric: Metric | None = None,
    likely_best: int | None = None,
) -> BoostedModel:
    """Fit a model. If the data has validation rows, it keeps the trees up to their best round only."""
    if dataset.validation is None and params.patience is None:
        model = _fit_rounds(dataset, params, params.rounds)[0]
    else:
        model, early_stop = fit_with_early_stopping(
            dataset, params, metric, likely_best
        )
        model = model.truncated(early_stop.best_round + 1)
    if params.subsample == 1:
        return model
    return replace(
        model,
        leaf_rows=[
            count_leaf_rows(dataset.numbered(dataset.rows), trees)
            for trees in model.tables
        ],
    )


def fit_all_rows(
    df: DataFrame,
    id_column: str,
    roles: ColumnRoles,
    label: str,
    task: Task,
    params: BoostingParams,
) -> BoostedModel:
    """Fit on all labelled rows. If patience is set, early stopping on a 20% holdout selects the number of rounds.

    The best holdout round never decreases, so the full fit tracks it concurrently instead of waiting for the result.
    """
    labelled_df = df.dropna(subset=[label])
    rounds_queue = SimpleQueue()
    if not params.patience:
        return fit(TrainingSet.build(labelled_df, roles, label, task), params)

    def tune_rounds() -> int:
        try:
            train_df, holdout_df = holdout_parts(
                holdout_split(labelled_df, id_column, seed=params.seed)
            )
            if train_df.isEmpty():
                return 0
            state = _FitState(
                TrainingSet.build(train_df, roles, label, task, holdout_df), params
            )
            while state.outcome is None:
                rounds_queue.put(
                    state.judge(
                        *_fit_rounds(state.data, params, state.rounds)
                    ).best_round
                    + 1
                )
            return state.outcome[0].rounds_fitted
        finally:
            rounds_queue.put(None)

    def fit_full_model() -> BoostedModel:
        # Default to one round: a single-row dataset goes entirely to the holdout, and one tree is enough to fit it.
        dataset = TrainingSet.build(labelled_df, roles, label, task)
        rounds = 1
        for rounds in iter(rounds_queue.get, None):
            dataset = replace(
                dataset,
                grown=dataset.binned(params.max_bins).grow(
                    params, dataset.positives, dataset.grown, rounds
                ),
            )
        return fit(dataset, replace(params, rounds=rounds, patience=None))

    tuning_rounds, model = run_concurrently(
        df.sparkSession, tune_rounds, fit_full_model
    )
    return replace(model, rounds_fitted=tuning_rounds + model.rounds_fitted)


def fit_regressor(
    train: DataFrame,
    roles: ColumnRoles,
    label: str,
    params: BoostingParams,
    validation: DataFrame | None = None,
) -> BoostedModel:
    """Fit a regressor with squared-error loss."""
    return fit(
        TrainingSet.build(train, roles, label, Task.REGRESSION, validation), params
    )


def fit_binary(
    train: DataFrame,
    roles: ColumnRoles,
    label: str,
    params: BoostingParams,
    validation: DataFrame | None = None,
    metric: Metric | None = None,
) -> BoostedModel:
    """Fit a binary classifier with logistic loss. Labels must be 0 or 1."""
    return fit(
        TrainingSet.build(train, roles, label, Task.BINARY, validation), params, metric
    )


def fit_multiclass(
    train: DataFrame,
    roles: ColumnRoles,
    label: str,
    params: BoostingParams,
    validation: DataFrame | None = None,
    max_classes: int | None = None,
) -> BoostedModel:
    """Fit one-vs-rest ensembles in parallel with logistic loss. Predictions use the original label values.

    Each class needs its own ensemble, so ``max_classes`` can guard against using an ID column as the label.
    """
    return fit(
        TrainingSet.build(
            train, roles, label, Task.MULTICLASS, validation, max_classes
        ),
        params,
    )


def _encode(df: DataFrame, encoder: InputEncoder, label: str, *keep: str) -> DataFrame:
    encoded_df = encoder.with_values(df.dropna(subset=[label]), "_values")
    return encoded_df.select(
        col("_values").alias("features"), col(label).alias("label"), *keep
    )


def _inspect_labels(
    train: DataFrame, label: str, task: Task, max_classes: int | None
) -> tuple[int, list]:
    """Validate the labels and return the row count and, for a multiclass task, the sorted classes."""
    class_limit = 2 if task is Task.BINARY else max_classes
    if task is Task.REGRESSION:
        counts = {None: train.count()}
    else:
        counts_df = train.groupBy(label).count()
        counts = dict(
            counts_df.collect()
            if class_limit is None
            else counts_df.head(class_limit + 1)
        )
    if not sum(counts.values()):
        raise ValueError(f"No row has a value for {label!r} to learn from.")
    if task is Task.BINARY and not set(counts) <= {0, 1}:
        raise ValueError(f"The label {label!r} must be 0 or 1.")
    if class_limit is not None and len(counts) > class_limit:
        raise ValueError(f"The label {label!r} has more than {class_limit} classes.")
    return sum(counts.values()), sorted(counts) if task is Task.MULTICLASS else []


def _fit_rounds(
    dataset: TrainingSet, params: BoostingParams, rounds: int
) -> tuple[BoostedModel, list[list[Tree]]]:
    """Train to ``rounds`` rounds (possibly fewer if ``watched``) and return the model and the trees to resume from."""
    validation_set = dataset.watch(params) if dataset.watched else None
    ensembles = dataset.binned(params.max_bins).grow(
        params, dataset.positives, dataset.grown, rounds, validation_set
    )
    return _build_model(dataset, params, ensembles), ensembles


def _build_model(
    dataset: TrainingSet, params: BoostingParams, grown: Sequence[list[Tree]]
) -> BoostedModel:
    spark = dataset.rows.sparkSession
    binned = dataset.binned(params.max_bins)
    tables = [binned.with_thresholds(trees) for trees in grown]
    return BoostedModel(
        spark,
        dataset.task,
        dataset.encoder,
        tables,
        params,
        dataset.classes,
        rounds_fitted=len(grown[0]),
    )


def _metric_curve(
    model: BoostedModel, rows: DataFrame, metric: Metric
) -> list[float | None]:
    if model.task is Task.MULTICLASS:
        raise ValueError(
            "A metric needs exactly one margin per label, and a multiclass model has one per class."
        )
    numeric_df = rows.withColumn("label", col("label").cast("double"))
    if metric is RMSE:
        return [
            math.sqrt(loss)
            for loss in mean_loss_by_round(numeric_df, model.tables, [None])
        ]
    if metric.of_counts:
        return [
            metric.of_counts(*counts)
            for counts in confusion_by_round(numeric_df, model.tables[0])
        ]
    scored_df = with_round_scores(rows, model.tables[0])
    metric_values = dict(
        metric_by_round(scored_df, [], "label", "round_scores", metric).collect()
    )
    return [metric_values.get(round_idx) for round_idx in range(model.rounds)]
