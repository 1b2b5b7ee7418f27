"""Tests for scoring rows directly from a model's node tables."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql.functions import col

from tabwright.kernels.tree_tables import NODE_DTYPE, SplitEvaluator, leaves, route_rows
from tabwright.models.model import BoostedModel, BoostingParams
from tabwright.models.training import fit_multiclass
from tests.support import physical_plan
from tests.test_boosting import ROLES, make_synthetic_df


def test_loaded_model_matches_mllib_margins_without_building_mllib_models(
    spark, tmp_path
):
    fit_multiclass(
        make_synthetic_df(spark), ROLES, "grade", BoostingParams(rounds=4)
    ).save(str(tmp_path / "model"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            GBTRegressionModel,
            "__init__",
            lambda *_: pytest.fail("An MLlib model was built."),
        )
        model = BoostedModel.load(spark, str(tmp_path / "model"))
        scored_df = model.with_margins(
            make_synthetic_df(spark, 1500, 1700), inputs="values"
        )
        assert (
            physical_plan(model.predict(make_synthetic_df(spark))).count("margins(")
            == 1
        )
    comparison_df = model.ensembles[2].transform(
        scored_df.withColumn("features", array_to_vector(col("values")))
    )
    np.testing.assert_allclose(
        *zip(*comparison_df.select(col("margins")[2], "prediction").collect()),
        atol=1e-12
    )


def test_repeated_split_is_cached_across_trees_and_yields_same_leaves():
    slots = np.random.default_rng(0).integers(0, 9, (2, 500)).astype(float)
    leaf = (-1, -1, -1, 0, 0, 0, 0)
    evaluator = SplitEvaluator(slots)
    nodes = np.array(
        [(0, 1, 2, 4.0, 0, 0, 0), (1, 3, 4, 0, 0, 0, 0), leaf, leaf, leaf], NODE_DTYPE
    )
    for codes in ([0], [1, 5], [2, 3, 8]):
        tree = (nodes, {1: np.array(codes)})
        np.testing.assert_array_equal(
            leaves(tree, evaluator), route_rows(tree, slots, np.zeros(500, np.uint8))
        )
    assert evaluator.at_most.cache_info().misses == 1
