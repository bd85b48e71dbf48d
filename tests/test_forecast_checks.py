"""Backtests, model choice, accuracy per city and driver effects, all with the fast linear option."""

import datetime as dt

import pytest
from demandcast.ml.evaluate import regression_metrics
from demandcast.ml.features import TARGET
from demandcast.ml.train import train_models
from demandcast.plans.enrichment import combined_table
from demandcast.session import new_run_folder
from demandcast.sources.files import materialize


@pytest.fixture(scope="module")
def combined(spark, small_tables):
    return materialize(spark, combined_table(spark, small_tables), f"{new_run_folder(spark, 'checks')}/combined")


@pytest.fixture(scope="module")
def trained(combined):
    return train_models(combined, ["ridge", "kernel"])


def test_models_share_their_rows(trained, combined):
    a, b = (r.metrics.first() for r in trained)
    assert (a.n_train, a.n_test) == (b.n_train, b.n_test) and a.n_train + a.n_test == combined.count()
    assert (a.model_type, b.model_type) == ("ridge", "kernel")


def test_groups_add_up_to_the_whole(trained):
    scored = trained[0].model.transform(trained[0].test)
    whole, groups = trained[0].metrics.first(), regression_metrics(scored, TARGET, keys=["Location", "Category"]).collect()
    assert sum(r.n_rows for r in groups) == whole.n_test
    for name in ("mae", "mse", "mape"):
        assert sum(r[name] * r.n_rows for r in groups) / whole.n_test == pytest.approx(whole[name])
