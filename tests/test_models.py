"""Learned models beat a constant guess on rows held out of training."""

from meterline.plans import models
from meterline.plans.trips import both_services
from tests.conftest import data_dir


def _trips(spark):
    base = data_dir("sf0.01")
    return both_services(spark.read.parquet(f"{base}/green_trips.parquet"),
                         spark.read.parquet(f"{base}/yellow_trips.parquet"), models.MODEL_COLUMNS)


def test_tip_model_beats_constant_on_held_out_rows(spark):
    test = {r.split: r for r in models.tip_amount_model(_trips(spark)).collect()}["test"]
    assert test.rows > 100 and test.rmse < test.baseline_rmse


def test_duration_model_beats_constant_on_held_out_rows(spark):
    test = {r.split: r for r in models.trip_duration_model(_trips(spark)).collect()}["test"]
    assert test.rows > 100 and test.rmse < 0.8 * test.baseline_rmse and test.r2 > 0.3
