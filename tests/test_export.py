"""Checked exports and stored staging views."""

import os

import pytest
from meterline.plans import staging
from meterline.sources.raw import read_trips
from tests.compare import assert_same_rows
from tests.conftest import data_dir

RULES = {"size": ("n", "n > 5"), "name": ("name", "name IS NULL")}


@pytest.mark.parametrize("service", ["green", "yellow"])
def test_stored_view_is_the_staging_model_and_follows_its_table(spark, scratch_dir, service):
    raw = read_trips(spark, data_dir("odd"), service)
    raw.limit(0).write.option("path", os.path.join(scratch_dir, service)).saveAsTable(f"raw_{service}")
    view = f"staged_{service}_case"
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT 1 AS old")
    staging.staged_view(spark, f"raw_{service}", service, view)
    raw.write.mode("append").saveAsTable(f"raw_{service}")
    seen, model = spark.newSession().table(view), staging.stage_trips(raw, service)
    assert [(f.name, f.dataType) for f in seen.schema.fields] == [(f.name, f.dataType) for f in model.schema.fields]
    assert_same_rows([tuple(r) for r in seen.collect()], [tuple(r) for r in model.collect()])
