"""Numbers of ids stay as they are when deliveries arrive."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir, duckdb_result
from playlens.operators.cleaning_sql import GROWN_ID_DICTIONARIES
from playlens.plans import recommender, streams
from playlens.plans.layers import Layers


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_the_reference_sql(spark, scale):
    got = streams.grow_id_dictionaries(spark, data_dir(scale))
    assert_same_rows(got.toPandas(), duckdb_result(data_dir(scale), GROWN_ID_DICTIONARIES))
    users = {r.user_id for r in recommender.index_ids(spark, data_dir(scale)).collect()}
    assert users == {r.id for r in got.where("kind = 'user'").collect()}


def test_numbers_never_change(spark, scratch_dir):
    history = Layers(spark, data_dir("odd")).listening_history()
    files = [r.src_file for r in history.groupBy("src_file").agg(F.min("loaded_at").alias("at")).orderBy("at", "src_file").collect()]
    base = os.path.join(scratch_dir, uuid.uuid4().hex)
    earlier: set = set()
    for n in (1, 2, 2, len(files)):
        folder = os.path.join(base, f"first-{uuid.uuid4().hex}")
        history.where(F.col("src_file").isin(files[:n])).write.parquet(os.path.join(folder, "listening_history.parquet"))
        rows = set(map(tuple, streams.grow_id_dictionaries(spark, folder, os.path.join(base, "kept")).collect()))
        assert earlier <= rows
        earlier = rows
    assert earlier == set(map(tuple, streams.grow_id_dictionaries(spark, data_dir("odd")).collect()))
