"""Round trips and odd inputs for the readers and writers."""

from __future__ import annotations

import csv
import glob
import os
import shutil
import uuid

from pyspark.sql import functions as F
from pyspark.sql import types as T
from playlens.schemas import CATALOGUE_FIELDS
from playlens.sources.tables import read_table, write_table


def _fresh(base: str) -> str:
    path = os.path.join(base, uuid.uuid4().hex)
    os.makedirs(path)
    return path


HEADER = ",".join(CATALOGUE_FIELDS)
# Made-up catalogue lines with quoting and layout problems.
LINES = {
    "a.csv": ["﻿" + HEADER,
              'TR1,"Song, with comma",Artist,u,s,"rock, pop",Rock,2004,1000,0.5,0.5,1,-5,1,0,0,0,0,0,120,4',
              'TR2,"He said ""hi""",B,,,,,,,,,,,,,,,,,,',
              "TR3,short,line",
              "",
              "TR4,x,y,u,s,t,g,1999,1,0,0,0,0,0,0,0,0,0,0,0,4,EXTRA",
              'TR1,"Song, with comma",Artist,u,s,"rock, pop",Rock,2004,1000,0.5,0.5,1,-5,1,0,0,0,0,0,120,4'],
    "b.csv": [HEADER + "\r", "TR5,crlf,z,,,,,,,,,,,,,,,,,,4\r", "\r"],
}


def _python_parse(line: str) -> list:
    fields = next(csv.reader([line]))
    raw_fields = line.split(",")
    out = []
    for i in range(len(CATALOGUE_FIELDS)):
        if i >= len(fields):
            out.append(None)
        elif fields[i] == "" and i < len(raw_fields) and raw_fields[i] == "":
            out.append(None)
        else:
            out.append(fields[i])
    return out


TOTALS = T.StructType([T.StructField("user_id", T.StringType()),
                       T.StructField("track_id", T.StringType()),
                       T.StructField("total_playcount", T.LongType())])


def test_read_table_takes_extensionless_parts_and_skips_markers(spark, scratch_dir):
    path = os.path.join(_fresh(scratch_dir), "t")
    write_table(spark.range(10).withColumn("v", F.col("id") * 2), path)
    part = sorted(glob.glob(os.path.join(path, "part-*.parquet")))[0]
    shutil.copy(part, os.path.join(path, "part-copy-without-extension"))
    with open(os.path.join(path, "_SUCCESS"), "w"):
        pass
    n_part = spark.read.parquet(part).count()
    assert read_table(spark, path).count() == 10 + n_part
    # Deliberately unreadable file, made up for the test.
    with open(os.path.join(path, "part-broken"), "w") as fh:
        fh.write("not parquet")
    assert read_table(spark, path, skip_corrupt=True).count() == 10 + n_part


def test_save_recommender_round_trip(spark, scratch_dir):
    from pyspark.ml.recommendation import ALSModel

    from playlens.operators import recommender as rec

    ratings = spark.createDataFrame([(u, i, 1 + (u * i) % 5) for u in range(6) for i in range(5)],
                                    "user int, item int, rating int")
    model = rec.train_als(ratings, rank=2, max_iter=3)
    users = spark.createDataFrame([(0, "a")], "user_idx int, user_id string")
    tracks = spark.createDataFrame([(0, "t")], "track_idx int, track_id string")
    root = _fresh(scratch_dir)
    rec.save_recommender(model, users, tracks, root)
    rec.save_recommender(model, users, tracks, root)
    back = ALSModel.load(os.path.join(root, "model"))
    before = sorted(map(tuple, model.transform(ratings).select("user", "item", "prediction")
                        .collect()))
    after = sorted(map(tuple, back.transform(ratings).select("user", "item", "prediction")
                       .collect()))
    assert before == after
    assert spark.read.parquet(os.path.join(root, "user_mapping")).count() == 1
