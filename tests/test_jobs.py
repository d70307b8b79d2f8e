"""The pipeline: a run stopped part-way and resumed writes the same tables as a clean run."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.errors import AnalysisException

from compare import data_dir
from playlens.plans import jobs


def _tables(spark, root):
    out = {}
    for job, tables in jobs.JOB_TABLES.items():
        for folder, name in tables:
            if name in jobs.MODEL_TABLES:
                continue
            df = spark.read.parquet(os.path.join(root, folder, name))
            out[name] = sorted(map(str, df.collect()))
    return out


def test_resume_after_a_stop_gives_identical_tables(spark, scratch_dir, monkeypatch):
    folder = data_dir("sf0.001")
    clean_root = os.path.join(scratch_dir, uuid.uuid4().hex)
    counts = {r.table_name: r.records
              for r in jobs.run_all_jobs(spark, folder, root=clean_root, resume=False).collect()}

    stopped_root = os.path.join(scratch_dir, uuid.uuid4().hex)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    original = jobs.JOBS["trends_job"]
    monkeypatch.setitem(jobs.JOBS, "trends_job", stop)
    with pytest.raises(RuntimeError):
        jobs.run_all_jobs(spark, folder, root=stopped_root)
    monkeypatch.setitem(jobs.JOBS, "trends_job", original)
    resumed = {r.table_name: r.records
               for r in jobs.run_all_jobs(spark, folder, root=stopped_root).collect()}

    assert resumed == counts
    assert _tables(spark, stopped_root) == _tables(spark, clean_root)


def test_missing_input_folder_fails_loudly(spark, scratch_dir):
    with pytest.raises(AnalysisException):
        jobs.run_all_jobs(spark, os.path.join(scratch_dir, "no-such-folder"),
                          root=os.path.join(scratch_dir, uuid.uuid4().hex))


def test_command_line_runner_writes_the_pipeline(spark, scratch_dir, capsys):
    from playlens.__main__ import main

    root = os.path.join(scratch_dir, uuid.uuid4().hex)
    main(["--data", data_dir("sf0.001"), "--root", root])
    printed = capsys.readouterr().out
    assert "music_with_stats" in printed and "user_activity_input" in printed
    assert spark.read.parquet(os.path.join(root, "charts", "top_100_global")).count() > 0
