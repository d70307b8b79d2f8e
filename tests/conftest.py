"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import os
import tempfile

import pytest

from playlens.session import ROOT_CONF, build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="playlens-test-")
    session = build_session(master="local[4]", shuffle_partitions=8,
                            extra_conf={ROOT_CONF: os.path.join(scratch, "out")})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="playlens-test-io-")
