"""Where jobs keep checkpoints and run folders."""

from __future__ import annotations

import contextlib
import io

import pytest

from feedlens import session


def test_shared_dir_comes_from_the_session(spark):
    configured = spark.sparkContext.getCheckpointDir()
    assert configured and session.shared_dir(spark) == configured.rstrip("/")


def test_job_dirs_are_fresh_and_under_the_shared_dir(spark):
    a, b = session.job_dir(spark, "x"), session.job_dir(spark, "x")
    root = session.shared_dir(spark)
    assert a != b and a.startswith(f"{root}/feedlens/x/") and b.startswith(f"{root}/feedlens/x/")


def test_checkpointed_cuts_the_lineage(spark):
    df = spark.range(10).selectExpr("id * 2 AS v")
    cut = session.checkpointed(df)
    assert sorted(r.v for r in cut.collect()) == list(range(0, 20, 2))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        cut.explain(True)
    assert "Range (" not in out.getvalue() and "ExistingRDD" in out.getvalue()


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(Session())
