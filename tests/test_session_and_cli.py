"""Working folders and the command-line runner."""

import os
import subprocess
import sys
import tempfile

from postlens import session


def test_job_folders_are_new_and_under_the_working_folder(spark):
    base = session.work_dir(spark)
    a, b = session.job_dir(spark, "x"), session.job_dir(spark, "x")
    assert a != b and a.startswith(base) and b.startswith(base)
    assert session.work_dir(spark) == base


def test_command_line_runner(data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "langs")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root}
    done = subprocess.run(
        [sys.executable, "-m", "postlens", "filter_language", os.path.join(data_dir, "sf0.001"), out],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))
