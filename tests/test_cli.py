"""The command-line runner writes a job's result and never replaces an existing folder."""

from __future__ import annotations

import os
import subprocess
import sys

import pyarrow.parquet as pq

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args: str) -> subprocess.CompletedProcess:
    env = dict(os.environ, PYTHONPATH=REPO)
    return subprocess.run([sys.executable, "-m", "cohortkit", *args], cwd=REPO, env=env,
                          capture_output=True, text=True, timeout=600)


def test_cli_writes_once_and_refuses_an_existing_folder(data_root, scratch):
    folder = f"{data_root}/sf0.001"
    out = os.path.join(scratch, "bands")
    first = _run("age_band", folder, "--out", out)
    assert first.returncode == 0, first.stderr[-2000:]
    written = pq.read_table(out)
    assert written.column_names == ["person_id", "age", "age_range"]
    assert written.num_rows == pq.read_table(f"{folder}/person.parquet").num_rows
    second = _run("age_band", folder, "--out", out)
    assert second.returncode != 0
    assert pq.read_table(out).num_rows == written.num_rows
