"""The command line runs a job end to end in its own process."""

from __future__ import annotations

import os
import subprocess
import sys


def test_load_frames_from_the_command_line(small_tables, scratch_dir):
    frames = os.path.join(small_tables, "telemetry_frames.parquet")
    store, rejects = os.path.join(scratch_dir, "frames"), os.path.join(scratch_dir, "rejects")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo + os.pathsep + os.environ.get("PYTHONPATH", "")}
    done = subprocess.run(
        [sys.executable, "-m", "fleetpulse", "load-frames", "--frames", frames, "--format", "parquet",
         "--frames-store", store, "--rejects", rejects],
        capture_output=True, text=True, timeout=600, env=env, cwd=repo,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "frames stored:" in done.stdout
    assert os.path.isdir(store) and os.path.isdir(rejects)
