"""The command-line runner."""

import os
import subprocess
import sys

from georisk.__main__ import main
from georisk.plans.catalog import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_run_writes_the_result(tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "summary")
    env = dict(os.environ, PYTHONPATH=os.pathsep.join(p for p in [repo, os.environ.get("PYTHONPATH", "")] if p))
    done = subprocess.run([sys.executable, "-m", "georisk", "run", "grid_summary", data, out, "--format", "json",
                           "--master", "local[2]"], env=env, cwd=str(tmp_path), capture_output=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    written = [f for f in os.listdir(out) if f.endswith(".json")]
    assert written and '"total_cells"' in open(os.path.join(out, written[0])).read()
