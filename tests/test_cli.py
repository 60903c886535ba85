"""The command line over raw text files, end to end."""

import os
import subprocess
import sys

from tests import fixtures as fx


def _write(folder, rows):
    os.makedirs(folder)
    # Made-up corpus lines for the test.
    with open(os.path.join(folder, "part-0.txt"), "w", encoding="utf-8") as f:
        for _, labels, text in rows:
            f.write(f"{labels}\t{text}\n")
        f.write("# footer without a tab\n")


def test_cli_reports_accuracy(tmp_path):
    _write(tmp_path / "train", fx.TRAIN)
    _write(tmp_path / "test", fx.TEST)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    out = subprocess.run(
        [sys.executable, "-m", "topicnb.plans.cli", str(tmp_path / "train"), str(tmp_path / "test"),
         str(tmp_path / "out"), "2", "--format", "text"],
        capture_output=True, text=True, env=env, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "Percent correct: 3/4 = 75.0%" in out.stdout


def test_cli_fails_on_missing_input(tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    out = subprocess.run(
        [sys.executable, "-m", "topicnb.plans.cli", str(tmp_path / "nope"), str(tmp_path / "nope2"),
         str(tmp_path / "out"), "2", "--format", "text"],
        capture_output=True, text=True, env=env, timeout=600)
    assert out.returncode != 0
    assert not (tmp_path / "out" / "scores").exists()
