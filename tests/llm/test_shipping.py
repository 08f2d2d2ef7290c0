"""Text operators on executors that can't import this package."""

import os
import subprocess
import sys

import stratocast

# Runs from another folder, with the package on the driver's path alone.
PROGRAM = """
import sys
sys.path.insert(0, sys.argv[1])
from stratocast.llm import language, toxicity
from stratocast.session import local_session
spark = local_session(cores="2", partitions=2)
rows = spark.createDataFrame([("the cat sat on the mat", "en", 0), ("der hund und die katze", "de", 1)], "text string, lang string, toxic int")
found = language.identify(rows, language.train(rows)).collect()
assert sorted(r.language.language for r in found) == ["de", "en"]
assert toxicity.score(rows, toxicity.train(rows)).count() == 2
"""


def test_models_need_no_package_on_executors(tmp_path):
    root = os.path.dirname(os.path.dirname(stratocast.__file__))
    settings = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", PROGRAM, root], cwd=tmp_path, env=settings, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
