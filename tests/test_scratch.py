"""What jobs store between steps lasts as long as their application."""

import os
import subprocess
import sys
import time

JOB = """
import sys
from footfall.session import build_session, stored
spark = build_session("local[1]", app="scratch")
assert stored(spark.range(5), "numbers").count() == 5
spark.range(3).write.parquet(sys.argv[1])
"""


def test_stored_tables_go_with_their_application(tmp_path):
    shared, out = tmp_path / "shared", tmp_path / "out"
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": f"--conf spark.checkpoint.dir={shared} pyspark-shell"}
    subprocess.run([sys.executable, "-c", JOB, str(out)], env=env, check=True, timeout=120)
    assert (out / "_SUCCESS").exists()
    for _ in range(100):  # the JVM ends a moment after Python
        left = [p for p in (shared / "footfall-runs").iterdir()]
        if not left:
            break
        time.sleep(0.2)
    assert not left
