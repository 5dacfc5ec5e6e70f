import os
import subprocess
import sys

SCRIPT = """
from groundtime.session import build_session, materialize, work_root
spark = build_session("local[1]", 1)
first = work_root(spark)
assert materialize(spark.range(3), "numbers").count() == 3
print("folder", work_root(spark) == first and first.startswith({tmp!r}))
"""


def test_local_session_without_a_work_folder_makes_one(tmp_path):
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "TMPDIR": str(tmp_path)}
    run = subprocess.run([sys.executable, "-c", SCRIPT.format(tmp=str(tmp_path))], env=env, capture_output=True, text=True, timeout=120)
    assert "folder True" in run.stdout, run.stderr[-2000:]
