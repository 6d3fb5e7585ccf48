"""Tests that run jobs in an isolated, low-memory Spark session whose workers cannot import the library."""

import os
import subprocess
import sys
from pathlib import Path

import linegauge

SESSION_SETUP_SCRIPT = f"""
import sys
sys.path.insert(0, {str(Path(linegauge.__file__).parents[1])!r})
from linegauge.session import build_session
settings = {{"spark.master": "local[2]", "spark.driver.memory": "1500m", "spark.sql.shuffle.partitions": "2"}}
spark = build_session("bare-workers", settings | {{"spark.checkpoint.dir": sys.argv[1]}})
"""


def run_job_script(script: str, work_dir: str) -> str:
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", SESSION_SETUP_SCRIPT + script, work_dir]
    result = subprocess.run(
        command, cwd=work_dir, env=env, capture_output=True, text=True, timeout=600
    )
    assert result.returncode == 0, result.stderr[-3000:]
    return result.stdout.splitlines()[-1]


def test_task_code_and_broadcasts_are_serialized_to_workers(folder):
    script = f"""
from linegauge.llm import queries
tables = {os.environ["TEST_DATA_DIR"] + "/sf0.001"!r}
reports = queries.benchmark_overlap, queries.quality_scores, queries.secret_spans, queries.token_file_index
print({{len(report(spark, tables).collect()) for report in reports}} == {{queries.exact_copies(spark, tables).count()}})
"""
    assert run_job_script(script, folder) == "True"


def test_deduplicates_group_larger_than_available_heap(folder):
    script = """
from linegauge.llm.exact_copies import drop_exact_copies
copies = spark.range(2000).selectExpr("id AS doc_id", "repeat(concat('some text', id div 2000), 50000) AS text")
print(drop_exact_copies(copies).selectExpr("doc_id", "length(text)").toPandas().values.tolist())
"""
    assert run_job_script(script, folder) == "[[0, 500000]]"
