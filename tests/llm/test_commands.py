"""Tests for the CLI on empty tables and for serializing task code to executors."""

import subprocess
import sys

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql.types import StructType

from tests.llm.corpus import DOCUMENTS_SCHEMA, VECTORS_SCHEMA
from tests.support import create_arrow_table
from tillstar.llm.__main__ import JOBS, main
from tillstar.llm.license_templates import TEMPLATES
from tillstar.llm.licenses import LicenseScanner

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": VECTORS_SCHEMA,
}


@pytest.mark.parametrize("job", [*JOBS, "shards"])
def test_empty_tables_produce_empty_output(spark, tmp_path, job):
    for table_name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(StructType.fromDDL(schema), []),
            tmp_path / f"{table_name}.parquet",
        )
    main([job, f"--data={tmp_path}", f"--output={tmp_path}/result"])
    assert (
        spark.read.parquet(f"{tmp_path}/result{'/index' * (job == 'shards')}").count()
        == 0
    )


def test_pickled_task_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(LicenseScanner(TEMPLATES, 0.8).scan)
    script = "import pickle, sys; sys.modules['tillstar'] = None; print(pickle.load(sys.stdin.buffer)([b'no notice']))"
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_task,
        capture_output=True,
        cwd=tmp_path,
        check=True,
    )
    assert result.stdout.strip() == b"[[]]"
