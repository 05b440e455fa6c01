"""Streaming jobs survive a restart: input arrives in parts, the job stops and resumes from its
checkpoint, and the final tables equal the batch results (no row lost or counted twice)."""

import os
import tempfile

import pyarrow.parquet as pq

from clickforge.plans import reference_sql
from clickforge.streaming import jobs
from comparison import bag, duck

SQL = reference_sql()


def _write_parts(src: str, dst: str, name: str, parts: range, n_parts: int = 3):
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    step = -(-table.num_rows // n_parts)
    for i in parts:
        pq.write_table(table.slice(i * step, step), os.path.join(dst, f"{name}_part{i}.parquet"))


def _odd(data_root):
    return os.path.join(data_root, "odd")


def _run_in_two_steps(spark, data_root, name, job, sql_name, other_tables=()):
    src = _odd(data_root)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in other_tables:
        pq.write_table(pq.read_table(os.path.join(src, f"{t}.parquet")), os.path.join(folder, f"{t}.parquet"))
    _write_parts(src, folder, name, range(0, 2))
    job(spark, folder).collect()
    _write_parts(src, folder, name, range(2, 3))
    job(spark, folder).collect()
    final = job(spark, folder)
    want = duck(src).execute(SQL[sql_name]).fetchall()
    assert bag(final.collect()) == bag(want)


def test_popularity_stream_restarts(spark, data_root):
    _run_in_two_steps(spark, data_root, "ad_impressions", jobs.popularity_stream_upsert, "popularity_refresh_job",
                      other_tables=("item_popularity",))


def test_impressions_stream_restarts(spark, data_root):
    _run_in_two_steps(spark, data_root, "ad_impressions", jobs.impressions_stream_ingest, "ingest_impressions")
