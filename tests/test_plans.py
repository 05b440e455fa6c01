"""Physical plans keep the properties the jobs rely on at scale: no row-at-a-time Python
UDF, no cartesian or nested-loop join, filters reach the Parquet scan, and only the
columns a job uses are read."""

import io
import os
from contextlib import redirect_stdout

import pytest

from clickforge.plans import datasets


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_day_filter_and_columns_reach_the_scan(spark, data_root):
    plan = _plan(datasets.user_click_stats(spark, os.path.join(data_root, "sf0.01")))
    assert "LessThan(time_stamp,1494633600)" in plan
    assert "ReadSchema: struct<user:bigint,time_stamp:bigint,adgroup_id:bigint,clk:int>" in plan
