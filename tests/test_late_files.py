"""Files that reach a stream's folder with an old modification time are still read."""

import os
import time

import pyarrow.parquet as pq

from clickforge.streaming.jobs import impressions_stream_ingest


def test_a_late_part_is_ingested(spark, data_root, tmp_path):
    rows = pq.read_table(os.path.join(data_root, "odd", "ad_impressions.parquet"))
    half = rows.num_rows // 2
    pq.write_table(rows.slice(0, half), tmp_path / "ad_impressions-0.parquet")
    assert impressions_stream_ingest(spark, str(tmp_path)).count() == half
    late = tmp_path / "ad_impressions-1.parquet"
    pq.write_table(rows.slice(half), late)
    month_ago = time.time() - 30 * 86400
    os.utime(late, (month_ago, month_ago))
    assert impressions_stream_ingest(spark, str(tmp_path)).count() == rows.num_rows
