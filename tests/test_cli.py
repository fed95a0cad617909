"""The command-line entry point runs any job and writes its result."""

import os

from sparktally.__main__ import main


def test_main_writes_the_result(spark, data_root, tmp_path):
    out = str(tmp_path / "top_ips")
    main(["top_ips", os.path.join(data_root, "sf0.001"), "--output", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 10 and sorted(r["rank"] for r in rows) == list(range(1, 11))
