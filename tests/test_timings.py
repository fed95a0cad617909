"""Timing samples and sectioned sheets on built inputs."""

import pytest
from sparktally.plans import common

GOLDEN = [169.55565, 171.948449, 175.88495, 176.452549, 176.627255, 177.136945, 177.241308, 178.28203,
          178.474027, 178.488957]


def _samples(spark, values, config="2"):
    return spark.createDataFrame([("s", "all", config, v) for v in values],
                                 "study string, scenario string, config string, seconds double")


SHEET = ["9.0", "Default", "500.0", "", "  540.0", "Configuration 2", "170.0", "Configuration 10", "100000000",
         "Configuration 2", "180.0"]


def _sheets(spark, lines, name="a.txt"):
    return spark.createDataFrame([(name, i + 1, s) for i, s in enumerate(lines)], "sheet string, line_no long, line string")


# The published timing table for the all-parameters scenario (config;tempo,
# seconds per run) and the means published beside it.
PUBLISHED_SAMPLES = """config;tempo
1;175.180593
1;177.205871
1;178.268757
1;173.570364
1;175.285582
1;179.003899
1;175.718593
1;179.199027
1;174.873234
1;177.656102
2;177.241308
2;171.948449
2;178.474027
2;178.488957
2;176.627255
2;176.452549
2;169.55565
2;177.136945
2;178.28203
2;175.88495
3;177.946332
3;177.445963
3;176.496368
3;179.242562
3;171.334451
3;178.187851
3;174.826248
3;173.87569
3;178.034131
3;174.109827
4;178.557471
4;177.076651
4;172.742588
4;177.349768
4;174.011262
4;175.932384
4;177.271035
4;175.588022
4;178.711679
4;178.137153
"""
PUBLISHED_MEANS = {"1": "176.5962022", "2": "176.00921", "3": "176.1499423", "4": "176.537801"}


def test_files_of_many_sheets_are_dealt_out(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "FILES_PER_TASK", 2)
    rows = spark.createDataFrame([(f"sheet{i}", label, float(i)) for i in range(20) for label in "ba"], "sheet string, label string, value double")
    common.write_csv_per_value(rows, "sheet", f"{tmp_path}/out", ["label"])
    files = sorted(tmp_path.glob("out/*/*.csv"))
    assert [file.parent.name for file in files] == sorted(f"sheet=sheet{i}" for i in range(20))
    assert len({file.name.split("-")[1] for file in files}) > 3
    assert all(file.read_text() == f"label,value\na,{i}.0\nb,{i}.0\n" for file in files for i in [int(file.parent.name[11:])])
