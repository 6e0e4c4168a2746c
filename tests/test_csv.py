"""Delivered CSV files: line numbering, parsing and pairing rules."""

import os

from dichot.sources import csv_lines


def _raw(spark, lines):
    return spark.createDataFrame(lines, "file_path string, line_no long, text string")


def test_line_numbers_survive_small_splits(spark, scratch):
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    with open(os.path.join(folder, "a-features.csv"), "w") as fh:
        fh.write("".join(f"{i},{i * 2}\n" for i in range(1, 5001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = csv_lines.read_raw_lines(spark, folder).toPandas()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 5000
    assert (lines.text.str.split(",").str[0].astype(int) == lines.line_no).all()


def test_parsing_rules(spark):
    # Made-up delivered lines covering the dirty cases.
    raw = _raw(spark, [
        ("s-features.csv", 1, "1.5, -2e3 ,+.5\r"),
        ("s-features.csv", 2, "NaN,1,2"),
        ("s-features.csv", 3, "1,−2,3"),
        ("s-features.csv", 4, "a,b,c"),
        ("s-features.csv", 5, "1,2"),
        ("s-features.csv", 6, "1,inf,3"),
        ("s-labels.csv", 1, " 1 \r"),
        ("s-labels.csv", 2, "0"),
        ("s-labels.csv", 3, "1.0"),
        ("s-labels.csv", 4, "yes"),
        ("s-labels.csv", 5, "1"),
        ("s-labels.csv", 6, "1"),
    ])
    f = {r["line_no"]: r for r in csv_lines.read_features(raw).collect()}
    assert f[1]["values"] == [1.5, -2000.0, 0.5] and f[1]["valid"]
    assert f[2]["values"][0] is None and not f[2]["valid"]
    assert f[3]["values"][1] is None and not f[3]["valid"]
    assert not f[4]["valid"] and f[5]["n_fields"] == 2 and not f[6]["valid"]
    lab = {r["line_no"]: r["label"] for r in csv_lines.read_labels(raw).collect()}
    assert lab == {1: 1, 2: 0, 3: None, 4: None, 5: 1, 6: 1}
    kept = {r["line_no"] for r in csv_lines.ingest_csv_pairs(raw).collect()}
    assert kept == {1}


def test_pairs_rejected_whole(spark):
    raw = _raw(spark, [
        ("ok-features.csv", 1, "1,2"), ("ok-features.csv", 2, "3,4"), ("ok-features.csv", 3, ""),
        ("ok-labels.csv", 1, "0"), ("ok-labels.csv", 2, "1"),
        ("short-features.csv", 1, "1,2"), ("short-features.csv", 2, "3,4"), ("short-labels.csv", 1, "0"),
        ("alone-features.csv", 1, "1,2"),
    ])
    report = {r["stem"]: r for r in csv_lines.raw_file_report(raw).collect()}
    assert report["ok"]["status"] == "accepted" and report["ok"]["n_kept"] == 2 and report["ok"]["n_feature_lines"] == 2
    assert report["short"]["status"] == "count_mismatch" and report["short"]["n_kept"] == 0
    assert report["alone"]["status"] == "missing_file" and report["alone"]["n_label_lines"] is None
