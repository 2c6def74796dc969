"""Turnaround of runs and whereabouts of samples, on rows made up for the test."""

from datetime import datetime

from seqyard.operators import reports


def at(hour: int) -> datetime:
    return datetime(2025, 1, 1, hour)


def test_turnaround_keeps_runs_without_delivery_and_may_be_negative(spark):
    arrivals = spark.createDataFrame([("a", at(1)), ("a", at(3)), ("b", at(5)), ("c", at(1))], "run_id string, event_time timestamp")
    results = spark.createDataFrame([("a", at(4)), ("a", None), ("b", at(3)), ("c", None), ("d", at(1))],
                                    "run_id string, finished_at timestamp")
    got = {r.run_id: r.hours for r in reports.run_turnaround(arrivals, results).collect()}
    assert got == {"a": 1.0, "b": -2.0, "c": None}


def test_sample_tracker_follows_the_last_run(spark):
    names = [("r1", "zr1_7_R1.fastq.gz"), ("r2", "zr1_7_R1.fastq.gz"), ("r2", "zr1_7_R2.fastq.gz"), ("r2", "zr1_7_R2.fastq.gz")]
    listing = spark.createDataFrame([(f"/seq/{r}/fastq/{n}", r, n) for r, n in names], "path string, run_id string, name string")
    merges = spark.createDataFrame([("zr1_7_R1.fastq.gz", None), ("zr1_7_R1.fastq.gz", None), ("zr1_7_R2.fastq.gz", "bad"),
                                    ("ZR1_7_R1.fastq.gz", None)], "filename string, errors string")
    results = spark.createDataFrame([("r2", "/x/zr1_7_R1.fastq.gz", True, at(2)), ("r2", "/y/zr1_7_R1.fastq.gz", True, at(4)),
                                     ("r2", "/x/zr1_7_R2.fastq.gz", False, at(5)), ("r1", "/x/zr1_7_R2.fastq.gz", True, at(6))],
                                    "run_id string, src string, ok boolean, finished_at timestamp")
    rows = [tuple(r) for r in reports.sample_tracker(listing, merges, results).collect()]
    assert rows == [("zr1", 7, 2, "r2", 2, 2, 1, at(4))]
