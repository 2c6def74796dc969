"""Name rules on generated names (odd shapes included) against the same rules written with Python's re."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from seqyard.operators import catalog

from .test_cases import listing

KEEP_LANE = ("PZRE", "P", "NZRE", "N")

token = st.text(alphabet="abzrXPNEtx0123456789-", min_size=0, max_size=5)
part = st.one_of(
    st.builds(lambda p, n: f"{p}_{n}", st.sampled_from(["zr5", "zr51", "ab", "Extra1", "Extra12", "x"]),
              st.one_of(st.integers(0, 120).map(str), st.sampled_from(KEEP_LANE + ("PA", "PL001", "q")), token)),
    token)
lane = st.sampled_from(["", "_S1_L001", "_S12_L002", "_S3_L010", "_S9", "_L001", "_S_L001"])
tail = st.sampled_from(["_R1_001", "_R2_001", "_R1", "_R2", "_R3_001", "_001", ""])
names = st.builds(lambda a, b, c, ext: f"{a}{b}{c}{ext}", part, lane, tail,
                  st.sampled_from([".fastq.gz", ".fastq.gz", ".gz", ".csv"]))


def expected(name: str):
    t = name.split("_")
    second = t[1] if len(t) > 1 else ""
    control = name.startswith("Extra")
    if control and second in KEEP_LANE:
        target = re.sub(r"_S\d+_(.*)_001", r"\1", name)
    else:
        target = re.sub(r"_S\d+_L00\d(.*)_001", r"\1", name)
    if control:
        tag = second.split("L0", 1)[0]
        project = re.sub(r"[0-9]+$", "", t[0]) + tag
    else:
        project = t[0]
    sample = name.split("_R", 1)[0]
    m = re.match(r".*_R([12])", name)
    return target, project, sample, int(m.group(1)) if m else None


@settings(max_examples=25, deadline=None)
@given(st.lists(names, min_size=1, max_size=40, unique=True))
def test_name_rules_match_python(spark, batch):
    keyed = catalog.with_file_keys(listing(spark, batch)).collect()
    got = {r.name: (r.target_name, r.project_id, r.sample_id, r.mate) for r in keyed}
    assert got == {n: expected(n) for n in batch}


well_formed = st.builds(
    lambda proj, num, s, lane, mate: f"{proj}_{num}_S{s}_L00{lane}_R{mate}_001.fastq.gz",
    st.sampled_from(["zr5", "zr51", "zr4242", "Extra1_PZRE", "Extra12_N", "Extra3_PA", "Extra2_P", "Extra7_NZRE"]),
    st.integers(1, 400), st.integers(1, 96), st.integers(1, 8), st.sampled_from([1, 2]))


@settings(max_examples=20, deadline=None)
@given(st.lists(well_formed, min_size=1, max_size=30, unique=True))
def test_renaming_is_idempotent_and_keeps_the_project(spark, batch):
    once = {r.name: (r.target_name, r.project_id) for r in catalog.with_file_keys(listing(spark, batch)).collect()}
    targets = sorted({t for t, _ in once.values()})
    twice = {r.name: (r.target_name, r.project_id) for r in catalog.with_file_keys(listing(spark, targets)).collect()}
    for name, (target, project) in once.items():
        assert twice[target] == (target, project)


def test_results_do_not_depend_on_partitioning(spark):
    import os
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    base = spark.read.parquet(f"{tables}/fastq_listing.parquet")
    results = []
    for parts in (1, 7, 23):
        ordered = catalog.order_samples(base.repartition(parts))
        results.append(sorted(map(tuple, ordered.collect())))
    assert results[0] == results[1] == results[2]
