"""Paths are the longest column of a listing, so large jobs send them over the network as rarely as they can."""

from seqyard.operators import manifest, routing, sheets
from seqyard.sources.tables import Tables


def shuffles_of_paths(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange hashpartitioning(" in line and "path#" in line for line in plan.splitlines())


def test_analysis_sheets_shuffle_no_paths(spark, sf01):
    t = Tables(spark, sf01)
    selected = routing.select_projects(t.run_manifest, t.route_rules)
    assert shuffles_of_paths(sheets.analysis_sheet(t.fastq_listing, t.run_manifest, selected)) == 0


def test_renames_of_a_listing_without_repeats_shuffle_no_paths(spark, sf01):
    t = Tables(spark, sf01)
    listing = t.fastq_listing.distinct().localCheckpoint()
    moves = manifest.rename_plan(t.run_manifest, listing, repeats=False, collisions=manifest.catalog.name_collisions(listing, repeats=False))
    assert shuffles_of_paths(moves) == 0
    assert sorted(map(tuple, moves.collect())) == sorted(map(tuple, manifest.rename_plan(t.run_manifest, t.fastq_listing).collect()))
