"""Sequencing file-name rules as column expressions.

A raw sample file is ``<project>_<num>_S<i>_L00<lane>_R<mate>_001.fastq.gz``.
Renaming removes the instrument fields; in-house controls keep their lane.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col, token

SAMPLE_SUFFIX = ".fastq.gz"
CONTROL_PREFIX = "Extra"
# Control tags whose files keep their lane when renamed.
KEEP_LANE_TAGS = ["PZRE", "P", "NZRE", "N"]
# Renaming patterns: the keep-lane rule and the drop-lane rule; group 1 is kept.
KEEP_LANE_PATTERN = r"_S\d+_(.*)_001"
DROP_LANE_PATTERN = r"_S\d+_L00\d(.*)_001"
# Intake folder of demultiplexed reads inside a run folder.
INTAKE_FOLDER_PATTERN = r"/Analysis/([0-9]+)/Data/BCLConvert/fastq/[^/]*$"
TMP_FOLDER = "/Analysis/tmp/"
MARKER_NAME = "CopyComplete.txt"


def not_undetermined(name: Column | str) -> Column:
    return ~F.lower(col(name)).startswith("undetermined")


def is_sample_file(name: Column | str, path: Column | str | None = None,
                   suffix: str = SAMPLE_SUFFIX) -> Column:
    """A sample read file: right suffix, not undetermined, and (given a path) not a tmp leftover."""
    cond = col(name).endswith(suffix) & not_undetermined(name)
    if path is not None:
        cond = cond & ~col(path).contains(TMP_FOLDER)
    return cond


def is_control(name: Column | str) -> Column:
    return col(name).startswith(CONTROL_PREFIX)


def control_tag(name: Column | str) -> Column:
    """Second name token cut before its first 'L0' (the lane of an already renamed control)."""
    return F.substring_index(token(name, 2), "L0", 1)


def project_id(name: Column | str) -> Column:
    """Samples: first token.  Controls: first token without trailing digits, then the tag."""
    n = col(name)
    ctrl_project = F.concat(F.regexp_replace(token(n, 1), r"[0-9]+$", ""), control_tag(n))
    return F.when(is_control(n), ctrl_project).otherwise(token(n, 1))


def sample_id(name: Column | str) -> Column:
    """Text before the first '_R'."""
    return F.substring_index(col(name), "_R", 1)


def sample_num(name: Column | str) -> Column:
    t2 = token(name, 2)
    return F.when(~is_control(name) & t2.rlike(r"^[0-9]+$"), t2.try_cast("bigint"))


def mate(name: Column | str) -> Column:
    m = F.regexp_extract(col(name), r".*_R([12])", 1)
    return F.when(m != "", m.cast("int"))


def lane(name: Column | str) -> Column:
    m = F.regexp_extract(col(name), r"_L([0-9]{3})_", 1)
    return F.when(m != "", m.cast("int"))


def keeps_lane(name: Column | str) -> Column:
    return is_control(name) & token(name, 2).isin(KEEP_LANE_TAGS)


def keep_lane_name(name: Column | str) -> Column:
    return F.regexp_replace(col(name), KEEP_LANE_PATTERN, "$1")


def drop_lane_name(name: Column | str) -> Column:
    return F.regexp_replace(col(name), DROP_LANE_PATTERN, "$1")


def canonical_name(name: Column | str) -> Column:
    return F.when(keeps_lane(name), keep_lane_name(name)).otherwise(drop_lane_name(name))


def already_renamed(name: Column | str) -> Column:
    """For counting: a file is already renamed when either rule leaves it unchanged."""
    n = col(name)
    return (keep_lane_name(n) == n) | (drop_lane_name(n) == n)


def demux(path: Column | str) -> Column:
    m = F.regexp_extract(col(path), INTAKE_FOLDER_PATTERN, 1)
    return F.when(m != "", m)


def in_intake_folder(path: Column | str) -> Column:
    return col(path).rlike(INTAKE_FOLDER_PATTERN)


def is_marker(path: Column | str) -> Column:
    return col(path).endswith("/" + MARKER_NAME)
