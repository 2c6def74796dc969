"""Text files as numbered lines: the shape the returned-sheet checks take.

``read_lines`` lists the given folders on executors (``objects.scan_folders``,
which keeps empty files and names starting with '_' or '.'), then each task
reads its files' bytes and numbers their lines from 1.  Lines are split on
line feeds only: a carriage return before the line feed stays on the line,
as does a byte-order mark on line 1, and the checks report both.  A final
line feed ends the last line rather than starting an empty one.  An empty
file gives one empty line 1, so its missing header is reported instead of
the file vanishing.  Bytes that are not UTF-8 become U+FFFD, which the label
rules then flag.  Cells holding quoted line breaks are split like any other
line.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .objects import scan_folders
from .paths import filesystem

LINES_SCHEMA = "sheet_path string, line_no long, line string"


def split_lines(data: bytes) -> list[str]:
    text = data.decode("utf-8", errors="replace")
    if text.endswith("\n"):
        text = text[:-1]
    return text.split("\n")


def read_lines(spark: SparkSession, folders: str | Sequence[str], suffix: str = ".csv") -> DataFrame:
    """(sheet_path, line_no, line) of every file ending ``suffix`` below ``folders``."""
    roots = [folders] if isinstance(folders, str) else list(folders)
    files = scan_folders(spark, roots).filter(F.col("name").endswith(suffix)).select("path").repartition("path")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for path in b["path"]:
                fs, p = filesystem(path)
                with fs.open_input_stream(p, compression=None) as r:
                    data = r.read()
                out.extend((path, i + 1, line) for i, line in enumerate(split_lines(data)))
            yield pd.DataFrame(out, columns=["sheet_path", "line_no", "line"])

    return files.mapInPandas(read, LINES_SCHEMA)

