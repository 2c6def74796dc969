"""Judge URLs by rules with wildcards, all rules at once.

Every rule is a row of states, one for each character, and all rows lie side by side in the bits of a few
64-bit words.  Reading one character of a URL is a shift and two masks, whatever the number of rules:
states whose next character fits move on, and states at a wildcard also stay.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .work import table

STATE_BYTES = 1 << 23    # states of the URLs read at once

# Verdict, host and path start.  A rule holds for the host and all its subdomains.
SITES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

# Unwanted wherever no site rule fits: words in the host, and paths that lead to no text.
UNWANTED = ["*casino*", "*poker*", "*betting*", "*pills*", "*pharma-*", "*viagra*", "*porn*", "*xxx*", "*spam*", "*torrent*", "*warez*",
            "*/cart/*", "*/checkout/*", "*/login*", "*/wp-admin/*", "*/cgi-bin/*", "*/*.exe", "*/*.zip"]

# The same judgement in SQL, over a view named pages.
JUDGED_PAGES = r"""
WITH split AS (
  SELECT page_id, CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest FROM pages
), parts AS (
  SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM split
), rules(verdict, site, start) AS (
  VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), fits AS (
  SELECT page_id, max_by(site || start, length(site || start)) AS rule, max_by(verdict, length(site || start)) AS verdict
  FROM parts JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, start) GROUP BY page_id
)
SELECT page_id, host, path, rule, coalesce(verdict, CASE WHEN
  regexp_matches(host, 'casino|poker|betting|pills|pharma-|viagra|porn|xxx|spam|torrent|warez')
  OR regexp_matches(path, '^/(cart|checkout|wp-admin|cgi-bin)/|^/login|\.(exe|zip)$') THEN 'block' ELSE 'allow' END) AS verdict
FROM parts LEFT JOIN fits USING (page_id)
"""


class Automaton:
    """All rules as one machine.  A text fits a rule that covers it from its first to its last byte.

    ``*`` stands for any bytes.  Before the first slash of a rule it stays within the text's part up to
    its first slash, unless it ends the rule.
    """

    def __init__(self, rules: Sequence[str]):
        steps, ends, places = np.zeros((256, 0), dtype=bool), [], 0
        stay, stay_in_host, begin = [], [], []
        for rule in rules:
            parts = [p.encode() for p in rule.split("*")]
            literal = b"".join(parts)
            fits = np.zeros((256, len(literal) + 1), dtype=bool)    # the first state waits for the first byte
            fits[np.frombuffer(literal, dtype=np.uint8), np.arange(1, len(literal) + 1)] = True
            steps = np.hstack([steps, fits])
            stars, slash = np.cumsum([len(p) for p in parts[:-1]], dtype=int).tolist(), literal.find(b"/")
            for star in stars:
                last = star == len(literal)
                in_host = not last and (slash < 0 or star <= slash)
                (stay_in_host if in_host else stay).append(places + star)
            begin.append(places)
            places += len(literal) + 1
            ends.append(places - 1)
        words = -(-places // 64) or 1
        one = np.uint64(1)

        def packed(bits: np.ndarray) -> np.ndarray:
            return np.packbits(np.pad(bits, (0, words * 64 - len(bits))), bitorder="little").view("<u8")

        def mask(at: list[int]) -> np.ndarray:
            return packed(np.isin(np.arange(places), at))

        self.begin, self.ends, self.one = mask(begin), np.array(ends, dtype=int), one
        self.steps = np.stack([packed(row) for row in steps])
        self.stays = np.tile(mask(stay + stay_in_host), (256, 1))
        self.stays[ord("/")] = mask(stay)

    def fits(self, texts: Sequence[bytes]) -> np.ndarray:
        """For every text and rule, whether it fits."""
        sizes = np.array([len(t) for t in texts], dtype=int)
        order = np.argsort(-sizes, kind="stable")                   # texts still being read come first
        starts, data = (np.cumsum(sizes) - sizes)[order], np.frombuffer(b"".join(texts), dtype=np.uint8)
        left = len(texts) - np.searchsorted(np.sort(sizes), np.arange(int(sizes.max(initial=0))), side="right")
        states = np.tile(self.begin, (len(texts), 1))
        for i, n in enumerate(left.tolist()):
            byte, now = data[starts[:n] + i], states[:n]
            moved = now << self.one
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            states[:n] = (moved & self.steps[byte]) | (now & self.stays[byte])
        out = np.empty((len(texts), len(self.ends)), dtype=bool)
        out[order] = (states[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)) & self.one
        return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both are empty without a ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, upper.lower()), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, sites: Sequence[tuple[str, str, str]], unwanted: Sequence[str] = (), url: str = "url",
               keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to the ``keep`` columns.

    ``sites`` are verdicts for a host, its subdomains and all paths with a given start.  The longest that
    fits is the ``rule``.  Elsewhere ``rule`` is null, and a URL is blocked if it fits a rule of
    ``unwanted``, written with ``*`` for any characters.  A null URL or one without ``://`` has an empty
    host and path, which fit no site; so does an empty path.  Every row is judged, repeated ones too, and
    a URL of any length is read whole.  An empty table gives an empty result.
    """
    sites = sorted(sites, key=lambda s: (-len(s[1] + s[2]), s))
    rules = [f"*.{host}{start}*" for _, host, start in sites] + list(unwanted)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = Automaton(rules)
        names = np.array([h + p for _, h, p in sites] + [None], dtype=object)
        verdicts = np.array([v for v, _, _ in sites] + [None], dtype=object)
        rows = max(1, STATE_BYTES // (8 * len(automaton.begin)))
        for whole in batches:
            for at in range(0, len(whole), rows):
                batch = whole.iloc[at:at + rows]
                fits = automaton.fits([f".{h}{p}".encode() for h, p in zip(batch["host"], batch["path"])])
                own, other = fits[:, :len(sites)], fits[:, len(sites):].any(axis=1)
                first = np.where(own.any(axis=1), np.hstack([own, np.ones((len(own), 1), dtype=bool)]).argmax(axis=1), len(sites))
                yield batch.assign(rule=names[first], verdict=np.where(first < len(sites), verdicts[first], np.where(other, "block", "allow")))

    host, path = host_and_path(F.coalesce(F.col(url), F.lit("")))
    rows = pages.select(*keep, host.alias("host"), path.alias("path"))
    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInPandas(judge, f"{own}, rule string, verdict string")


def pages_by_url_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(spark.read.parquet(table(tables_dir, "pages")), SITES, UNWANTED)
