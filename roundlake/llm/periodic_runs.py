"""Periodic stretches of words: passages that repeat themselves back to back, as looping generators write them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlake.llm.recompression import Grammar
from roundlake.llm.words import text_chunks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLOCK = 1 << 16  # grid points are listed for so many text positions at a time

RUNS_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def grid(block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a period and one of its multiples ``at``, by ``reach`` = at + 2 * period within the block."""
    begin, end = block * BLOCK, (block + 1) * BLOCK
    periods = np.arange(1, (end + 1) // 2)
    first = np.maximum(2, -(-begin // periods))
    counts = np.maximum(0, (end - 1) // periods - first + 1)
    period = np.repeat(periods, counts)
    multiple = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(len(period))
    reach = multiple * period
    order = np.argsort(reach, kind="stable")
    return period[order], (reach - 2 * period)[order], reach[order]


first_grid = lru_cache(maxsize=1)(lambda: grid(0))


def candidates(words: np.ndarray, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid points and periods where a run of ``repeats`` (3 or more) periods could lie.

    Such a run holds a multiple of its period with two whole periods after it, so some words there
    must repeat.  The points number n * log(n).
    """
    found = []
    for block in range(len(words) // BLOCK + 1):
        period, at, reach = first_grid() if block == 0 else grid(block)
        upto = np.searchsorted(reach, len(words))
        period, at = period[:upto], at[:upto]
        for quarter in range(5):
            offset = quarter * period // 4
            alike = words[at + offset] == words[at + offset + period]
            period, at = period[alike], at[alike]
        fits = period * repeats <= len(words)
        found.append((at[fits], period[fits]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def find_runs(texts: list[np.ndarray], least_words: int, repeats: int) -> dict[int, np.ndarray]:
    """Runs of each text, given as word numbers, by its index: rows of start, length, period, in that order."""
    pieces, starts, periods, owners, bases = [np.array([-1])], [], [], [], {}
    size, mark = 1, 2
    for index, words in enumerate(texts):
        if len(words) < max(least_words, repeats):
            continue
        at, period = candidates(words, repeats)
        if len(at):
            bases[index] = size
            starts.append(at + size)
            periods.append(period)
            owners.append(np.full(len(at), index))
            pieces += [words, np.array([-mark])]
            size, mark = size + len(words) + 1, mark + 1
    if not bases:
        return {}
    # Marks around the texts occur once each, so nothing extends over them.
    joined = np.concatenate(pieces) + mark
    at, period, owner = map(np.concatenate, (starts, periods, owners))
    after = Grammar(joined).common_length(at, at + period)
    before = Grammar(joined[::-1]).common_length(size - at, size - at - period)
    length = before + after + period
    runs = pd.DataFrame({"owner": owner, "start": at - before, "length": length, "period": period})
    runs = runs[length >= np.maximum(least_words, repeats * period)]
    # A run is also found under multiples of its period.
    runs = runs.groupby(["owner", "start", "length"], as_index=False)["period"].min().sort_values(["owner", "start", "period"])
    runs["start"] -= runs["owner"].map(bases)
    return {index: part.to_numpy() for index, part in runs.groupby("owner")[["start", "length", "period"]]}


def periodic_runs(
    docs: DataFrame, least_words: int = 24, repeats: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All periodic runs of each whole text, and the text with every run cut down to its first period.

    A run is a stretch of words in which words one ``period`` apart are equal, which no neighbouring word
    extends, and which covers at least ``least_words`` words and ``repeats`` (3 or more) periods.  Its
    period is the smallest possible.  Word positions count from 0.

    Returns one row per input row: the id, ``n_words``, ``runs`` (ordered by start, then period) and
    ``collapsed`` (the words that remain, joined by single spaces).  Words are compared exactly, upper and
    lower case differ.  NULL, empty and blank texts have no words, no runs and an empty ``collapsed``.
    Repeated rows each give a row, further columns are ignored, an empty table gives an empty result.
    A text is handled within one task; memory grows with the longest one.
    """
    if repeats < 3:
        raise ValueError("repeats must be at least 3")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_chunks(batch, most_chars=1_000_000):
                words = [np.array(WORD.findall(t) if isinstance(t, str) else [], dtype=object) for t in part["text"]]
                bounds = np.cumsum([len(w) for w in words])[:-1]
                numbers = np.split(pd.factorize(np.concatenate(words))[0].astype(np.int64), bounds)
                found = find_runs(numbers, least_words, repeats)
                rows = []
                for index, (doc_id, own) in enumerate(zip(part["doc_id"], words)):
                    runs = found.get(index, np.zeros((0, 3), np.int64)).tolist()
                    kept = np.ones(len(own), dtype=bool)
                    for start, length, period in runs:
                        kept[start + period : start + length] = False
                    as_rows = [{"start": s, "length": n, "period": p} for s, n, p in runs]
                    rows.append((doc_id, len(own), as_rows, " ".join(own[kept])))
                yield pd.DataFrame(rows, columns=["doc_id", "n_words", "runs", "collapsed"]).astype({"doc_id": "Int64"})

    texts = docs.selectExpr(f"CAST(`{id_col}` AS LONG) AS doc_id", f"`{text_col}` AS text")
    return texts.mapInPandas(search, RUNS_SCHEMA).withColumnRenamed("doc_id", id_col)


def run_report(found: DataFrame) -> DataFrame:
    """Number of runs of each text, its most repetitive run, and SHA-256 digests of the runs and the remaining text.

    Takes rows of ``periodic_runs``.  The most repetitive run has the greatest length / period; ties go to the
    smallest start, then period.  Its columns are NULL for a text without runs.  ``exponent_milli`` is the
    thousandfold of that ratio, rounded down.  Each run is hashed as a line ``start,length,period``.
    """
    # Doubles tell any two ratios apart while length * period stays below 2**52.
    ranked = F.transform(
        "runs", lambda r: F.struct((r["length"] / r["period"]).alias("ratio"), -r["start"], -r["period"], r.alias("run"))
    )
    best = F.array_max(ranked)["run"]
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    top = found.select("*", best.alias("best"), listed.alias("listed"))
    return top.select(
        *[c for c in found.columns if c not in ("n_words", "runs", "collapsed")],
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
