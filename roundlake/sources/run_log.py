"""Tables that grow by whole runs: what a run adds counts only once the run is noted as finished.

A Parquet append that stops midway can leave some of its rows.  Here each run writes to its own partition,
and one row in a log table, written last, makes it count.  The next run takes the same number again and so
replaces what a stopped one left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlake.sources.lakehouse import Lakehouse

RUN = "run"


def _log(name: str) -> str:
    return f"{name}_runs"


def next_run(lake: Lakehouse, layer: str, name: str) -> int:
    """Number of the next run, which is how many have been finished."""
    if not lake.exists(layer, _log(name)):
        return 0
    last = lake.read(layer, _log(name)).where("done").agg(F.max(RUN)).first()[0]
    return 0 if last is None else last + 1


def _note(lake: Lakehouse, layer: str, name: str, done: bool) -> None:
    number = F.lit(next_run(lake, layer, name)).cast("int")
    row = lake.spark.range(1, numPartitions=1).select(number.alias(RUN), F.lit(done).alias("done"))
    (lake.append if lake.exists(layer, _log(name)) else lake.create)(row, layer, _log(name))


def begin_run(lake: Lakehouse, layer: str, name: str) -> bool:
    """Note that the next run begins; True when an earlier one began and stopped.

    Only jobs that also write to other tables need this, to know that those may hold rows of a stopped run.
    """
    log = _log(name)
    stopped = lake.exists(layer, log) and not lake.read(layer, log).where(F.col(RUN) == next_run(lake, layer, name)).isEmpty()
    if not stopped:
        _note(lake, layer, name, done=False)
    return stopped


def finish_run(lake: Lakehouse, layer: str, name: str) -> None:
    _note(lake, layer, name, done=True)


def finished_rows(lake: Lakehouse, layer: str, name: str) -> DataFrame:
    """Rows of all finished runs, without the run's number."""
    return lake.read(layer, name).where(F.col(RUN) < next_run(lake, layer, name)).drop(RUN)


def write_run(lake: Lakehouse, rows: DataFrame, layer: str, name: str) -> None:
    """Write the next run's rows, in place of those a stopped run left, and finish the run."""
    number = F.lit(next_run(lake, layer, name)).cast("int")
    lake.replace_partitions(rows.withColumn(RUN, number), layer, name, (RUN,))
    finish_run(lake, layer, name)
