"""A keyed table maintained by appending deltas, resolved when read.

Spark's built-in file formats cannot update rows in place.  An
:class:`UpsertLog` keeps a table keyed by some columns as a series of
committed deltas: every run (a batch job's run or a stream's micro-batch)
writes its rows to a fresh folder and then a commit marker naming its
sequence number and folder.  Reading resolves each key to its winning row,
the greatest by a fixed ordering, with one mergeable ``max`` aggregate.

* A sequence number already committed is skipped, so a run replayed after a
  stop doubles nothing; a run stopped before its marker leaves an unreferenced
  folder and is redone in full, so nothing is lost.
* Work per run is proportional to the run's rows, not to the table.
* Nothing is ever deleted; folding old deltas into a new base is a
  separate maintenance step (:meth:`UpsertLog.compact`).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKER = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("delta", T.StringType()),
        T.StructField("base", T.BooleanType()),
        T.StructField("high_water", T.TimestampNTZType()),
    ]
)


class UpsertLog:
    """A table keyed by ``key`` whose row per key is the greatest by ``order``.

    ``schema`` is the table's schema; ``order`` lists the columns compared, in
    precedence, NULL lowest; rows tied on all of them must be identical.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str], order: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.order = list(order)

    @property
    def _markers(self) -> str:
        return f"{self.path}/_commits"

    def commits(self) -> DataFrame:
        """Committed markers: seq, delta folder, whether it is a base, high-water mark."""
        try:
            return self.spark.read.schema(_MARKER).parquet(f"{self._markers}/*")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in (err.getCondition() or ""):
                return self.spark.createDataFrame([], _MARKER)
            raise

    def _state(self) -> tuple[list[tuple[int, str, bool]], object]:
        rows = self.commits().collect()
        entries = sorted(((r.seq, bool(r.base), r.delta) for r in rows))
        entries = [(s, d, b) for s, b, d in entries]
        high = max((r.high_water for r in rows if r.high_water is not None), default=None)
        return entries, high

    def high_water_mark(self):
        """The greatest high-water mark recorded by a committed run, or None."""
        return self._state()[1]

    def last_seq(self) -> int:
        entries, _ = self._state()
        return entries[-1][0] if entries else -1

    def append(self, rows: DataFrame, seq: int, high_water=None, compact_every: int | None = None) -> bool:
        """Commit ``rows`` as run ``seq``; False when run ``seq`` was already committed.

        With ``compact_every``, the resolved table is rewritten as a new base
        once that many runs have been committed since the last base.
        """
        entries, _ = self._state()
        if any(s == seq and not base for s, _, base in entries):
            return False
        self._write(rows, seq, high_water, base=False)
        if compact_every:
            entries, _ = self._state()
            last_base = max((i for i, (_, _, b) in enumerate(entries) if b), default=-1)
            if len(entries) - 1 - last_base >= compact_every:
                self.compact()
        return True

    def _write(self, rows: DataFrame, seq: int, high_water, base: bool) -> None:
        delta = f"{self.path}/deltas/{seq:020d}-{uuid.uuid4().hex}"
        rows.select(*self.schema.fieldNames()).write.parquet(delta)
        marker = self.spark.createDataFrame([(seq, delta, base, high_water)], _MARKER)
        marker.coalesce(1).write.parquet(f"{self._markers}/{seq:020d}-{uuid.uuid4().hex}")

    def table(self) -> DataFrame:
        """The resolved table: one row per key, the greatest by ``order``."""
        entries, _ = self._state()
        last_base = max((i for i, (_, _, b) in enumerate(entries) if b), default=0)
        paths = [d for _, d, _ in entries[last_base:]]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        return resolve_latest(rows, self.key, self.order)

    def compact(self) -> None:
        """Write the resolved table as a new base; later reads start from it.

        The base carries the sequence number of the last run it includes and
        sorts after that run, so it never blocks a later run's number.
        """
        entries, high = self._state()
        if entries:
            resolved = self.table()
            self._write(resolved, entries[-1][0], high, base=True)


def resolve_latest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` (NULL lowest), all columns kept."""
    key, order = list(key), list(order)
    others = [c for c in rows.columns if c not in key and c not in order]
    best = F.max(F.struct(*order, *others)).alias("_best")
    return rows.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in order + others]).select(
        *rows.columns
    )