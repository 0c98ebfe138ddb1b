"""A lasting store of per-user totals with a snapshot of the whole store for each day of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitlens.functions import clicks as fc
from visitlens.streaming.batch_log import BatchLog
from visitlens.streaming.runner import LIVE, start

OPENING = -1  # number of the batch that holds the opening balances


class DailyTotals:
    """Totals per uid in a :class:`BatchLog`: click sums per day of arrival, folded into one snapshot a day.

    A snapshot holds every uid's total at the end of its day. Clicks that are
    read later than those of following days still count on their own day, so
    compaction renews the snapshots from that day on and keeps all earlier ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log = BatchLog(spark, path, "day string, uid string, clicks bigint")

    def open(self, balances: DataFrame) -> None:
        """Start from ``uid, clicks``; has no effect on a store that was opened before."""
        if not self.log.holds(OPENING):
            self.log.append(balances.groupBy("uid").agg(F.sum("clicks").alias("clicks")).select(
                F.lit(None).cast("string").alias("day"), "uid", "clicks"), OPENING)

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Add the click counts of a micro-batch; a batch that was added before changes nothing."""
        day = fc.utc_day(F.unix_millis("timestamp"))
        self.log.append(events.groupBy(day.alias("day"), "uid").agg(F.sum("click_count").cast("bigint").alias("clicks")), batch_id)

    def totals(self) -> DataFrame:
        """``uid, clicks`` now: the newest snapshot and what came after it."""
        through, days = self.log.snapshot()
        base = self._read({max(days): days[max(days)]}) if days else self.log.rows(upto=OPENING)
        rows = base.select("uid", "clicks").union(self.log.rows(after=self._from(through)).select("uid", "clicks"))
        return rows.groupBy("uid").agg(F.sum("clicks").alias("clicks"))

    def snapshots(self) -> DataFrame:
        """``snapshot_day, uid, clicks`` of every day that compaction has covered."""
        return self._read(self.log.snapshot()[1])

    def compact(self) -> None:
        """Fold all batches since the last compaction into the snapshots of their days and the days after them."""
        last = self.log.last()
        through, days = self.log.snapshot()
        new = self.log.rows(after=self._from(through))
        touched = sorted(r[0] for r in new.select("day").distinct().collect())
        if not touched:
            return
        renewed = sorted({*touched, *(d for d in days if d > touched[0])})
        bases: dict[str | None, list[str]] = {}
        for day in renewed:
            bases.setdefault(max((d for d in days if d <= day), default=None), []).append(day)
        rows = new.select(F.explode(F.filter(F.lit(renewed), lambda d: d >= F.col("day"))).alias("snapshot_day"), "uid", "clicks")
        for base, on in bases.items():
            old = self.log.rows(upto=OPENING) if base is None else self._read({base: days[base]})
            rows = rows.union(old.select(F.explode(F.lit(on)).alias("snapshot_day"), "uid", "clicks"))
        totals = rows.groupBy("snapshot_day", "uid").agg(F.sum("clicks").alias("clicks"))
        folder = self.log.write(totals.hint("rebalance", "snapshot_day"), "snapshot_day")
        self.log.publish(last, days | dict.fromkeys(renewed, folder))

    @staticmethod
    def _from(through: int | None) -> int:
        return OPENING if through is None else through

    def _read(self, days: dict[str, str]) -> DataFrame:
        """Snapshots of the given days; days that one compaction wrote are read together."""
        schema = "snapshot_day string, uid string, clicks bigint"
        result = self.spark.createDataFrame([], schema)
        for folder in sorted(set(days.values())):
            base = f"{self.log.path}/data/{folder}"
            found = self.spark.read.schema(schema).option("basePath", base).parquet(
                *[f"{base}/snapshot_day={day}" for day, f in days.items() if f == folder])
            result = result.unionByName(found)
        return result


def start_daily_totals(messages: DataFrame, store: DailyTotals, checkpoint: str, trigger: str = LIVE) -> StreamingQuery:
    """Add the accepted messages of each micro-batch to ``store``; call ``store.compact()`` as often as suits, say daily."""
    events = fc.accepted(fc.decode_messages(messages, keep=("timestamp",)))
    return start(events.writeStream.foreachBatch(store.add), checkpoint, trigger)
