"""Lasting tables of a feed, brought up to date with the rows that landed since.

For each feed these tables are kept:

* ``current``: the newest version of every key, as ``operators.current`` defines it;
* ``quarantine``: every landed row that fails validation, with the reason;
* ``landings``: what each landing day brought;
* ``levels`` (order feed): orders and service flags per placement day.

A run joins the new versions to the stored ones and keeps those that change
something.  From a change, known with the state before it, follow the stored
figures: the old contribution is taken out, the new one added.  Current rows are
stored by the quarter in which their key first landed, and only quarters with changes
are written again, so a run costs what the new rows and the recent quarters cost,
not the whole history.  Everything is switched in by one commit.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.functions.metrics import pct
from deliverylens.operators.current import typed_order_lines, typed_orders, with_line_flags
from deliverylens.operators.quality import order_line_failures, order_rollup_failures, with_reason
from deliverylens.sources.commits import commit, last_commit, remove_own
from deliverylens.sources.schemas import RAW_SCHEMAS
from deliverylens.sources.warehouse import small_tasks

LANDINGS = ("rows", "quarantined", "new", "resent")
FLAGS = ("on_time", "in_full", "otif")
LEVELS = ("orders", *(f"{flag}_{part}" for flag in FLAGS for part in ("sum", "n")))


@dataclass(frozen=True)
class Feed:
    """What the tables of a feed need to know about it."""

    name: str
    table: str
    keys: tuple[str, ...]
    state: str  #: stored columns besides ``landed`` and ``home``
    typed: Callable[[DataFrame], DataFrame]
    failures: Callable[[DataFrame], Column]
    levels: bool = False


ORDER_LINES = Feed(
    "order_lines", "fact_order_lines", ("order_id", "product_id"),
    "order_id string, product_id long, customer_id long, order_placement_date date, agreed_delivery_date date, "
    "actual_delivery_date date, order_qty int, delivery_qty int, load_ts timestamp", typed_order_lines, order_line_failures)
ORDERS = Feed(
    "orders", "fact_orders_aggregate", ("order_id",),
    "order_id string, customer_id long, order_placement_date date, on_time int, in_full int, otif int, load_ts timestamp",
    typed_orders, order_rollup_failures, levels=True)


def landing_day(load_ts: Column | str) -> Column:
    """The UTC day of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(load_ts) / 86_400_000_000).cast("int"))


def landed_versions(typed: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The newest version of every key and ``landed``, the days on which it landed.

    Each column takes its greatest value of the newest instant.  All rows of a key
    are merged before they move, and move once, so neither a hot key nor a flood of
    copies reaches one task in full.
    """
    values = [c for c in typed.columns if c not in keys and c != "load_ts"]
    known = F.col("load_ts").isNotNull()
    newest = typed.groupBy(*keys).agg(
        *[F.max(F.when(known, F.struct("load_ts", c)))[c].alias(c) for c in values], F.max("load_ts").alias("load_ts"),
        F.sort_array(F.collect_set(landing_day("load_ts"))).alias("landed"))
    return newest.select(*typed.columns, "landed")


def changes(delta: DataFrame, stored: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Keys that ``delta`` adds or changes: their new state, and ``before``, the stored one or null.

    Of two versions the later one holds; versions of the same instant merge
    column by column into the greatest values.
    """
    values = [c for c in delta.columns if c not in (*keys, "landed")]
    old = stored.select(*keys, "home", F.struct(*values, "landed").alias("before"))
    both = delta.join(old, list(keys), "left")
    ours, theirs = F.col("load_ts"), F.col("before.load_ts")

    def newest(name: str) -> Column:
        new, known = F.col(name), F.col(f"before.{name}")
        return F.when(theirs.isNull() | (ours > theirs), new).when(ours < theirs, known).otherwise(F.greatest(new, known))

    days = F.when(F.col("before").isNull(), F.col("landed")).otherwise(
        F.sort_array(F.array_union("landed", F.coalesce("before.landed", F.array().cast("array<date>")))))
    first = F.try_element_at("landed", F.lit(1))
    home = F.coalesce("home", F.concat(F.year(first), F.lit("-Q"), F.quarter(first)), F.lit("unknown"))
    merged = both.select(*keys, *[newest(c).alias(c) for c in values], days.alias("landed"), home.alias("home"), "before")
    return merged.where(F.col("before").isNull() | ~F.struct(*values, "landed").eqNullSafe(F.col("before")))


def _summed(parts: list[DataFrame], key: str, figures: tuple[str, ...]) -> DataFrame:
    """Figures per key, added up over tables that each have some of them."""
    filled = [p.select(key, *[(F.col(c) if c in p.columns else F.lit(0)).cast("long").alias(c) for c in figures]) for p in parts]
    return reduce(DataFrame.union, filled).groupBy(key).agg(*[F.sum(c).alias(c) for c in figures])


def _landing_parts(changed: DataFrame, landed: str, sign: int) -> DataFrame:
    """Per landing day, keys that landed for the first time or again."""
    days = changed.select(F.explode(landed).alias("landing_date"), F.element_at(landed, 1).alias("first"))
    first = (F.col("landing_date") == F.col("first")).cast("long")
    return days.select("landing_date", (first * sign).alias("new"), ((1 - first) * sign).alias("resent"))


def _level_parts(changed: DataFrame, prefix: str, sign: int) -> DataFrame:
    """Per placement day, what each order adds to the service levels."""
    cols = [F.col(f"{prefix}order_placement_date").alias("order_placement_date"), F.lit(sign).alias("orders")]
    for flag in FLAGS:
        value = F.col(f"{prefix}{flag}")
        cols += [(F.coalesce(value, F.lit(0)) * sign).alias(f"{flag}_sum"), (value.isNotNull().cast("int") * sign).alias(f"{flag}_n")]
    return changed.select(*cols)


class FeedTables:
    """The lasting tables of one feed in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, feed: Feed):
        self.spark, self.folder, self.feed = spark, folder, feed
        self.number, self.record = last_commit(spark, folder)

    def _read(self, paths: list[str], schema: str) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.folder}/{path}" for path in paths])

    def stored(self, homes: list[str] | None = None) -> DataFrame:
        """Current rows with their landing days, of all quarters or of ``homes``."""
        folders = self.record.get("current", {})
        paths = [path for home, path in sorted(folders.items()) if homes is None or home in homes]
        return self._read(paths, f"{self.feed.state}, landed array<date>, home string")

    def current(self) -> DataFrame:
        """The newest version of every key."""
        rows = self.stored().drop("landed", "home")
        return rows if self.feed is ORDERS else with_line_flags(rows)

    def quarantine(self) -> DataFrame:
        """Landed rows that fail validation, with the first failed check."""
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMAS[self.feed.table])
        return self._read(self.record.get("quarantine", []), f"{schema}, reason string")

    def landings(self) -> DataFrame:
        """Per landing day: rows, quarantined rows, keys that are new and keys that came again."""
        return self._read(self.record.get("landings", []), "landing_date date, " + ", ".join(f"{c} long" for c in LANDINGS))

    def level_parts(self) -> DataFrame:
        """Per placement day: orders, and the sum and number of known values of each flag."""
        return self._read(self.record.get("levels", []), "order_placement_date date, " + ", ".join(f"{c} long" for c in LEVELS))

    def levels(self) -> DataFrame:
        """Service levels per placement day."""
        return self.level_parts().select(
            "order_placement_date", F.col("orders").alias("total_orders"),
            *[pct(f"{flag}_sum", f"{flag}_n").alias(name) for flag, name in zip(FLAGS, ("ot_pct", "if_pct", "otif_pct"))])

    def take(self, rows: DataFrame, taken: dict, afresh: bool = False) -> bool:
        """Merge newly landed raw ``rows`` and commit; ``taken`` notes what has now been taken in.

        ``afresh`` forgets all earlier rows.  Returns False, with nothing changed,
        if another run committed in the meantime.
        """
        with small_tasks(rows):
            return self._take(rows, taken, afresh)

    def _take(self, rows: DataFrame, taken: dict, afresh: bool) -> bool:
        run = uuid.uuid4().hex
        if afresh:
            self.record = {}

        def written(name: str, df: DataFrame) -> list[str]:
            df.write.parquet(f"{self.folder}/{name}/{run}")
            return [f"{name}/{run}"]

        keys, first = self.feed.keys, not self.record.get("current")
        delta = landed_versions(self.feed.typed(rows), keys)
        found = changes(delta, self.stored(), keys)
        target = f"{'current' if first else 'changes'}/{run}"
        found.withColumn("part", F.col("home")).hint("rebalance", "part").write.partitionBy("part").parquet(f"{self.folder}/{target}")
        changed = self.spark.read.schema(found.schema).parquet(f"{self.folder}/{target}").drop("part")
        homes = [row.home for row in changed.select("home").distinct().collect()]  # quarters, so there are few
        if homes and not first:
            kept = self.stored(homes).join(changed.select(*keys), list(keys), "left_anti")
            merged = kept.unionByName(changed.drop("before"))
            merged.withColumn("part", F.col("home")).hint("rebalance", "part").write.partitionBy("part").parquet(
                f"{self.folder}/current/{run}")
        record = dict(self.record, taken=taken)
        record["current"] = self.record.get("current", {}) | {home: f"current/{run}/part={home}" for home in homes}

        failing = with_reason(rows, self.feed.failures(rows)).where(F.col("reason").isNotNull())
        failed = written("quarantine", failing)
        record["quarantine"] = self.record.get("quarantine", []) + failed
        day = landing_day("load_ts").alias("landing_date")
        landings = [
            self.landings(), rows.groupBy(day).agg(F.count("*").alias("rows")),
            self.spark.read.schema(failing.schema).parquet(f"{self.folder}/{failed[0]}").groupBy(day).agg(
                F.count("*").alias("quarantined")),
            _landing_parts(changed, "landed", 1), _landing_parts(changed, "before.landed", -1)]
        record["landings"] = written("landings", _summed(landings, "landing_date", LANDINGS))
        if self.feed.levels:
            parts = [self.level_parts(), _level_parts(changed, "", 1),
                     _level_parts(changed.where(F.col("before").isNotNull()), "before.", -1)]
            record["levels"] = written("levels", _summed(parts, "order_placement_date", LEVELS).where("orders > 0"))
        done = commit(self.spark, self.folder, self.number + 1, record)
        if not first:
            remove_own(self.spark, f"{self.folder}/{target}")
        self.number, self.record = last_commit(self.spark, self.folder)
        return done
