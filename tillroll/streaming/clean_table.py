"""The clean rows of a stream, stored by month behind a pointer that is switched in one step.

Every batch adds files with its clean rows: those with a new purchase key, and those that
beat the stored row of their key by the survivor rule of batch cleaning.  The rows they
replace are written to a list of their own, and readers leave them out.  What a batch changes in
the totals per day, buyer and brand is stored with it, the replaced rows subtracted, so
totals never need the months' rows again.

A version of the table is a small file that names all files in use and the last batch in them.  It is
written last and under a name of its own: a run cut short leaves the version before it complete, and
a batch that is replayed finds itself applied.  ``compact`` merges a month's small files in the same
way.  A table has one writer at a time; files that no version needs any more stay where they are.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import cleaning
from tillroll.schema import CLEAN_COLUMNS
from tillroll.session import list_names, publish_text, read_text, remove_own_folder
from tillroll.sources.staging import stage_table

#: Clean columns, and the raw texts that identify a purchase and decide between its versions.
ROWS = (
    "user_id string, order_id string, product_id string, event_time timestamp, date date, brand string, category string, "
    "category_level1 string, price double, quantity int, total_amount double, "
    "raw struct<event_time: string, brand: string, category_code: string, category_id: string>, year_month string"
)
TOTALS = "year_month string, date date, user_id string, brand string, revenue double, lines long, kind string"
#: What totals are kept by.
KINDS = {"day": ["year_month", "date"], "buyer": ["year_month", "user_id"], "brand": ["brand"]}


def _purchase() -> Column:
    return F.struct("raw.event_time", "order_id", "product_id", "user_id").alias("purchase")


def _order(row: str = "") -> Column:
    """What the survivor of a purchase has more of than its other rows; ``row`` can name a struct that holds the row."""
    return F.struct(*[f"{row}{c}" for c in ("price", "raw.brand", "raw.category_code", "raw.category_id")]).alias("beaten")


def _clean_with_raw(raw: DataFrame) -> DataFrame:
    """Clean rows of raw order lines with their raw texts."""
    survivors = cleaning.survivors(raw).withColumn("raw", F.struct("event_time", "brand", "category_code", "category_id"))
    return cleaning.keep_positive_price(cleaning.derive_columns(survivors, keep=("raw",)))


class CleanTable:
    """A stored table of clean rows under ``root``; see the module's text."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def version(self) -> dict:
        """The current version: last batch, and the parts in use by month (``rows``, ``replaced``) and for ``totals``."""
        names = sorted(list_names(self.spark, f"{self.root}/versions/*.json"))
        if not names:
            return {"number": 0, "batch": -1, "rows": {}, "replaced": {}, "totals": []}
        return json.loads(read_text(self.spark, f"{self.root}/versions/{names[-1]}"))

    def _switch(self, version: dict) -> None:
        version = version | {"number": version["number"] + 1}
        publish_text(self.spark, f"{self.root}/versions/{version['number']:012}.json", json.dumps(version))

    def _read(self, kind: str, parts: dict[str, list[str]], schema: str) -> DataFrame:
        paths = [f"{self.root}/{kind}/part={part}/{month}" for month, names in parts.items() for part in names]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{kind}").parquet(*paths).select(*T.StructType.fromDDL(schema).names)

    def _write(self, kind: str, rows: DataFrame, by: str) -> tuple[str, list[str]]:
        """Write a part partitioned by a column; its name and its folders."""
        part = uuid.uuid4().hex
        # Rebalanced on the partition column: few files per folder.
        rows.hint("rebalance", by).write.partitionBy(by).parquet(f"{self.root}/{kind}/part={part}")
        return part, list_names(self.spark, f"{self.root}/{kind}/part={part}/{by}=*")

    def _current(self, version: dict, months: list[str] | None = None) -> DataFrame:
        def of(kind: str) -> DataFrame:
            return self._read(kind, {m: p for m, p in version[kind].items() if months is None or m in months}, ROWS)

        rows = of("rows")
        if any(p for m, p in version["replaced"].items() if months is None or m in months):
            gone = of("replaced").select(_purchase(), _order())
            rows = rows.select("*", _purchase(), _order()).join(gone, ["purchase", "beaten"], "left_anti")
        return rows

    def rows(self) -> DataFrame:
        """The clean rows, one per purchase key."""
        return self._current(self.version()).select(*CLEAN_COLUMNS)

    def totals(self, kind: str) -> DataFrame:
        """Revenue and lines by the columns of ``KINDS[kind]``."""
        stored = self._read("totals", {f"kind={kind}": self.version()["totals"]}, TOTALS)
        return stored.groupBy(*KINDS[kind]).agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines")).where("lines > 0")

    def add(self, raw: DataFrame, batch: int) -> None:
        """Add a batch of raw order lines; a batch that the table has already changes nothing."""
        version = self.version()
        if batch <= version["batch"]:
            return
        work = f"{self.root}/work/{uuid.uuid4().hex}"
        new = stage_table(_clean_with_raw(raw).withColumn("year_month", F.coalesce("year_month", F.lit(""))), f"{work}/new")
        months = {r[0] for r in new.select("year_month").distinct().collect()}
        new = new.withColumn("year_month", F.nullif("year_month", F.lit("")))
        if months:
            folders = [f"year_month={m or '__HIVE_DEFAULT_PARTITION__'}" for m in months]
            if any(version["rows"].get(m) for m in folders):
                self._add_changes(version, *self._changes(version, new, folders, f"{work}/changed"))
            else:
                # Months without stored rows have nothing to compare with.
                rows = new.select(*_names(ROWS))
                self._add_changes(version, rows, rows.where("false"))
        self._switch(version | {"batch": batch})
        remove_own_folder(self.spark, work)

    def _changes(self, version: dict, new: DataFrame, folders: list[str], target: str) -> tuple[DataFrame, DataFrame]:
        """The new rows that have no stored row or beat it, and the stored rows they beat."""
        stored = self._current(version, folders).select(_purchase(), F.struct(*_names(ROWS)).alias("old"))
        pairs = new.select(_purchase(), F.struct(*_names(ROWS)).alias("new")).join(stored, "purchase", "left")
        # Rows that are beaten, or come again, change nothing.
        changed = stage_table(pairs.where(F.col("old").isNull() | (_order("new.") > _order("old."))), target)
        return changed.select("new.*"), changed.where("old is not null").select("old.*")

    def _add_changes(self, version: dict, added: DataFrame, replaced: DataFrame) -> None:
        if added.isEmpty():
            return
        self._add_part(version, "rows", added)
        if not replaced.isEmpty():
            self._add_part(version, "replaced", replaced)
        version["totals"].append(self._write("totals", _totals(added, replaced), "kind")[0])

    def _add_part(self, version: dict, kind: str, rows: DataFrame) -> None:
        part, folders = self._write(kind, rows, "year_month")
        for month in folders:
            version[kind].setdefault(month, []).append(part)

    def files(self) -> DataFrame:
        """(year_month, files): the data files that hold each month's current rows."""
        counts = [
            (None if m.endswith("__HIVE_DEFAULT_PARTITION__") else m.partition("=")[2], sum(len(list_names(self.spark, f"{self.root}/rows/part={p}/{m}/*.parquet")) for p in parts))
            for m, parts in self.version()["rows"].items()
        ]
        return self.spark.createDataFrame(counts, "year_month string, files long")

    def compact(self) -> None:
        """Merge each month's files and leave replaced rows out for good; no row that readers see changes."""
        version = self.version()
        months = [m for m, parts in version["rows"].items() if len(parts) > 1 or version["replaced"].get(m)]
        if months:
            part, folders = self._write("rows", self._current(version, months).select(*_names(ROWS)), "year_month")
            rows = {m: p for m, p in version["rows"].items() if m not in months} | {m: [part] for m in folders}
            version |= {"rows": rows, "replaced": {m: p for m, p in version["replaced"].items() if m not in months}}
        if len(version["totals"]) > 1:
            stored = self._read("totals", {f"kind={kind}": version["totals"] for kind in KINDS}, TOTALS)
            keys = [c for c in _names(TOTALS) if c not in ("revenue", "lines")]
            merged = stored.groupBy(*keys).agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))
            version |= {"totals": [self._write("totals", merged, "kind")[0]]}
        self._switch(version)


def _names(schema: str) -> list[str]:
    return T.StructType.fromDDL(schema).names


def _totals(added: DataFrame, replaced: DataFrame) -> DataFrame:
    """What new rows, and the ones they replace, change in each kind of totals."""
    columns = ["year_month", "date", "user_id", "brand"]
    signed = [rows.select(*columns, (F.col("total_amount") * sign).alias("revenue"), F.lit(sign).alias("lines")) for rows, sign in ((added, 1), (replaced, -1))]
    changes = reduce(DataFrame.unionAll, signed)
    parts = [
        changes.groupBy(*keys).agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))
        .select(*[F.col(c) if c in keys else F.lit(None).cast("date" if c == "date" else "string").alias(c) for c in columns], "revenue", "lines", F.lit(kind).alias("kind"))
        for kind, keys in KINDS.items()
    ]
    return reduce(DataFrame.unionAll, parts)
