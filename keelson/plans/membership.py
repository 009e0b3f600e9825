"""Which class a roster member had when: at the time of a message, and as a full history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators.asof import asof_join
from keelson.session import run_folder
from keelson.sources import feeds
from keelson.tables.versioned import VersionedTable


def first_classes(roster: DataFrame) -> DataFrame:
    """Each Name's class before any change: the highest of its rows; NULL if none has one."""
    return roster.where(F.col("Name").isNotNull()).groupBy("Name").agg(F.max("Class").alias("Class"))


def class_settings(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """Every time a class was set: Name, Class, changed_at (NULL for the roster itself), change_id."""
    start = first_classes(roster).selectExpr(
        "Name", "Class", "CAST(NULL AS timestamp) AS changed_at", "CAST(NULL AS long) AS change_id")
    return start.unionByName(changes.where(F.col("Name").isNotNull()).select(*start.columns))


def person_class_at_send(spark: SparkSession, folder: str) -> DataFrame:
    """Every person message with the class that its sender had when it was sent."""
    settings = class_settings(*[feeds.read_table(spark, folder, t) for t in ("roster", "roster_changes")])
    people = feeds.people(spark, folder).select("topic", "partition", "offset", "name", "event_ts_m")
    return asof_join(
        people, settings, left_key="name", right_key="Name", left_ts="event_ts_m", right_ts=F.col("changed_at"),
        order=["change_id"], take=["Class"], found="setting",
    ).select("*", F.col("setting.Class").alias("class_at_send")).drop("setting")


HISTORY_COLUMNS = ["Name", "Class", "valid_from", "valid_to", "is_current"]


def class_periods(settings: DataFrame) -> DataFrame:
    """Unbroken periods of one class per Name, from all its settings."""
    in_time = Window.partitionBy("Name").orderBy("changed_at")
    newest = F.max_by(F.struct("Class"), F.coalesce("change_id", F.lit(0)))
    last_of_time = settings.groupBy("Name", "changed_at").agg(newest.alias("c")).select("Name", "changed_at", "c.Class")
    before = F.lag(F.struct("Class")).over(in_time)
    starts = last_of_time.withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("before.Class").eqNullSafe(F.col("Class")))
    ends = F.lead("changed_at").over(in_time)
    return starts.select(
        "Name", "Class", F.col("changed_at").alias("valid_from"), ends.alias("valid_to"),
        ends.isNull().alias("is_current"))


class ClassHistory:
    """The class history as a table that later changes extend.

    ``settings`` keeps every setting that was applied, so that changes may come late, twice or out of order:
    only those not applied before count, and the periods of their names are worked out anew.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.periods = VersionedTable(spark, f"{root}/periods")
        self.settings = VersionedTable(spark, f"{root}/settings")

    def create(self, roster: DataFrame) -> None:
        """Begin with the classes before any change."""
        none = roster.sparkSession.createDataFrame([], "change_id long, Name string, Class long, changed_at timestamp")
        self.settings.create(class_settings(roster, none))
        self.periods.create(class_periods(self.settings.read()))

    def apply(self, changes: DataFrame) -> bool:
        """Extend the history by changes; returns whether any was new."""
        applied = self.settings.read().where(F.col("change_id").isNotNull()).select("change_id")
        new = changes.where(F.col("Name").isNotNull()).join(applied, "change_id", "left_anti").select(
            "Name", "Class", "changed_at", "change_id").persist()
        try:
            if new.isEmpty():
                return False
            names = new.select("Name").distinct()
            known = self.settings.read().join(names, "Name", "left_semi")
            # The periods are written first: if the run stops in between, the changes count as new again.
            self.periods.replace(["Name"], names, class_periods(known.unionByName(new)))
            self.settings.append(new)
            return True
        finally:
            new.unpersist()


def roster_class_history(spark: SparkSession, folder: str, root: str | None = None,
                         split_at: dt.datetime | None = None) -> DataFrame:
    """The class history of every member, written as a table and extended by the change set.

    With ``split_at`` the changes come in two deliveries, before that time and from it on.
    """
    history = ClassHistory(spark, root or run_folder(spark, "class-history"))
    history.create(feeds.read_table(spark, folder, "roster"))
    changes = feeds.read_table(spark, folder, "roster_changes")
    if split_at is not None:
        history.apply(changes.where(F.col("changed_at") < F.lit(split_at)))
    history.apply(changes)
    return history.periods.read().select(*HISTORY_COLUMNS)
