"""Discussion polling: store a discussion only when its issue time changed since the last poll.

Rejected pages are reported and leave the state alone. Among accepted polls
of a station (in fetch order) a page is ``stored`` when its issue time differs
from the previous accepted poll's (so A, A, B, A stores three times), else
``unchanged``. The batch form is a ``lag`` over one small row per poll; the
streaming form keeps the last issue time per station in Spark state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

STATUS_COLUMNS = ["page_id", "station", "fetched_at", "issued_at_utc", "status", "reject_reason"]


def poll_statuses(stamped_all: DataFrame) -> DataFrame:
    """``stamped_all``: every polled page with ``issued_at_utc`` or a ``reject_reason``.

    The previous accepted issue time comes in two levels, so no window spans a
    station's whole history: the previous page the same fetch day, else the
    last page of the latest earlier day (one row per station and day).
    """
    ok = stamped_all.filter(F.col("reject_reason").isNull()).withColumn("_day", F.to_date("fetched_at"))
    days = ok.groupBy("station", "_day").agg(
        F.max_by("issued_at_utc", F.struct("fetched_at", "page_id")).alias("_last"))
    days = days.withColumn("_prev_day", F.lag("_last").over(Window.partitionBy("station").orderBy("_day")))
    same_day = Window.partitionBy("station", "_day").orderBy("fetched_at", "page_id")
    prev = F.coalesce(F.lag("issued_at_utc").over(same_day), F.col("_prev_day"))
    accepted = (ok.join(days.select("station", "_day", "_prev_day"), ["station", "_day"])
                .withColumn("status", F.when(prev.isNull() | (prev != F.col("issued_at_utc")), "stored")
                            .otherwise("unchanged")))
    rejected = stamped_all.filter(F.col("reject_reason").isNotNull()).withColumn("status", F.lit("rejected"))
    return accepted.select(*STATUS_COLUMNS).unionByName(rejected.select(*STATUS_COLUMNS))


STATUS_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("station", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("issued_at_utc", T.TimestampType()),
    T.StructField("status", T.StringType()), T.StructField("reject_reason", T.StringType()),
    T.StructField("text", T.StringType()),
])


def _fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(batches), ignore_index=True).sort_values(["fetched_at", "page_id"], kind="mergesort")
    last = state.get[0] if state.exists else None
    statuses = []
    for issued, reason in zip(pdf["issued_at_utc"], pdf["reject_reason"]):
        if reason is not None and not pd.isna(reason):
            statuses.append("rejected")
            continue
        statuses.append("stored" if last is None or pd.Timestamp(issued) != pd.Timestamp(last) else "unchanged")
        last = issued
    if last is not None:
        state.update((pd.Timestamp(last).to_pydatetime(),))
    yield pdf.assign(status=statuses)[[f.name for f in STATUS_SCHEMA.fields]]


def poll_statuses_stream(stamped_all: DataFrame) -> DataFrame:
    from pyspark.sql.streaming.state import GroupStateTimeout
    cols = stamped_all.withColumn("status", F.lit(None).cast("string")).select(
        *[f.name for f in STATUS_SCHEMA.fields])
    return cols.groupBy("station").applyInPandasWithState(
        _fold, STATUS_SCHEMA, "last_issued TIMESTAMP", "append", GroupStateTimeout.NoTimeout)
