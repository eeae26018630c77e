"""The blended model as it stood on each of many dates, without rebuilding it from all observations per date.

A station's local day is settled once its last report has landed, mostly by
the next morning. So each day is worked out once per date on which something
new about it became known, and reduced to counts of equal values. A date's
model then needs only running totals of those counts, whose size follows the
range of temperatures and not the length of the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocline.functions import numeric as N
from thermocline.functions.timeutil import local_wall
from thermocline.operators import models as M
from thermocline.operators import observations as O

VALUE = ["station_id", "hour_local", "bucket_id", "remaining_h"]


def known_by_day_end() -> Column:
    """First local date by whose last second a staged observation was made and landed."""
    def day(ts: str) -> Column:
        return F.to_date(local_wall(F.col(ts) + F.expr("INTERVAL 0.999999 SECOND"), F.col("time_zone")))
    return _known(day("obs_ts"), day("ingest_ts"))


def known_by_midnight() -> Column:
    """First local date at whose first instant a staged observation was past and landed."""
    landed = local_wall(F.col("ingest_ts") - F.expr("INTERVAL 0.000001 SECOND"), F.col("time_zone"))
    return _known(F.date_add("obs_date_local", 1), F.date_add(F.to_date(landed), 1))


def _known(made: Column, landed: Column) -> Column:
    """Bootstrap rows count from when they were made; others without a landing time never do."""
    return F.when(F.col("source") == "bootstrap", made).when(landed.isNotNull(), F.greatest(made, landed))


def day_counts(staged: DataFrame, known_from: Column, edges: tuple[int, int] = (60, 70)) -> DataFrame:
    """Equal progression values of each station-day, counted for each span of dates with the same known rows.

    A count holds for dates from ``since`` up to, not including, ``until`` (NULL: for good).
    """
    known = staged.withColumn("_known", known_from).filter(F.col("_known").isNotNull())
    day = Window.partitionBy(*O.DAY_KEY)
    dates = F.array_sort(F.collect_set("_known").over(day))
    spans = known.withColumn("_dates", dates).select(
        "*", F.explode(F.filter("_dates", lambda d: d >= F.col("_known"))).alias("since")).drop("_known")
    version = [*O.DAY_KEY, "since"]
    rows = O.intraday_progression(O.dedupe_observations(spans, version), version)
    until = F.array_min(F.filter("_dates", lambda d: d > F.col("since")))
    return (rows.withColumn("bucket_id", M.bucket_id(F.col("running_max_f_h"), edges)).withColumn("until", until)
            .groupBy(*VALUE, "obs_date_local", "since", "until").agg(F.count("*").alias("n")))


def running_counts(counts: DataFrame, dates: DataFrame) -> DataFrame:
    """How often each value had occurred by each of ``dates`` (station_id, model_date)."""
    changes = counts.select(*VALUE, F.inline(F.array(
        F.struct(F.col("since").alias("since"), F.col("n").alias("change")),
        F.struct(F.col("until").alias("since"), (-F.col("n")).alias("change")))))
    changes = (changes.filter(F.col("since").isNotNull()).groupBy(*VALUE, "since")
               .agg(F.sum("change").alias("change")).filter("change != 0"))
    value = Window.partitionBy(*VALUE).orderBy("since")
    last = dates.groupBy("station_id").agg(F.max("model_date").alias("_last"))
    spans = (changes.withColumn("n", F.sum("change").over(value))
             .withColumn("_next", F.lead("since").over(value)).join(last, "station_id")
             .withColumn("_to", F.least(F.date_sub("_next", 1), F.col("_last")))
             .filter((F.col("n") > 0) & (F.col("since") <= F.col("_to"))))
    return (spans.select(*VALUE, "n", F.explode(F.sequence("since", "_to")).alias("model_date"))
            .join(dates, ["station_id", "model_date"], "left_semi"))


def recent_counts(counts: DataFrame, dates: DataFrame, days: int) -> DataFrame:
    """The values of the latest day known on each of ``dates`` and of the ``days`` before it."""
    seen = counts.groupBy("station_id", F.col("since").alias("_date")).agg(F.max("obs_date_local").alias("_day"))
    asked = dates.select("station_id", F.col("model_date").alias("_date"), F.lit(None).cast("date").alias("_day"),
                         "model_date")
    upto = Window.partitionBy("station_id").orderBy("_date").rangeBetween(Window.unboundedPreceding, 0)
    latest = (seen.unionByName(asked, allowMissingColumns=True).withColumn("_latest", F.max("_day").over(upto))
              .filter(F.col("model_date").isNotNull() & F.col("_latest").isNotNull()))
    wanted = latest.select("station_id", "model_date", F.explode(
        F.sequence(F.date_sub("_latest", days), F.col("_latest"))).alias("obs_date_local"))
    return (counts.join(wanted, O.DAY_KEY)
            .filter((F.col("since") <= F.col("model_date"))
                    & (F.col("until").isNull() | (F.col("model_date") < F.col("until"))))
            .select(*VALUE, "n", "model_date"))


def blended_models_h(staged: DataFrame, known_from: Column, dates: DataFrame, days: int = 7, recent_min: int = 5,
                     edges: tuple[int, int] = (60, 70), bucket_min: int = 10, weight_tenths: int = 3) -> DataFrame:
    """The blended bucket model (hundredths) of each station on each of ``dates`` (station_id, model_date).

    ``known_from`` gives the first date whose model may use a staged row, NULL
    for none. Dates by which nothing was known have no rows.
    """
    counts = day_counts(staged, known_from, edges)
    rows = (running_counts(counts, dates).withColumn("_recent", F.lit(False))
            .unionByName(recent_counts(counts, dates, days).withColumn("_recent", F.lit(True))))
    hour = ["station_id", "model_date", "hour_local"]
    agg = rows.groupingSets([[*hour, "_recent"], [*hour, "_recent", "bucket_id"]], *hour, "_recent", "bucket_id").agg(
        F.grouping("bucket_id").alias("_hourly"), F.sum("n").alias("n"),
        F.sum(F.col("remaining_h") * F.col("n")).alias("_sum_h"),
        F.percentile("remaining_h", list(M.QUANTILES), F.col("n")).alias("_q"))
    stats = agg.select(*hour, "_recent", "bucket_id", "_hourly", "n", N.div_half_away("_sum_h", "n").alias("avg_h"),
                       *M.quantile_columns())
    hourly = F.col("_hourly") == 1
    return M.blend_statistics(stats, hour, hourly & ~F.col("_recent"), hourly & F.col("_recent"),
                              ~hourly & ~F.col("_recent"), recent_min, edges, bucket_min, weight_tenths)
