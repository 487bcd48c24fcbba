"""Hourly event volume forecasts per log source."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    lit,
    median,
    pmod,
    timestamp_micros,
    try_divide,
    unix_micros,
    weekday,
    when,
    zeroifnull,
)

from lakewarden.functions.times import (
    HOUR,
    to_micros,
    period_index,
    period_start,
    utc_date,
)
from lakewarden.settings import LOG_SOURCES


def forecast_volume(
    events: DataFrame, train_from: datetime, forecast_from: datetime, until: datetime
) -> DataFrame:
    """Forecast hourly volume per source from `forecast_from` to `until`, with actual counts and a flat baseline.

    The forecast is the source's level for the day type (weekday or weekend) times an hour-of-day seasonal
    factor shared by all sources. Both use medians so that past attacks and outages do not skew the
    forecast. After the first aggregation there is one row per source and hour.
    """
    hour_start = col("hour_start")
    in_range = events.where((col("event_ts") >= train_from) & (col("event_ts") < until))
    counts = in_range.groupBy(
        "source", period_start("event_ts", HOUR).alias("hour_start")
    ).count()
    time_spine = events.sparkSession.range((until - train_from) // HOUR).select(
        timestamp_micros(
            unix_micros(lit(train_from)) + col("id") * to_micros(HOUR)
        ).alias("hour_start"),
        explode(lit(list(LOG_SOURCES))).alias("source"),
    )
    hourly = time_spine.join(counts, ["source", "hour_start"], "left").withColumns(
        {
            "actual": zeroifnull("count"),
            "hour_of_day": pmod(period_index(hour_start, HOUR), lit(24)),
            "weekend": weekday(utc_date(hour_start)) >= 5,
        }
    )

    train_volume = when(hour_start < forecast_from, col("actual"))
    by_source = Window.partitionBy("source")
    level = median(try_divide(train_volume, col("rhythm")))
    return (
        hourly.withColumn("baseline", avg(train_volume).over(by_source))
        .withColumn(
            "usual", avg(train_volume).over(Window.partitionBy("source", "weekend"))
        )
        .withColumn(
            "rhythm",
            median(try_divide(train_volume, col("usual"))).over(
                Window.partitionBy("hour_of_day")
            ),
        )
        .withColumn(
            "level",
            coalesce(
                level.over(Window.partitionBy("source", "weekend")),
                level.over(by_source),
            ),
        )
        .where(hour_start >= forecast_from)
        .withColumn("forecast", zeroifnull(col("level") * col("rhythm")))
        .select("source", "hour_start", "actual", "baseline", "forecast")
    )
