"""The chat outbox over a data root: briefs, alerts, trends, forecasts and health warnings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermocline.operators import climate as CL
from thermocline.operators import notifications as NO
from thermocline.operators import observations as O
from thermocline.plans import briefs, documents, forecasts, monitoring, sensors
from thermocline.sources.tables import read_table


def render_notifications(spark: SparkSession, root: str) -> DataFrame:
    zones = O.station_zones(read_table(spark, root, "stations"))
    _, failed_runs = CL.daily_runs(documents.reports(spark, root))
    parts = [
        NO.brief_messages(briefs.daily_brief_stream(spark, root)),
        NO.unknown_product_messages(O.route_envelopes(read_table(spark, root, "obs_envelopes"))),
        NO.alert_messages(sensors.spike_alerts(spark, root)),
        NO.trend_messages(sensors.trend_summary(spark, root).join(zones, "station_id")),
        NO.forecast_messages(forecasts.market_edges(spark, root)),
        NO.health_messages(monitoring.host_health_hourly(spark, root)),
        NO.general_alerts(NO.missing_report_events(failed_runs)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*NO.OUTBOX_COLUMNS)
