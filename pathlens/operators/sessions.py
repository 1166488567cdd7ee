"""One row per site session: what brought it, and whether it was paid for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlens.config import DEFAULT, JourneyConfig
from pathlens.functions.channels import event_channel
from pathlens.operators.pageviews import first_touch, site_events
from pathlens.operators.paid import flag_columns


def site_sessions(events: DataFrame, cfg: JourneyConfig = DEFAULT) -> DataFrame:
    """``sk``, first-touch ``origin`` and the paid flags of every site session, in one aggregation.

    Later jobs on channels and campaigns read these rows instead of all events.
    """
    found = site_events(events, cfg, distinct=False).groupBy("sk").agg(first_touch().alias("f"), *flag_columns(cfg))
    origin = event_channel("f.gclid", "f.param_source", "f.traffic_source_source")
    return found.withColumn("origin", origin).drop("f")
