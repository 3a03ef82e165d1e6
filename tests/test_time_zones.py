"""Lags and cutoffs follow the clock times in the tables, whatever zone the session is in."""

from scrubjay.plans.auditing import arrival_lag_summary
from scrubjay.plans.cleaning import apply_saved_fills


def test_results_do_not_depend_on_the_session_zone(spark, sf0001):
    found = []
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            spark.catalog.clearCache()
            lags = sorted(map(tuple, arrival_lag_summary(spark, sf0001).collect()), key=str)
            found.append((lags, apply_saved_fills(spark, sf0001).count()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]
