"""Metric and analytics plans: lazy DataFrame functions of the logs.

* ``metrics`` -- DAU, WAU, MAU, NRU and retention for one run date.
* ``backfill`` -- the same for many run dates in one plan.
* ``activity`` -- series, rolling windows, stickiness, shares, volumes, ranks.
* ``users`` -- cohorts, activation, churn, resurrection, lifecycle states.
* ``quality`` -- validation, deduplication, late arrivals.
* ``approx`` -- sketch-based distinct counts and quantiles.
* ``churn`` / ``forecast`` -- churn scores and a DAU forecast.
* ``rollup`` -- the user-day rollup that stands in for the login log.
"""
