"""salescast: retail sales analytics and demand forecasting on Spark.

The library cleans raw order lines, rolls them up by day, month, weekday,
category and region, derives calendar, lag, rolling and trend features,
compares linear, random-forest and gradient-boosted regressors on
chronological holdouts, and produces recursive multi-day forecasts and KPI
tables, for one daily series or for many series at once.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions and MLlib, so Catalyst plans the work and executors do it.
"""

__all__ = ["config", "session"]
