"""Product analytics on Spark: KPI reports, metric monitoring, experiments and model validation."""
