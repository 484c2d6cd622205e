"""Spark ML models, each evaluated on data from after its training period."""
