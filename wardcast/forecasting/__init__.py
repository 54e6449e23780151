"""Demand forecasting models per hospital and zone, with a model registry and monitoring."""
