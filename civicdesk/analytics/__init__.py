"""Analyses of demand, resolution and geography built on the cleaned requests and the live feed."""
