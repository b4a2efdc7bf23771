"""Starmart builds a validated star schema from a marketplace's raw exports using Spark."""
