"""Load, audit and query bus-schedule (GTFS) feeds on Spark."""

from routeloom.model import Feed, Network

__all__ = ["Feed", "Network"]
