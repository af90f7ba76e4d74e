"""Data sources and sinks: input tables, zones, keyed tables, reports and scratch storage."""
