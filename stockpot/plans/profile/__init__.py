"""Archive profiling: record shares, publication years, source sites and the cooking time distribution."""
