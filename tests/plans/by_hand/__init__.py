"""Edge-case tests for batch jobs, using small synthetic inputs and hand-computed results."""
