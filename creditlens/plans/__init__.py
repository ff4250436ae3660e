"""Feature pipelines composed from the operators, one module per source family."""
