"""Programme metrics: the testing cascade, workloads, time series and approximate aggregates."""
