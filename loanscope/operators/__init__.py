"""DataFrame-to-DataFrame steps: preparation, profiling, sampling, metrics,
comparison, run bookkeeping, models and feature selection."""
