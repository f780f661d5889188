"""Continuous versions of the daily work with Structured Streaming: scoring
arriving batch rows, merging them into the history, and keeping validation
AUCs and per-day label counts up to date.  Every query keeps its progress in
a checkpoint folder, so a restart resumes where it stopped."""
