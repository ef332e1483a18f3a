"""Structured Streaming jobs: the order fact appended as extract lines arrive,
the latest milestone state per order kept current, and the completeness report
kept current.  All checkpoint their progress, so a restart neither loses nor
repeats lines."""
