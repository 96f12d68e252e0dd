"""Structured Streaming jobs: the live analytics job, the producer as a
stream with per-match state, and live monitors with event-time watermarks."""
