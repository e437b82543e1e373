"""Structured Streaming jobs: live scoring, windowed service metrics,
sustained alerts with per-service state, and prediction-label matching."""
