"""Structured Streaming jobs: zone drain, run health state and alert states."""
