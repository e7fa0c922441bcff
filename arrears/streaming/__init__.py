"""Structured Streaming jobs that watch input directories and resume from checkpoints."""
