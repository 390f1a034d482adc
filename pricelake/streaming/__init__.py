"""Structured Streaming jobs: continuous landing and the live state mart."""
