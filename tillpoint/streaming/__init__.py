"""Structured Streaming jobs over the purchase and point feeds."""
