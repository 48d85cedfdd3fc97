"""Structured Streaming jobs over the cart request log and the order table."""
