"""Structured Streaming jobs over arriving loads: stateful first arrivals
per key and exactly-once outputs per micro-batch."""
