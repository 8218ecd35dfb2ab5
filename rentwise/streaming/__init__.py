"""Structured Streaming: the replay-safe lake sink and stateful operators on the rental stream."""
