"""Structured Streaming: message sources, the idempotent totals store, the
click and spend counters, heavy hitters, publishing and replay of topics."""
