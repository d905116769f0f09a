"""Structured Streaming forms of the monitors, gates and sinks."""
