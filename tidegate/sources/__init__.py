"""Readers of the stored tables and of change-capture envelopes."""
