"""Structured Streaming jobs: click totals, deltas, windows, sessions, traffic.

Every job takes a streaming DataFrame of messages (Kafka or message files),
a sink location and a checkpoint folder; offsets and operator state live in
the checkpoint, so a stopped job resumes without loss or double counting.
"""
