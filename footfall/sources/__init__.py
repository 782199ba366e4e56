"""Readers and writers for the input tables, the JSON feed, the event store and the result store."""
