"""Structured Streaming jobs that read from landing folders.

Each job takes streams and an output folder, and returns an unstarted writer with its checkpoint configured.
Start it with a trigger to keep it running, or call `run_available_now` from a scheduler. Table writes are
versioned by batch id, so replaying a batch after a restart is idempotent.
"""
