"""Structured Streaming jobs for the workflow and its monitors.

Results are independent of micro-batch boundaries, and replaying a batch after a restart is idempotent.
"""
