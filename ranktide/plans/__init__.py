"""Batch jobs that connect operators to their input and output tables.

Every job can be restarted after an interruption at any point, and then performs only the remaining work.
"""
