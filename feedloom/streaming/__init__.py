"""Structured Streaming loads: landing files, control totals and audit rows as they arrive."""
