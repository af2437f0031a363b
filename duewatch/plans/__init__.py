"""Batch jobs. Each reads from and writes to directories, so it can be scheduled and rerun independently."""
