"""Structured Streaming jobs that process Parquet files as they arrive in input folders.

Each job checkpoints to a progress folder and resumes from it without data loss or duplicates. An output folder
is tied to its progress folder: keep or reset them together. Late data is never dropped.
"""
