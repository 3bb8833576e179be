"""Structured Streaming jobs that keep warehouse tables up to date.

Each job takes streaming DataFrames from any source and returns the started query. Progress is checkpointed in the
warehouse, so a restarted job resumes where it left off. No job uses a watermark, so late data is never dropped.
"""
