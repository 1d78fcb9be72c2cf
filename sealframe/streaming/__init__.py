"""Structured Streaming jobs that consume a table incrementally.

Each call processes all available files and returns the stored result. Calling it again with the
same `out_dir` resumes from the checkpoint with exactly-once semantics.

Late rows must never be dropped, so a watermark can't be used to bound a state store. The jobs keep
state in their own tables instead, and checkpoints contain only file names, never keys or
salaries.
"""
