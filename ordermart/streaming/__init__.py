"""Structured Streaming jobs that process files as they arrive in landing directories.

Each job stores its checkpoint and output under its target. Rerun on the same target, it resumes from the checkpoint
with exactly-once semantics. No job uses a watermark, so late data is never dropped.
"""
