"""Materialized models that are updated incrementally, batch by batch, instead of being fully rebuilt.

Batches may arrive in any order, and applying a batch is idempotent. To recover from a failure, retry the same batch.
"""
