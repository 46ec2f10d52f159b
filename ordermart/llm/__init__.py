"""Text preparation for language model training: filtering, deduplication, scanning, formatting and packing.

Document operators read an integer `doc_id` and a string `text`, and ignore all other columns.
"""
