"""Analyses over the star. Each takes a session and a source: a folder of bronze tables, or a `Mart`."""
