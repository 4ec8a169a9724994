"""Structured Streaming jobs: files landing in a folder are processed exactly once.

Every job reads a file stream with a declared schema, keeps its progress and
state in a checkpoint folder, and writes to a file sink whose commit log makes
each micro-batch visible exactly once.  ``trigger(availableNow=True)`` runs
everything that has landed and stops, so a scheduled run picks up only new
files and a run with nothing new adds nothing.
"""
