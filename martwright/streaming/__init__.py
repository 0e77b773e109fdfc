"""Structured Streaming jobs that incrementally update stored tables.

Each job owns one directory containing its checkpoint and tables. ``run`` processes the available
data and stops, while ``start`` runs continuously. Both resume from the last checkpoint.
"""
