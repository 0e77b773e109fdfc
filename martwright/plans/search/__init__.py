"""Semantic and keyword search over sentences and clinical notes."""
