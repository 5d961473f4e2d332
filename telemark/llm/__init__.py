"""Preparation of training text: deduplication, filters, mixing and conversations."""
