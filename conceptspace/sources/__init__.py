"""Readers, writers and storage locations for job tables."""
