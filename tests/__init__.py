"""Tests for the conceptspace library."""
