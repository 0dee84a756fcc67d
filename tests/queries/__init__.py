"""Test each built-in query against a brute-force reference implementation."""
