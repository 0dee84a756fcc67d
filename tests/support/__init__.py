"""Shared test helpers: synthetic tables, a brute-force reference model and assertions."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
