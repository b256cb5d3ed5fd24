"""Shared test helpers for building rows, controlling streams and comparing results."""

import pytest

pytest.register_assert_rewrite("tests.support.comparisons")
