"""Shared test data, comparison helpers and brute-force reference implementations."""

import pytest

pytest.register_assert_rewrite("tests.support.comparison", "tests.support.brute_force")
