"""Tests for the rating library."""

import pytest

pytest.register_assert_rewrite("tests.support")
