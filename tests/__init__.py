"""Test suite. ``support`` provides input tables and independently computed expected results."""

import pytest

pytest.register_assert_rewrite("tests.support")
