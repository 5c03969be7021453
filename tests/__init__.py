import pytest

pytest.register_assert_rewrite("tests.plane", "tests.support")
