import pytest

from playstrata.operators.skew import SkewedKey


@pytest.fixture(params=[(), ("a",)], ids=["no hot key", "hot key"])
def key(request: pytest.FixtureRequest) -> SkewedKey:
    """Return a ``SkewedKey`` for the ``key`` column, with and without ``a`` as a hot key."""
    return SkewedKey("key", request.param)
