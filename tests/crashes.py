"""Fault injection that simulates a process crash between two directory moves."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from playstrata.sources.storage import Folder


@contextmanager
def dying_after(moves: int) -> Iterator[None]:
    """Allow ``moves`` directory moves, crash on the next, and assert that the block is aborted."""
    original_move = Folder._move_to
    move_counter = itertools.count()

    def move_or_crash(source: Folder, target: Folder) -> None:
        if next(move_counter) == moves:
            raise SystemExit
        original_move(source, target)

    with patch.object(Folder, "_move_to", move_or_crash), pytest.raises(SystemExit):
        yield
