"""Streams that carry whole texts or keep state by order do no more work than they need to. All rows are made up."""

from __future__ import annotations

import os
from datetime import datetime

import pandas as pd
from shoplens.streaming.order_totals import PLACE, VERSION, move_order


class State:
    """An order's state outside a stream."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def rows(*values):
    return pd.DataFrame(list(values), columns=["id", *VERSION, *PLACE])


def test_an_order_moves_between_groups():
    state = State()
    first, paid, gone = (
        ("7", 10, 1, 0, 5, "08", "1001", 1, 1, 250), ("7", 20, 2, 0, 5, "08", "1002", 1, 0, 0), ("7", 30, 3, 0, 5, "08", "1002", 0, 0, 0)
    )
    moved = [m for f in move_order(("7",), iter([rows(first)]), state) for m in f.itertuples(index=False, name=None)]
    assert moved == [first[4:]]
    moved = [m for f in move_order(("7",), iter([rows(first), rows(paid)]), state) for m in f.itertuples(index=False, name=None)]
    assert moved == [paid[4:], (5, "08", "1001", -1, -1, -250)]
    assert list(move_order(("7",), iter([rows(first)]), state)) == []
    moved = [m for f in move_order(("7",), iter([rows(gone)]), state) for m in f.itertuples(index=False, name=None)]
    assert moved == [(5, "08", "1002", -1, 0, 0)]


def test_an_order_that_was_never_in_a_group_makes_no_frame():
    assert list(move_order(("7",), iter([rows(("7", 10, 1, 0, 0, "", "", 0, 0, 0))]), State())) == []
