"""A bounded memory of computed values."""

from __future__ import annotations


class Memo(dict):
    """Values by string, computed on first use by ``compute``.

    It keeps the last ``KEPT`` values used at least and twice as many at most, and
    forgets strings longer than ``LONGEST``, so its size has a bound.
    """

    KEPT, LONGEST = 100_000, 64

    def __init__(self):
        super().__init__()
        self.older: dict = {}

    def __missing__(self, key: str):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= self.LONGEST:
            if len(self) >= self.KEPT:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value
