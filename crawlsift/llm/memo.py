"""A bounded store of results, for functions that see the same words again and again."""

from __future__ import annotations

from collections.abc import Callable


# Longer keys, such as pages of encoded data without a space, are computed each time.
LONGEST_KEY = 1000


class Memo(dict):
    """``memo[key]`` is ``compute(key)``, computed once. A full memo starts anew and long keys aren't
    kept, so that its memory doesn't grow with the input."""

    def __init__(self, compute: Callable, most: int = 500_000):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        if len(key) > LONGEST_KEY:
            return self.compute(key)
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value
