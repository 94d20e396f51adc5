"""Results and numbers for repeated texts, so that each is worked on once."""
from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

import numpy as np

KEPT_LENGTH = 64  # of texts that are worth keeping


class Kept(dict):
    """Results by text, computed when first asked for.  When full, what was not
    used since the last time is forgotten, so frequent texts stay."""

    def __init__(self, compute: Callable[[str], Any], size: int = 80_000):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, text: str) -> Any:
        value = self.older.get(text)
        if value is None:
            value = self.compute(text)
        if len(text) <= KEPT_LENGTH:
            if len(self) >= self.size // 2:
                self.older = dict(self)
                self.clear()
            self[text] = value
        return value


class Numbers(dict):
    """Numbers texts from 0 in the order of their first use."""

    def __init__(self):
        super().__init__()
        self._fresh: list[str] = []

    def __missing__(self, text: str) -> int:
        number = self[text] = len(self)
        self._fresh.append(text)
        return number

    def of(self, texts: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, texts), np.int64, len(texts))

    def fresh(self) -> list[str]:
        """Texts numbered since the last call, in order."""
        fresh, self._fresh = self._fresh, []
        return fresh


def grown(rows: np.ndarray, more: np.ndarray | Iterable) -> np.ndarray:
    """Rows with more of them at the end."""
    return np.concatenate([rows, np.asarray(more, rows.dtype).reshape(-1, *rows.shape[1:])])
