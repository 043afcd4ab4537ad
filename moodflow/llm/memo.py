"""A bounded memo for work that repeats from text to text."""

from __future__ import annotations


class Memo(dict):
    """Remembers about ``limit`` results; those used lately outlive the others.

    A missing key is looked up among the previous generation.  When the
    current generation is half full it becomes the previous one.
    """

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self._half = limit // 2
        self._old: dict = {}

    def missing(self, keys: set) -> list:
        """The keys whose results are not known; known ones are brought to the current generation."""
        absent = []
        for key in keys:
            if key not in self:
                value = self._old.get(key)
                if value is None:
                    absent.append(key)
                else:
                    self[key] = value
        return absent

    def rotate(self) -> None:
        """Drop the oldest results when there are too many; call it between texts."""
        if len(self) > self._half:
            self._old = dict(self)
            self.clear()
