"""A bounded cache for what is computed once for each word of a long stream."""

from __future__ import annotations

ENTRY_BYTES = 190  # what an entry takes beside the letters of its word and its value


class WordCache:
    """Keeps the results of recent words in at most ``size`` bytes.

    When new words have filled half of that, they become the old ones and the old ones before them
    go. A word that is asked for again moves to the new ones, so frequent words stay.
    """

    def __init__(self, size: int):
        self.half, self.used = size // 2, 0
        self.recent: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def get(self, word: str) -> bytes | None:
        value = self.recent.get(word)
        if value is None:
            value = self.old.get(word)
            if value is not None:
                self.put(word, value)
        return value

    def put(self, word: str, value: bytes) -> None:
        if self.used >= self.half:
            self.old, self.recent, self.used = self.recent, {}, 0
        self.recent[word] = value
        self.used += ENTRY_BYTES + 2 * len(word) + len(value)
