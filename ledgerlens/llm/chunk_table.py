"""What a tokenizer makes of each distinct chunk of text, computed once and looked up after that."""

from __future__ import annotations

from collections.abc import Callable


class ChunkTable(dict):
    """Chunk -> result, for the chunks of recent texts.

    When ``limit`` chunks are held they become the old half; those asked for
    again move back, the others go when the next half is full.
    """

    def __init__(self, compute: Callable[[list[str]], list], limit: int = 250_000):
        super().__init__()
        self.compute, self.limit, self.old = compute, limit, {}

    def learn(self, wanted: set[str]) -> None:
        """Make sure that the table has these chunks."""
        if len(self) > self.limit:
            self.old = dict(self)
            self.clear()
        new = wanted - self.keys()
        again = new & self.old.keys()
        self.update((c, self.old[c]) for c in again)
        new = list(new - again)
        self.update(zip(new, self.compute(new), strict=True))
