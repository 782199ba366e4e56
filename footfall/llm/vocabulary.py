"""Shared tokenizer utilities: vocabulary loading and tries."""

import os
from collections import deque
from collections.abc import Hashable, Iterable, Iterator
from pathlib import Path

from sentencepiece.sentencepiece_model_pb2 import ModelProto

# The marker SentencePiece uses to represent a space within a piece.
SPACE_MARK = "▁"

_DEFAULT_MODEL = "piece_bpe_32k.model"


def vocabulary_path(path: str | None) -> Path:
    """Return ``path`` if given, otherwise the path of the default model in ``TOKENIZER_DIR``."""
    if path:
        return Path(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a vocabulary file, or set TOKENIZER_DIR to a folder that holds {_DEFAULT_MODEL}"
        )
    return Path(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)


def read_piece_model(path: Path) -> ModelProto:
    """Parse a SentencePiece ``.model`` file."""
    return ModelProto.FromString(path.read_bytes())


class Trie:
    """A trie whose nodes are numbered from 0, roots first. Each node maps symbols to its children."""

    def __init__(self, roots: int = 1):
        self._roots = roots
        self.children: list[dict[Hashable, int]] = [{} for _ in range(roots)]

    def add(self, symbols: Iterable[Hashable], node: int = 0) -> int:
        """Insert ``symbols`` starting at ``node``, creating nodes as needed, and return the final node."""
        for symbol in symbols:
            node = self.children[node].setdefault(symbol, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def edges(self) -> Iterator[tuple[int, Hashable, int]]:
        """Yield every ``(parent, symbol, child)`` edge in breadth-first order."""
        queue = deque(range(self._roots))
        while queue:
            parent = queue.popleft()
            queue.extend(self.children[parent].values())
            for symbol, child in self.children[parent].items():
                yield parent, symbol, child
