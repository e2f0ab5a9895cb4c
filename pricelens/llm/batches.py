"""Working through large batches of texts in small pieces."""

from __future__ import annotations

from collections.abc import Iterator

#: Characters of text split into words at a time.
PIECE_CHARACTERS = 1_000_000


def in_pieces(texts: list[str | None], characters: int = PIECE_CHARACTERS) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of about so many characters; no text is cut."""
    piece, size = [], 0
    for text in texts:
        piece.append(text or "")
        size += len(piece[-1])
        if size >= characters:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece
