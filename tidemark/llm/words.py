"""Fast word splitting for operators that run in Python workers."""

from __future__ import annotations

#: Bytes of a UTF-8 text after lower-casing: digits, a-z and everything beyond ASCII make words.
_WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def letter_words(text: str | None) -> list[bytes]:
    """Words of digits, A-Z and non-ASCII characters, with A-Z lower-cased, as UTF-8."""
    if not text:
        return []
    return text.encode("utf-8", "surrogatepass").lower().translate(_WORD_BYTES).split()
