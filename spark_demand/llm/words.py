"""Words of a text: ASCII digits and letters in lower case, and all characters beyond ASCII."""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_KEPT = {*b"0123456789", *b"abcdefghijklmnopqrstuvwxyz", *range(128, 256)}
_TABLE = bytes(k if k in _KEPT else k + 32 if k + 32 in _KEPT and 65 <= k <= 90 else 32 for k in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """The words in order; other ASCII characters part them.  Null has none."""
    return (text or b"").translate(_TABLE).split()
