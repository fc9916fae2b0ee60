"""Whether the first cell of a check query counts as "ready".

Not ready: NULL, false, any numeric zero, an empty string or array, and the
exact strings '0', 'False' and 'None'. Everything else is ready, including
'false', '0.0', negative numbers and NaN. The value's own type decides, so a
false boolean is not mistaken for the text 'false'.
"""

from __future__ import annotations

import decimal
from typing import Any

# Exact texts that read as "not ready".
FALSY_TEXTS = ("0", "False", "None")


def is_truthy(value: Any) -> bool:
    """Truth of one collected cell, by its Python type."""
    if value is None:
        return False
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float, decimal.Decimal)):
        return value != 0  # NaN differs from 0, so it is ready
    if isinstance(value, str):
        return value != "" and value not in FALSY_TEXTS
    if isinstance(value, (list, bytes, bytearray)):
        return len(value) > 0
    return True
