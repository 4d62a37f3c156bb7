"""Bit-parallel edit distance of byte strings."""

from __future__ import annotations


def closest_end(pattern: bytes, text: bytes, free_start: bool = True) -> tuple[int, int]:
    """Smallest edit distance of ``pattern`` to a part of ``text``, and the first end that has it.

    The part may begin anywhere, or with ``free_start=False`` only at the start of ``text``.
    One integer holds a whole column of the distance table as vertical differences.
    """
    size = len(pattern)
    if not size:
        return 0, 0
    masks: dict[int, int] = {}
    for k, byte in enumerate(pattern):
        masks[byte] = masks.get(byte, 0) | 1 << k
    full, top, carry = (1 << size) - 1, 1 << (size - 1), 0 if free_start else 1
    up, down, score = full, 0, size
    best, end = size, 0
    for k, byte in enumerate(text, 1):
        equal = masks.get(byte, 0)
        vertical = equal | down
        level = (((equal & up) + up) ^ up) | equal
        right_up = down | ~(level | up) & full
        right_down = up & level
        if right_up & top:
            score += 1
        elif right_down & top:
            score -= 1
        right_up = (right_up << 1 | carry) & full
        up = right_down << 1 & full | ~(vertical | right_up) & full
        down = right_up & vertical
        if score < best:
            best, end = score, k
    return best, end


def within(a: bytes, b: bytes, limit: int) -> bool:
    """Whether two strings are at most ``limit`` edits apart.

    Only a band of ``2 * limit + 1`` diagonals is kept, one bit each, so a step costs the same
    for any length. Bit ``d`` of level ``e`` says that ``e`` edits reach the current row at
    diagonal ``d - limit``.
    """
    if abs(len(a) - len(b)) > limit:
        return False
    # Equal ends never need an edit.
    low = 0
    shorter = min(len(a), len(b))
    while low < shorter and a[low] == b[low]:
        low += 1
    high = 0
    while high < shorter - low and a[-1 - high] == b[-1 - high]:
        high += 1
    a, b = a[low : len(a) - high], b[low : len(b) - high]
    if min(len(a), len(b)) <= 0:
        return max(len(a), len(b)) <= limit
    width = (1 << (2 * limit + 1)) - 1
    places: dict[int, int] = {}
    for k, byte in enumerate(b):
        places[byte] = places.get(byte, 0) | 1 << (k + limit)
    levels = [0] * (limit + 1)
    levels[0] = 1 << limit
    for e in range(1, limit + 1):
        levels[e] = levels[e - 1] | levels[e - 1] << 1 & width
    for row, byte in enumerate(a):
        equal = places.get(byte, 0) >> row & width
        before = 0
        old = 0
        for e in range(limit + 1):
            now = levels[e] & equal
            if e:
                now |= old | old >> 1 | before << 1 & width
            old, levels[e], before = levels[e], now, now
        if not levels[limit]:
            return False
    at = len(b) - len(a) + limit
    return any(level >> at & 1 for level in levels)
