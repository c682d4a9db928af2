"""Plain-Python statements of the cleaning and hashing rules, used as test oracles."""

from __future__ import annotations

import math
import re
import unicodedata


def is_word(ch: str) -> bool:
    return ch == "_" or unicodedata.category(ch)[0] in "LN"


def is_ws(ch: str) -> bool:
    # Python's isspace covers Unicode White_Space plus U+001C to U+001F.
    return ch.isspace()


def blank(p: str) -> bool:
    return all(is_ws(c) for c in p)


def normalise(p: str) -> str:
    if blank(p):
        return p
    s = "".join(c if (is_word(c) or c == "," or is_ws(c)) else " " for c in p)
    out = []
    i = 0
    while i < len(s):
        if s[i] == ",":
            while out and is_ws(out[-1]):
                out.pop()
            out.append(",")
            i += 1
            while i < len(s) and is_ws(s[i]):
                i += 1
        else:
            out.append(s[i])
            i += 1
    s = "".join(out)
    collapsed = []
    for c in s:
        if is_ws(c):
            if not collapsed or collapsed[-1] != " ":
                collapsed.append(" ")
        else:
            collapsed.append(c)
    return "".join(collapsed).strip(" ")


def drop_short(s: str) -> str:
    if blank(s):
        return s
    out, i = [], 0
    while i < len(s):
        if is_word(s[i]):
            j = i
            while j < len(s) and is_word(s[j]):
                j += 1
            if j - i > 3:
                out.append(s[i:j])
            i = j
        else:
            out.append(s[i])
            i += 1
    return "".join(out).strip()


def drop_stop(s: str, stops: set[str]) -> str:
    if blank(s):
        return s
    return " ".join(c.lower() for c in s.split() if c not in stops)


def clean(p: str, stops: set[str]) -> str:
    if blank(p):
        return p
    return drop_stop(drop_short(normalise(p)), stops)


def keep(cleaned: str) -> bool:
    return len(re.split(r"[ \t\n\x0b\x0c\r]+", cleaned)) > 1


def comma_format(cleaned: str) -> str:
    return "".join(piece.strip() + ", " for piece in cleaned.split(",") if piece.strip())


def paragraphs(text: str | None) -> list[str]:
    return [] if text is None else text.split("\n\n")


def tokens(text: str) -> list[str]:
    return [t for t in re.split(r"[^A-Za-z0-9_]", text.lower()) if t]


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Standard MurmurHash3 x86 32-bit, returned as a signed 32-bit integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data)
    blocks = n // 4
    for b in range(blocks):
        k = int.from_bytes(data[4 * b : 4 * b + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * blocks :]
    k = 0
    for i, byte in enumerate(tail):
        k |= byte << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket(token: str, num_features: int = 1 << 18) -> int:
    return murmur3_32(token.encode("utf-8")) % num_features


def idf(n: int, df: int) -> float:
    return math.log((n + 1) / (df + 1))
