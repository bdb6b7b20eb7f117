"""Made-up credentials of many shapes, planted in texts so that a tagger can learn what they look like.

Nothing here is a real credential: all are drawn at random, by a generator that each text seeds itself.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Callable

DIGITS, SMALL, UPPER = string.digits, string.ascii_lowercase, string.ascii_uppercase
ALPHABETS = (DIGITS + SMALL + UPPER, DIGITS + SMALL, DIGITS + UPPER, DIGITS + "ABCDEF", DIGITS + SMALL + UPPER + "+/", DIGITS + SMALL + UPPER + "-_", SMALL + UPPER)
NAMES = ("password", "Password", "passwd", "secret", "client secret", "token", "access token", "api_key", "apikey", "private key", "credential", "auth", "Authorization: Bearer", "bearer")
GIVEN = (": ", ":", "=", " = ", " ", "\t", " is ")
# Planted in each text, so many of each.
SECRETS, HARMLESS = 3, 3
_GAP = re.compile(r"\s")


def _code(rng: random.Random, least: int, most: int, alphabet: str | None = None) -> str:
    return "".join(rng.choices(alphabet or rng.choice(ALPHABETS), k=rng.randint(least, most)))


def _secret(rng: random.Random, word: Callable[[], str]) -> tuple[str, str]:
    """What stands before a secret, and the secret."""
    kind = rng.randrange(8)
    if kind == 0:
        return "", f"{_code(rng, 4, 4, UPPER)}{_code(rng, 14, 18, DIGITS + UPPER)}{rng.choice(' :')}{_code(rng, 38, 44, ALPHABETS[4])}"
    if kind == 1:
        return "", f"{_code(rng, 2, 6, SMALL)}{rng.choice('_-')}{_code(rng, 20, 44, rng.choice(ALPHABETS[:2]))}"
    if kind == 2:
        return rng.choice(["", "token: ", "Bearer "]), ".".join(_code(rng, 16, 60, ALPHABETS[5]) for _ in range(3))
    if kind == 3:
        # A name and a plain word: whether the name is part of the same word depends on what is between.
        return rng.choice(NAMES[:4]) + rng.choice(GIVEN[:4]), (word() + rng.choice(["", _code(rng, 1, 4, DIGITS), "!"]))
    if kind == 4:
        return rng.choice(["passphrase", "Passphrase"]) + rng.choice(GIVEN[:1]), " ".join(word() for _ in range(rng.randint(3, 6)))
    if kind == 5:
        return f"{_code(rng, 4, 8, SMALL)}://{_code(rng, 4, 8, SMALL)}:", f"{_code(rng, 8, 20)}@{_code(rng, 4, 9, SMALL)}.{_code(rng, 2, 3, SMALL)}"
    return rng.choice(NAMES) + rng.choice(GIVEN), _code(rng, 16, 64)


def _harmless(rng: random.Random, word: Callable[[], str]) -> str:
    """Text that looks a little like a secret and is none."""
    number = rng.randint(1, 9999)
    return rng.choice(
        [
            f"{rng.choice(NAMES).split(':')[0]}{rng.choice(['', ',', '.', 's'])}",
            f"the {rng.choice(NAMES[:7])} was {word()}",
            f"20{number % 30:02d}-0{number % 9 + 1}-1{number % 9}T0{number % 9}:15:{number % 50 + 10}",
            f"https://www.{word()}.example.com/{word()}-{word()}/{number}?page={number % 7}",
            f"{word()}.{word()}{number % 99}@mail{number % 9}.example.com",
            f"+{number % 90 + 10}-{_code(rng, 3, 3, DIGITS)}-{_code(rng, 4, 7, DIGITS)}",
            f"{word()}_{_code(rng, 8, 8, DIGITS)}_{number}.{rng.choice(['jpg', 'csv', 'pdf'])}",
            f"{word()}-{number % 20}.{number % 10}.{number % 30}",
        ]
    )


def with_made_up_secrets(text: str) -> tuple[str, list[tuple[int, int]]]:
    """``text`` with made-up secrets and harmless look-alikes between its words, and where the secrets start and end."""
    rng = random.Random(zlib.crc32(text.encode()))
    words = [x for x in re.findall(r"[^\W\d_]{3,}", text[:4000])] or ["plain"]
    planted = [_secret(rng, lambda: rng.choice(words)) for _ in range(SECRETS)] + [(_harmless(rng, lambda: rng.choice(words)), "") for _ in range(HARMLESS)]
    rng.shuffle(planted)
    gaps = []
    for _ in planted:
        gap = _GAP.search(text, rng.randrange(len(text) + 1))
        gaps.append(gap.start() if gap else len(text))
    parts, spans, size, done = [], [], 0, 0
    for at, (lead, secret) in zip(sorted(gaps), planted, strict=True):
        before = f"{text[done:at]} {lead}"
        size += len(before)
        if secret:
            spans.append((size, size + len(secret)))
        parts += [before, secret]
        size, done = size + len(secret), at
        if done == len(text):
            parts.append(" ")
            size += 1
    return "".join([*parts, text[done:]]), spans
