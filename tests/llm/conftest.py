from __future__ import annotations

import random

import pytest

SYLLABLES = ["ta", "re", "mi", "so", "la", "ko", "ne", "vu", "É", "ß", "zi", "Qu"]


@pytest.fixture
def prose():
    """Invented prose: `prose(seed, words)` from a small vocabulary, with varied white space."""

    def make(seed: int, n: int, vocabulary: int = 400) -> str:
        rng = random.Random(seed)
        names = ["".join(random.Random(i).choices(SYLLABLES, k=1 + i % 4)) for i in range(vocabulary)]
        return "".join(rng.choice(names) + rng.choice([" ", " ", " ", "  ", "\n", "\t"]) for _ in range(n))

    return make
