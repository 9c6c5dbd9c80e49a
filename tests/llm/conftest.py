import random

import pytest

WORDS = [a + b for a in "ka lo mi ru te sa no vi".split() for b in "ba den fir gol hum jat kes lim mon por".split()]


@pytest.fixture()
def prose():
    """Makes up a text of so many words for a seed."""
    return lambda seed, n: " ".join(random.Random(seed).choices(WORDS, k=n))
