import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences from a seed: words that differ from language to language."""

    def make(seed: int, words: int, language: str = "en") -> str:
        parts = {"en": ["th", "ing", "er", "on"], "de": ["sch", "keit", "ung", "zu"], "fr": ["eau", "oi", "que", "men"]}[language]
        rng = random.Random(f"{language}{seed}")
        return " ".join("".join(rng.choices(parts, k=rng.randint(2, 5))) for _ in range(words))

    return make
