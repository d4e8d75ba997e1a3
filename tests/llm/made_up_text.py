"""Synthetic text generators for tests."""

import random

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zé".split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, tokens = random.Random(seed), text.split(" ")
    for new_word in words(num_edits, -seed):
        i = rng.randrange(len(tokens))
        tokens[i : i + 1] = (
            rng.choice([[new_word], [], [tokens[i], new_word]])
            or tokens[i : i + (len(tokens) == 1)]
        )
    return " ".join(tokens)
