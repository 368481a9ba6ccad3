"""Synthetic text generators and rows covering the edge cases that the operators handle."""

import random

import xxhash

_SYLLABLES = "ba do fé gi ku la mi no pu ra si tö ve wu xa zo".split()


def generate_text(n_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def perturb_text(text, words_per_edit, seed):
    """Randomly replace one in every ``words_per_edit`` words of the text."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), len(words) // words_per_edit):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def resolve_texts_by_id(rows):
    """Map each non-null ID to its text, treating null text as empty and keeping the maximum text for duplicate IDs."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def spark_xxhash64(*values):
    """Reproduce Spark's ``xxhash64`` for strings and NumPy integers."""
    state = 42
    for value in values:
        if value is not None:
            state = xxhash.xxh64_intdigest(
                value.encode() if isinstance(value, str) else value.tobytes(), state
            )
    return state - (state >> 63 << 64)


EDGE_CASE_ROWS = [
    (-5, None),
    (1001, ""),
    (1002, " \t\n"),
    (1003, "one"),
    (1003, "one"),
    (1004, "two texts"),
    (1004, "under one id"),
    (None, "a row without an id"),
    (1005, "Größe 漢字\u00a0e\u0301 🙂 \x00 <|endoftext|> <|ENDOFTEXT|> <s> it's 1234"),
    (1006, "x" * 3000),
    (2**62, generate_text(120_000, seed="long")),
]
