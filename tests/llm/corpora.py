"""Small made-up corpora for the tests, with odd rows."""

import random

WORD_SPACE = " \t\n\x0b\x0c\r"


def made_up_texts(count: int, seed: int = 0) -> list[tuple]:
    """Documents with copies, shared passages, long and empty texts, nulls and odd spacing."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(40)] + ["é", "слово", "a b", "the", "of"]

    def prose(length):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "\n", "\t ", "  "]) for _ in range(length))

    shared = [prose(30) for _ in range(4)]
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, prose(3000)), (None, shared[0])]
    for i in range(5, count):
        text = prose(rng.randint(1, 80))
        if rng.random() < 0.4:
            text += rng.choice(shared) + prose(5)
        if rng.random() < 0.2 and rows[-1][1]:
            text = rng.choice([r[1] for r in rows if r[1]])
        rows.append((i * 3 % 1009, text))
    return rows
