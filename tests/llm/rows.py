"""Small document tables for the operator tests, made up for them."""

from __future__ import annotations

import random

COMMON = "the of and a to in is it for on".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(COMMON) if rng.random() < 0.4 else "".join(rng.choices("abcdeghilmnorstu", k=rng.randint(3, 9)))
                    for _ in range(n))


def documents(seed: int = 1) -> list[tuple]:
    """(doc_id, text, source, n_dropped): prose, copies, near copies, shared lines and odd rows.

    ``n_dropped`` clashes with a result column of the line dedup on purpose.
    """
    rng = random.Random(seed)
    texts = ["\n".join(sentence(rng, rng.randint(5, 40)) for _ in range(rng.randint(1, 6))) for _ in range(40)]
    texts += texts[:5] + [t + " Changed" for t in texts[5:12]]
    texts += [f"{sentence(rng, 60)}\n  All Rights\tReserved \n{sentence(rng, 9)}" for _ in range(12)]
    texts += [None, "", "", " \t ", "\n\n", "ü", "é" * 60, "=" * 300, sentence(rng, 20_000), "A" * 49, "A" * 50, "b " * 80]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, 5) for i, t in enumerate(texts)]
    return rows + [rows[3], (None, texts[4], "s1", None), (None, None, None, None)]


DOCUMENTS = "doc_id long, text string, source string, n_dropped int"
