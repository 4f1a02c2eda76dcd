"""Character models compared with Kneser-Ney estimates computed step by step from plain counts."""

import math
import random
from collections import Counter

import numpy as np

from authlens.llm.character_model import CharacterModel, fit_models


def _expected(counts, sequence):
    """Log-probability of the last character by the interpolated formula, with plain dictionaries."""
    levels = [counts]
    for _ in range(3):
        levels.append(Counter(s[1:] for s in levels[-1]))
    below = 1 / (4 * len(levels[-1]) + 256)
    for order, level in enumerate(reversed(levels), 1):
        ones, twos = (sum(n == k for n in level.values()) for k in (1, 2))
        discount = min(0.9, max(0.1, ones / (ones + 2 * twos))) if ones else 0.5
        own = {s: n for s, n in level.items() if s[:-1] == sequence[4 - order:3]}
        if not own:
            break
        below = max(0, own.get(sequence[4 - order:], 0) - discount) / sum(own.values()) + discount * len(own) / sum(own.values()) * below
    return math.log(below)


def test_models_hold_every_sequence(spark):
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdeé𝄞", [40, 20, 9, 5, 3, 1, 1], k=rng.randrange(1, 9))) for _ in range(30)) for _ in range(60)]
    rows = [("x" if i % 2 else "y", t) for i, t in enumerate(texts)] + [(None, "a"), ("x", None), ("z", ""), ("x", "a" * 50_000)]
    models = fit_models(spark.createDataFrame(rows, "name string, text string").repartition(6))
    assert list(models) == ["x", "y"]
    for name, model in models.items():
        counts = Counter(p[i:i + 4] for n, t in rows if n == name for w in (t or "").split() for p in [f"   {w} "] for i in range(len(p) - 3))
        assert len(model.values[4][0]) == len(counts)
        for sequence in [*rng.sample(sorted(counts), 40), "abqa", "q   ", "   q", "aaa𝄞", "zzzz"]:
            assert math.isclose(model.next_character(sequence), _expected(counts, sequence), rel_tol=1e-9)
    assert CharacterModel().log_probability(np.zeros((2, 4), np.uint32)).tolist() == [-math.log(256)] * 2
    assert fit_models(spark.createDataFrame([], "name string, text string")) == {}
