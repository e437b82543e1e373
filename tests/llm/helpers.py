"""Small tables with odd rows for the text operators."""

import random


def texts(seed=0, n=60):
    """Invented word sequences with copies, near copies and shared passages; then odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    found = []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.choice([1, 2, 30, 200, 600]))
        if i % 5 == 4:
            words = found[i - 4].split()
            words[len(words) // 2] = "changed" if i % 10 == 9 else words[len(words) // 2]
        text = " ".join(words)
        found.append(f"{text}\n{passage}\nA common line." if i % 7 == 3 else text)
    return [*found, None, "", " \t\n", "é😀 ÀÉ x\n\n", found[2], "x" * 3000, "word " * 30_000]


def sentences(seed, n):
    """Invented sentences without repeated runs of words."""
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices("aeioulmnrst", k=6)) for _ in range(9)).capitalize() + "." for _ in range(n)]


def frame(spark, rows):
    """(id, body) with more columns whose names the operators use themselves."""
    schema = "id long, body string, key string, text int, row string, hash long, size string, kept string, shard string"
    return spark.createDataFrame([(i, t, "k", 1, "r", 2, "s", None, "old") for i, t in rows], schema)
