"""Periodic runs against a direct comparison at every distance, on made-up word sequences."""

from __future__ import annotations

import random

import pytest

from aerolake.llm.periods import collapse_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by comparing all words with those any distance on."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(6, 4 * period):
                found.setdefault((i, j + period - i), period)
            i = max(j, i + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def sequence(rng: random.Random) -> list[str]:
    out = []
    for _ in range(rng.randint(0, 5)):
        kinds = rng.choice([2, 3, 50])
        if rng.random() < 0.6:
            part = [str(rng.randrange(kinds)) for _ in range(rng.choice([1, 2, 5, 9, 10, 11, 12, 15, 16, 17, 24, 25, 38, 60, 100]))]
            out += (part * 7)[:int(len(part) * rng.uniform(2, 6))]
        else:
            out += [str(rng.randrange(kinds)) for _ in range(rng.randint(0, 60))]
    return out


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    found = [" ".join(sequence(rng)) for _ in range(150)]
    long = [str(rng.randrange(900)) for _ in range(700)]
    return [*found, *found[:3], None, "", " \n\t ", "é " * 6, "a a a a a", "x\t\ny " * 9, " ".join(long * 5 + ["end"] + long)]


def test_runs_match_a_plain_search(spark, texts):
    docs = spark.createDataFrame([(i % 90, i, t, "old") for i, t in enumerate(texts)],
                                 "doc_id long, n int, text string, run_collapsed string").repartition(3)
    seen = 0
    for row in collapse_runs(docs).collect():
        text, words = texts[row["n"]], (texts[row["n"]] or "").encode().split()
        runs = plain_runs(words)
        assert [tuple(r) for r in row["run_spans"]] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        left = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        assert row["run_collapsed"] == (None if text is None else left) and row["text"] == text
        seen += len(runs)
    assert seen > 100


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "text string")).count() == 0
