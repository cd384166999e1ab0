"""Repeated passages against a search for every string, over made-up texts."""

import random

import numpy as np
import pytest

from supply_metrics.llm.repeated_passages import bytes_left, find_repeats
from supply_metrics.llm.run_length_index import match_ends


def longest_matches(texts):
    for i, t in enumerate(texts):
        for p in range(len(t)):
            best = 0
            for j, u in enumerate(texts):
                for q in range(len(u)):
                    if (i, p) != (j, q):
                        n = 0
                        while p + n < len(t) and q + n < len(u) and t[p + n] == u[q + n]:
                            n += 1
                        best = max(best, n)
            yield best


def test_index_finds_the_longest_match_of_each_position():
    random.seed(1)
    for letters in (b"a", b"ab", b"ab\x00\xff") * 20:
        texts = [bytes(random.choices(letters, k=random.randint(1, 20))) for _ in range(random.randint(1, 5))]
        matched, left = match_ends(np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts]), np.zeros(len(texts), bool))
        assert np.maximum(matched, 0).tolist() == list(longest_matches(texts))
        assert left.tolist() == [len(t) - p for t in texts for p in range(len(t))]


def removed(texts, length):
    """The removed bytes of each text, by counting all strings."""
    counts = {}
    for t in texts:
        for p in range(len(t) - length + 1):
            counts[t[p:p + length]] = counts.get(t[p:p + length], 0) + 1
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - length + 1):
            gone[p:p + length] |= counts[t[p:p + length]] > 1
        out.append(gone)
    return out


@pytest.mark.parametrize("most_pieces", [None, 3])
def test_equals_a_count_of_all_strings(spark, most_pieces):
    random.seed(3)
    words = [f"wörd{i}" for i in range(300)]
    text = lambda n: " ".join(random.choices(words, k=n))
    common, other = text(12), text(30)
    texts = [text(random.randint(0, 40)) + " " + random.choice([common, other, other[:70], ""]) + text(random.randint(0, 40)) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1][:-5] + "x", None, None, "", "a" * 900, "ab" * 55, " " * 60, other, text(4000) + other]
    rows = [(i, t, f"s{i % 3}", [i]) for i, t in enumerate(texts)] + [(5, texts[5], "s", [0]), (7, text(30), "s", [0]), (None, common, "s", [0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, content string, repeats array<int>").repartition(6)
    got = find_repeats(docs, 60, most_pieces).select("doc_id", "text", "content", "repeats", bytes_left().alias("left")).collect()
    whole = [(r[1] or "").encode() for r in rows]
    expected = []
    for (i, t, c, _), data, gone in zip(rows, whole, removed(whole, 60)):
        edge = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).tolist()
        expected.append((str(i), t or "", c, list(zip(edge[::2], edge[1::2])), bytes(np.frombuffer(data, np.uint8)[~gone])))
    assert sorted((str(r.doc_id), r.text or "", r.content, [tuple(x) for x in r.repeats], bytes(r.left)) for r in got) == sorted(expected)


def test_bytes_that_recur_at_short_intervals_are_found_in_a_single_text(spark):
    random.seed(4)
    noise = lambda n: "".join(random.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    texts = [noise(80) + noise(k) * (100 // k + 1) + noise(80) for k in range(5, 40)]
    rows = find_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 60).collect()
    got = {r.doc_id: {p for x in r.repeats for p in range(x.start, x.end)} for r in rows}
    assert got == {i: set(np.flatnonzero(gone).tolist()) for i, gone in enumerate(removed([t.encode() for t in texts], 60))}
    assert all(got.values())


def test_no_documents(spark):
    assert find_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
