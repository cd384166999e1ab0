"""The filter audit against a count over all documents for every order, on made-up rows."""

from itertools import permutations

from supply_metrics.llm.filter_audit import filter_interactions
from supply_metrics.llm.term_matrix import SHARD_BYTES, row_totals, term_matrix

LONG = " ".join(f"word{i}" for i in range(250))
TEXTS = [
    (1, LONG, "en"), (2, LONG, "en"), (3, LONG, "de"), (4, "the " * 250, "en"), (5, "SHOUT " * 20, "en"), (6, "", None), (7, None, ""),
    (8, LONG + " 5 $", "de"), (9, LONG.upper(), "de"), (10, "a b c #", "fr"), (11, "the " * 250, "fr"), (11, "the " * 250, "fr"), (None, LONG, "fr"),
    (12, "short text", "fr"), (13, "Ä " * 300 + "|", "en"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (5, 1, None), (5, 0, 1), (8, 1, 0), (77, 1, 1), (None, 1, 1), (12, None, None)]


def failed(doc, first):
    text = doc[1] or ""
    words = text.encode().split()
    return {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
        "E": doc[0] is not None and doc[0] > first[text],
    }


def expected():
    first = {}
    for i, text, _ in TEXTS:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    out = {}
    for part in {lang or "" for *_, lang in TEXTS}:
        docs = [(failed(d, first), any(l[0] == d[0] and l[1] == 1 for l in LABELS if l[0]), any(l[0] == d[0] and l[2] == 1 for l in LABELS if l[0]))
                for d in TEXTS if (d[2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if d[0][f]]
                left = [d for d in left if not d[0][f]]
                shapley[f] += len(gone)
                failing = [d for d in docs if d[0][f]]
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(sum(d[0].values()) == 1 for d in failing),
                    sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return out


def test_every_order_equals_brute_force(spark):
    docs = spark.createDataFrame([(*d, "x") for d in TEXTS], "doc_id long, text string, lang string, id string").repartition(3)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    rows = filter_interactions(docs, labels).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in rows} == expected()
    assert len(rows) == 4 * 600


def test_no_documents(spark):
    assert filter_interactions(spark.createDataFrame([], "doc_id long, text string, lang string"),
                               spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_matrix_has_one_number_for_each_word(spark):
    docs = spark.createDataFrame([(i, t) for i, t, _ in TEXTS], "name long, text string").repartition(4)
    matrix, dictionary = term_matrix(docs)
    word = {r.number: bytes(r.word) for r in dictionary.collect()}
    assert len(set(word.values())) == len(word) == len({w for _, t, _ in TEXTS for w in (t or "").encode().split()})
    got = []
    for r in matrix.collect():
        for doc, a, b in zip(r.docs, r.starts, r.starts[1:]):
            got.append((doc.name or 0, sorted((word[r.numbers[t]], n) for t, n in zip(r.terms[a:b], r.counts[a:b]))))
    count = lambda words: sorted((w, words.count(w)) for w in set(words))
    assert sorted(got) == sorted((i or 0, count((t or "").encode().split())) for i, t, _ in TEXTS)
    assert {(r.name, r.n_words, r.n_distinct) for r in row_totals(matrix).collect()} == {
        (i, len((t or "").encode().split()), len(set((t or "").encode().split()))) for i, t, _ in TEXTS}


def test_long_texts_lie_in_many_shards(spark):
    # Made-up texts of 100 kB each: a shard is one row in memory, so its size may not depend on the number of documents.
    docs = spark.range(40).selectExpr("id AS name", "repeat(concat('word', id, ' '), 100000 div length(concat('word', id, ' '))) AS text").coalesce(1)
    matrix, _ = term_matrix(docs)
    held = [r.n for r in matrix.selectExpr("size(docs) AS n").collect()]
    assert sum(held) == 40 and max(held) <= SHARD_BYTES // 90_000 + 1
    assert {(r.name, r.n_words, r.n_distinct) for r in row_totals(matrix).collect()} == {(i, 100_000 // len(f"word{i} "), 1) for i in range(40)}
