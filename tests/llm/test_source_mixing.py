import random

import pytest

from alertlens.llm.source_mixing import mix_sources, mixed_documents


def shared_out(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Share out by weight, cut what is above the limit, and share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, full = share * sum(sizes.values()), set()
    while True:
        rest = [s for s in names if s not in full]
        pool = left - sum(most * sizes[s] for s in full)
        target = {s: most * sizes[s] if s in full else pool * weight[s] / sum(weight[r] for r in rest) for s in names}
        above = {s for s in rest if target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("seed", range(3))
def test_targets_and_budgets(spark, seed):
    rnd = random.Random(seed)
    names = ["a", "B", "é", "zz", "", None, "long"][: 4 + seed]
    rows = [(i, "w " * rnd.randrange(40), rnd.choice(names + ["a"] * 5)) for i in range(900)] + [(-1, None, "nothing"), (-2, " \n", None)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int")
    found = mix_sources(df).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    target = shared_out(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert all(0 <= target[s] - taken[s] < 1 + 1e-6 for s in sizes)
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(df.repartition(7)).collect()))


def test_mixed_texts_hold_the_words_taken(spark):
    rows = [(i, f"\n{i} a\tb  c {i}", "xyz"[i % 3]) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {r.doc_id: r.taken for r in mix_sources(df).collect() if r.taken}
    texts, words = dict((r[0], r[1]) for r in rows), {}
    for r in mixed_documents(df).collect():
        assert texts[r.doc_id].startswith(r.text)
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    assert words == taken


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
