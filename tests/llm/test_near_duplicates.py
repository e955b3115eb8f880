import random

import pytest

from alertlens.llm import near_duplicates as nd


def ngrams(text, n=5):
    words = (text or "").split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}


def brute_force(rows, threshold=0.8):
    """Compare every two documents, then walk along the links."""
    sets = {i: ngrams(t) for i, t in rows}
    links = {i: [j for j in sets if j != i and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])] for i in sets}
    group = {}
    for i in sorted(sets):
        todo = [] if i in group else [i]
        while todo:
            j = todo.pop()
            if j not in group:
                group[j] = i
                todo += links[j]
    return {i: (group[i], len(links[i])) for i in sets}


@pytest.mark.parametrize("block", [512, 7])
def test_links_and_groups_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    rnd = random.Random(5)
    rows = []
    for base in range(12):
        text = [f"b{base}w{rnd.randrange(500)}" for _ in range(150)]
        for _ in range(rnd.choice([1, 2, 3, 30])):
            copy = list(text)
            for _ in range(rnd.choice([0, 0, 1, 2])):
                copy[rnd.randrange(150)] = f"n{rnd.randrange(10**6)}"
            rows.append((len(rows) * 31 % 997, " ".join(copy)))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "two words"), (2004, "two  words"), (2005, "three")]
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, a int, keys string")
    found = {r.doc_id: (r.group_id, r.links) for r in nd.near_duplicates(df, recall=0.9999).collect()}
    assert found == brute_force(rows)


def test_only_documents_with_a_near_copy_that_stays_are_dropped(spark):
    rnd = random.Random(8)
    rows = []
    for chain in range(6):  # neighbours are similar, the ends of a chain aren't
        text = [f"c{chain}w{i}" for i in range(100)]
        for step in range(rnd.choice([2, 8, 12])):
            text = text[4:] + [f"c{chain}n{step}w{i}" for i in range(4)]
            rows.append((rnd.randrange(10**6), " ".join(text), "x"))
    rows += [(7, None, "x"), (8, "", "x"), (None, "no id", "x")]
    kept = {r.doc_id for r in nd.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, group_id string"), recall=0.9999).collect()}
    sets = {i: ngrams(t) for i, t, _ in rows if i is not None}
    near = {i: {j for j in sets if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    assert None in kept and len(kept) < len(rows)
    assert all((i in kept) != bool(near[i] & kept) for i in sets)


def test_dropping_near_copies_takes_few_intermediate_tables(spark, monkeypatch):
    written = []
    monkeypatch.setattr(nd, "materialize", lambda df, label: written.append(label) or df.localCheckpoint())
    words = [f"w{i}" for i in range(164)]
    order = [0, 5, 2, 6, 1, 7, 3, 8, 4]  # a chain of similar texts, each second one smaller than both its neighbours
    rows = [(i, " ".join(words[8 * at : 8 * at + 100])) for at, i in enumerate(order)]
    kept = {r.doc_id for r in nd.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), recall=0.9999).collect()}
    assert kept == {0, 1, 2, 3, 4} and len(written) == 6


def test_empty_table_and_odd_rows(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    df = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    assert [(r.doc_id, r.group_id, r.copies) for r in nd.near_duplicates(df).collect()] == [(1, 1, 2)] * 2


def test_bands_reach_the_recall():
    for threshold in (0.5, 0.8, 0.95, 1.0):
        rows, bands = nd.bands_for(threshold, 0.99)
        assert 1 - (1 - threshold**rows) ** bands >= 0.99 and rows * bands <= 64


def test_long_chains_form_one_group(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 101)]
    found = {r.doc_id: r.group_id for r in nd.connected_groups(spark.createDataFrame(edges, "doc_id long, other long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}
