import random

from alertlens.llm.repeated_passages import remove_repeated_passages


def brute_force(rows, window):
    """Look up every window among all that start before it."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone[i : i + window] = [True] * window
            seen.add(key)
        out[doc_id] = (len(words), sum(gone), b" ".join(x for x, g in zip(words, gone) if not g).decode())
    return out


def check(spark, rows, window=20):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(df, window).collect()}
    assert found == brute_force(rows, window)
    return found


def test_random_passages_match_brute_force(spark):
    rnd = random.Random(4)
    word = lambda: rnd.choice("abcdefgh") + str(rnd.randrange(40))
    shared = [[word() for _ in range(n)] for n in (19, 20, 21, 33, 60)]
    rows = []
    for i in range(160):
        text = []
        for _ in range(rnd.randrange(6)):
            text += [word() for _ in range(rnd.randrange(30))] + (rnd.choice(shared) if rnd.random() < 0.6 else [])
        rows.append((i * 7919 % 1009, rnd.choice([" ", "\n", " \t"]).join(text)))
    found = check(spark, rows)
    assert sum(x[1] for x in found.values()) > 1000


def test_one_text_repeating_itself_and_many_copies(spark):
    loop = " ".join(["x", "y", "z"] * 30)
    long = " ".join(f"w{i}" for i in range(20000))
    check(spark, [(i, loop) for i in range(50)] + [(100, long), (101, long), (102, None), (103, ""), (104, "only a few")])


def test_empty_table_and_null_ids(spark):
    df = spark.createDataFrame([], "doc_id long, text string, chunk int, hashes string")
    assert remove_repeated_passages(df).count() == 0
    text = " ".join(map(str, range(25)))
    df = spark.createDataFrame([(None, text, 1), (5, text, 2), (5, text, 3)], "doc_id long, text string, chunk int")
    rows = [(r.doc_id, r.n_removed) for r in remove_repeated_passages(df).collect()]
    assert sorted(rows, key=str) == [(5, 25), (5, 25), (None, 0)]
