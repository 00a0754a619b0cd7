"""Ids one typing error apart, against every pair of made-up ids."""

import collections
import itertools
import random

from feedloom.operators.near_ids import misspelt_ids


def _one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    at = [i for i in range(len(a)) if a[i] != b[i]]
    return len(at) == 1 or (len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]])


def test_pairs_match_brute_force(spark):
    draw = random.Random(2)
    made = []
    for _ in range(40):
        text = "".join(draw.choice("012") for _ in range(11))
        made.append(text)
        for _ in range(4):
            i, c = draw.randrange(10), draw.choice("019x\U0001f600é ")
            made.append(draw.choice([
                text[:i] + c + text[i + 1 :], text[:i] + text[i + 1 :], text[:i] + c + text[i:],
                text[:i] + text[i + 1] + text[i] + text[i + 2 :], text[:i] + text[i + 1 :] + c + c,
            ]))
    made += ["", "Null", "None", None, "   ", " 00000000000 ", "00000000000", "0000000000", "000000000000", "00000000000\n", "1"] + made[:9]
    counts = collections.Counter(t.strip(" ") for t in made if t is not None)
    ids = [t for t in counts if t not in ("", "Null", "None")]

    def good(t):
        return len(t) == 11 and t.isascii() and t.isdigit()

    want = {(*sorted(p), *(counts[t] for t in sorted(p))) for p in itertools.combinations(ids, 2) if any(map(good, p)) and _one_apart(*p)}
    got = [tuple(r) for r in misspelt_ids(spark.createDataFrame([(t, "x") for t in made], "cve_nss string, id string")).collect()]
    assert len(want) > 100 and set(got) == want and len(got) == len(want)


def test_shortened_ids_are_never_broadcast(spark, capsys):
    misspelt_ids(spark.createDataFrame([("00000000000",), ("00000000001",)], "cve_nss string")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
