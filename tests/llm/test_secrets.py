"""Secrets by pattern and by learned format.  All credentials here are random strings made up for the tests."""

import random

import pyarrow as pa
from quarry.llm.secrets import candidates, column_bytes, learn_secrets, secrets

HEX, KEY = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
WORDS = "the river runs under old bridges toward distant mountains while travellers wonder about yesterday".split()


def made_up(r: random.Random, letters: str, n: int) -> str:
    return "".join(r.choices(letters, k=n))


def test_formats_learned_from_patterns_find_credentials_without_them(spark):
    r = random.Random(4)
    prose = lambda: " ".join(r.choices(WORDS, k=30))
    rows = [(f"{prose()} password={made_up(r, HEX, 18)} {prose()} AKIA{made_up(r, KEY, 16)}, {prose()} 20240229{r.randrange(10**8):08d}",) for _ in range(300)]
    model = learn_secrets(spark.createDataFrame(rows, "text string"), "text")
    hidden = [(f"{prose()} é {made_up(r, HEX, 18)} {prose()}",) for _ in range(100)]
    plain = [(f"{prose()} {made_up(r, '0123456789', 16)} {made_up(r, HEX, 9)} {prose()}",) for _ in range(100)]
    found = [x.s for x in spark.createDataFrame(hidden + plain, "text string").select(secrets(model, "text").alias("s")).collect()]
    assert sum(len(s) == 1 for s in found[:100]) >= 95 and not any(found[100:])
    (text,), (span,) = hidden[0], found[0]
    assert span.kind == "assign" and len(text[span.start:span.end]) == 18 and text[span.start - 2:span.start] == "é "


def test_pattern_matches_stay_and_may_overlap(spark):
    number = "0f" * 15
    rows = [(f"é token = '{number}' AKIAABCDEFGHIJKLMNO", "x"), ("secret:token:abcdefgh Password: short", "x"), (None, "x"), ("", "x")]
    docs = spark.createDataFrame(rows, "text string, kind string")
    found = [[(s.kind, s.start, s.end) for s in r.s] for r in docs.select(secrets(learn_secrets(docs, "text"), "text").alias("s")).collect()]
    assert found == [[("assign", 2, 41), ("hex", 11, 41)], [], [], []]


def test_no_examples_and_no_rows(spark):
    empty = spark.createDataFrame([], "text string")
    model = learn_secrets(empty, "text")
    assert model.grammars == {} and empty.select(secrets(model, "text")).count() == 0


def test_candidates_end_with_their_text():
    data, rows = column_bytes(pa.array(["abcdef", "ghijkl mnopqr", None, "", "short", "x_y-z+9"]))
    starts, lengths = candidates(data, rows)
    assert [data[a:a + n].tobytes().decode() for a, n in zip(starts, lengths)] == ["abcdef", "ghijkl", "mnopqr", "x_y-z+9"]
