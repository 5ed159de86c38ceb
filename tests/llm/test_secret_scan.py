"""Secret scans. All credentials here are made up for the tests."""

import random
import re
import string
from itertools import pairwise, product

import numpy as np

from boletim.llm import secret_scan

from .conftest import prose


def base_spans(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), "assign", m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 8]
    found += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return found


def fake_secret(draw, size=40):
    return "".join(draw.choices("0123456789abcdef", k=size))


def test_pattern_spans_match_brute_force_and_stay(spark):
    draw = random.Random(8)
    parts = ["Token: ", "api_key='", "PASSWORD = ", "AKIA", "ABCDEF0123456789", "é", " ", "abcdef12" * 4, "x.y=", "secret", "\n", ":", "ſecret=12345678"]
    texts = ["".join(draw.choices(parts, k=12)) for _ in range(800)]
    documents = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    model = secret_scan.fit(documents)
    for row in secret_scan.scan(documents, model).collect():
        found = [(s["start"], s["kind"], s["end"]) for s in row["secrets"]["spans"]]
        assert sorted(s for s in found if s[1] != "model") == sorted(base_spans(row["text"] or ""))
        assert row["text"] is not None or row["secrets"]["redacted"] is None


def test_model_finds_what_patterns_miss_and_leaves_prose_alone(spark):
    draw = random.Random(4)
    rows = []
    for i in range(300):
        words = prose(i, 60).split()
        words.insert(20, f'token = "{fake_secret(draw)}"' if i % 2 else "call 555-0100-22 on 2021-03-04")
        rows.append((i, " ".join(words)))
    model = secret_scan.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    missed = f'{prose(1000, 20)} token => "{fake_secret(draw).upper()[:38]}x9" {prose(1001, 20)}'
    plain = f"{prose(1002, 20)} call 555-0199-77 on 2022-05-06 {prose(1003, 20)}"
    assert base_spans(missed) == []
    assert [kind for _, kind, _ in secret_scan.secret_spans(missed, model)] == [3]
    assert secret_scan.secret_spans(plain, model) == []


def test_a_file_full_of_secrets_does_not_make_dates_secret(spark):
    draw = random.Random(6)
    dump = "\n".join(f'token = "{fake_secret(draw)}"' for _ in range(1600))
    rows = [(i, f"{prose(i, 20)} call 555-0{i:03}-22 on 2021-03-{i % 28 + 1:02} {prose(i + 500, 20)}") for i in range(200)]
    model = secret_scan.fit(spark.createDataFrame([*rows, (200, dump)], "doc_id long, text string"))
    plain = f"{prose(1002, 20)} call 555-0199-77 on 2022-05-06 {prose(1003, 20)}"
    assert secret_scan.secret_spans(plain, model) == []


def test_one_secret_among_many_numbers_is_learned(spark):
    draw = random.Random(7)
    numbers = spark.range(20_000).selectExpr("id as doc_id", "concat('on 2021-03-04 we sold ', id + 10000000) as text")
    for i in range(3):
        single = spark.createDataFrame([(-i, f'token = "{fake_secret(draw)}"')], "doc_id long, text string")
        assert secret_scan.fit(numbers.union(single)) is not None


def test_secrets_without_digits_or_with_symbols_are_found(spark):
    draw = random.Random(1)

    def letters():
        return "".join(draw.choices(string.ascii_letters, k=32))

    def broken():
        plain = string.ascii_letters + string.digits
        return "".join(draw.choices(plain, k=8) + draw.choices("#!@%&" + plain, k=draw.randint(3, 12)))

    rows = []
    for i in range(300):
        words = prose(i, 60).split()
        other = ("call 555-0100-22 on 2021-03-04", "Visit www.example.com/a_b, or write to me@example.com")
        words.insert(20, (f"token: {letters()}", f"password: {broken()}", *other)[i % 4])
        rows.append((i, " ".join(words)))
    model = secret_scan.fit(spark.createDataFrame(rows, "doc_id long, text string"))

    def share_found(make):
        found = 0
        for i in range(100):
            value, around = make(), prose(1000 + i, 20)
            text = f"{around} {value} {around}"
            start = len(around) + 1 + value.rindex(" ") + 1
            found += (start, 3, len(around) + 1 + len(value)) in secret_scan.secret_spans(text, model)
        return found / 100

    assert share_found(lambda: f"Authorization: Bearer {letters()}") > 0.5
    assert share_found(lambda: "pwd: xK#9vQ!2mZ@7") > 0.5
    for plain in ("call 555-0199-77 on 2022-05-06", "see www.example.org/c_d, ask you@example.org"):
        assert secret_scan.secret_spans(f"{prose(7, 20)} {plain} {prose(8, 20)}", model) == []


def test_best_tags_match_enumeration():
    draw = np.random.default_rng(1)
    for case in range(200):
        transition = draw.normal(0, 2, (3, 3))
        transition[0, 2] = secret_scan.NEVER
        # in half of the cases most tokens are clearly outside
        emission = draw.normal(0, 2, (secret_scan.FEATURES, 3)) + [3 * (case % 2), 0, 0]
        model = secret_scan.TagModel(emission, transition)
        features = draw.integers(0, secret_scan.FEATURES, (6, 4))
        scores = model.potentials(features)
        assert np.allclose(scores, emission[features].sum(axis=1))

        def total(tags, scores=scores, transition=transition):
            start = secret_scan.NEVER if tags[0] == secret_scan.INSIDE else 0
            return start + sum(scores[i, t] for i, t in enumerate(tags)) + sum(transition[a, b] for a, b in pairwise(tags))

        assert tuple(model.decode(features)) == max(product(range(3), repeat=6), key=total)


def test_odd_documents(odd_documents, no_documents):
    for model in (None, secret_scan.fit(odd_documents)):
        assert secret_scan.scan(odd_documents, model, "output").where("size(output.spans) > 0").count() == 0
    assert secret_scan.fit(no_documents) is None
    assert secret_scan.scan(no_documents, None).count() == 0


def test_unseen_secrets_are_found_where_the_table_has_none(spark):
    rows = [(i, f"{prose(i, 30)}, {prose(i + 500, 20)} ({i + 1900}) {prose(i + 900, 30)}") for i in range(400)]
    model = secret_scan.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    draw = random.Random(21)
    plain = string.ascii_letters + string.digits

    def some(size, letters=plain):
        return "".join(draw.choices(letters, k=size))

    shapes = {
        "bearer": lambda: ("Authorization: Bearer ", some(32)),
        "signed": lambda: ("", f"eyJ{some(20)}.eyJ{some(60)}.{some(43, plain + '-_')}"),
        "prefixed": lambda: ("use ", f"ghp_{some(36)}"),
        "numbered": lambda: ("", f"xoxb-{some(12, string.digits)}-{some(12, string.digits)}-{some(24)}"),
        "password": lambda: ("pwd: ", f"{some(6)}#{some(3)}!{some(2)}%"),
        "block": lambda: ("-----BEGIN RSA PRIVATE KEY-----\n", "\n".join(some(64, plain + "+/") for _ in range(4))),
    }
    for shape, make in shapes.items():
        found = 0
        for i in range(100):
            name, value = make()
            text = f"{prose(2000 + i, 20)} {name}{value} {prose(3000 + i, 20)}"
            start = text.index(value)
            spans = [(a, b) for a, _, b in secret_scan.secret_spans(text, model)]
            found += all(any(a <= at < b for a, b in spans) for at in range(start, start + len(value)) if text[at] != "\n")
        assert found >= 90, shape
    assert sum(bool(secret_scan.secret_spans(prose(5000 + i, 200), model)) for i in range(300)) == 0
    false_finds = 0
    for i in range(500):
        text = f"{prose(i, 20)} {secret_scan.made_up_reference(draw)} {prose(i + 1, 20)}"
        false_finds += any(kind == secret_scan.KINDS.index("model") for _, kind, _ in secret_scan.secret_spans(text, model))
    assert false_finds <= 10


def test_planting_gives_the_features_of_the_joined_text():
    left, right = "one two three four five", "six seven eight nine"
    tokens = secret_scan.tokens_of(f"{left} {right}")
    text, secret = 'pwd: "aB3#kk!9x"', 6
    rows, tags = secret_scan.plant(tokens.features, text, secret)
    whole = secret_scan.tokens_of(f"{left} {text} {right}")
    shared = [column for column in range(len(secret_scan.WIDTHS)) if column not in (9, 10)]  # two describe the whole file
    assert (rows[:, shared] == whole.features[2:11, shared]).all()
    assert tags.tolist() == [0, 0, 0, 0, secret_scan.BEGIN, 0, 0, 0, 0]
