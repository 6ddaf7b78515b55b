"""Secret scan: the fixed patterns against a plain search, and what the model adds.

All credentials here are made up for the tests.
"""

import hashlib
import random
import re

from crashlens.llm import secrets


def expected(text):
    text, found = text or "", []
    for m in re.finditer(r"""((?a:(?i:password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if m[1].isascii() and len(m[2]) >= 12:
            found.append((m.start(), 0, m.end(), "assign"))
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found)]


TEXTS = [None, "", 'é Password = "abcdefghijkl" x', "secret:token:AAAAAAAAAAAAAAAA", "token=short", "AKIAAKIAABCDEFGHIJ AKIA12", "0123456789abcdef" * 900,
         "api_key='a.b=c/d+e_f-g' APIKEY: 123456789012", "secret = \n abcdefghijklmnop", "passwd\"  :  'deadbeefdeadbeefdead'"]


def test_patterns(spark, small_dir):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = secrets.secret_spans(table).collect()
    assert len(found) == len(texts)
    for r in found:
        spans = expected(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in spans) for k in ("assign", "access", "hex")]
        assert set(spans) <= set(filter(None, r.spans.split(",")))


def made_up(draw, kind):
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    value = "".join(draw.choice(letters) for _ in range(36)) + "7a"
    return f'{kind} = "{value}"', value


def test_model_finds_secrets_under_other_names_and_leaves_words_alone(spark):
    draw = random.Random(4)
    plain = "an ordinary line with internationalization and version release-candidate-build words"
    known = [f"{plain}\n{made_up(draw, 'token')[0]}\n{plain}" for _ in range(60)]
    line, value = made_up(draw, "credential")
    rows = [*enumerate(known), (100, f"{plain}\n{line}\n"), (101, plain), (102, "x" * 100_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secrets.secret_spans(table).collect()}
    start = rows[60][1].index(value)
    assert found[100] == f"model:{start}:{start + len(value)}" and found[101] == found[102] == ""
    cleaned = {r.doc_id: r.text for r in secrets.redacted(table).collect()}
    assert value not in cleaned[100] and cleaned[101] == plain and cleaned[0] == f"{plain}\n[SECRET]\"\n{plain}"


def test_a_long_secret_right_after_another_candidate_is_read_whole():
    field = secrets.SecretField()
    field.weights[:, secrets.BEGIN] = 1  # takes every candidate for a secret
    first, second = "eyJhbGciOiJIUzI1NiJ9", "a1B2" * 50
    for gap in (".", " ", " : ", " " * 70):
        text = f"Bearer {first}{gap}{second}.x and more"
        at = text.index(second)
        assert field.spans(text) == [(7, 3, 7 + len(first)), (at, 3, at + len(second))]


def test_short_and_all_letter_secrets_under_other_names_are_found(spark):
    draw = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = "an ordinary line with internationalization and version release-candidate-build words"
    # Made-up values: 14 characters with digits, and 30 letters.
    values = [["".join(draw.choice(letters) for _ in range(12)) + "7a", "".join(draw.choice(letters) for _ in range(30))] for _ in range(61)]
    known = [f'{plain}\npassword = "{short}"\n{plain}\ntoken = "{key}"\n{plain}\nsecret = "{key[::-1]}"\n' for short, key in values[:60]]
    short, key = values[60]
    text = f'{plain}\npwd = "{short}"\n{plain}\ncredential = "{key}"\n{plain}'
    table = spark.createDataFrame([*enumerate(known), (100, text)], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secrets.secret_spans(table).collect()}
    assert found[100] == ",".join(f"model:{text.index(v)}:{text.index(v) + len(v)}" for v in (short, key))


def test_training_draws_from_the_whole_table(spark):
    draw = random.Random(9)
    front = ["an ordinary line with internationalization words\n" * 50 + str(i) for i in range(400)]
    back = [f"a line\n{made_up(draw, 'token')[0]}\nanother" for _ in range(100)]
    table = spark.createDataFrame(list(enumerate(front + back)), "doc_id long, text string").coalesce(1)
    line, value = made_up(draw, "credential")
    assert secrets.train(table, max_texts=60).spans(line) == [(line.index(value), 3, line.index(value) + len(value))]


def test_empty_table(spark):
    assert secrets.secret_spans(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_only_candidates_are_described_and_the_most_probable_tags_stay(monkeypatch):
    draw, described = random.Random(3), []
    field, features = secrets.SecretField(), secrets._features
    monkeypatch.setattr(secrets, "_features", lambda tokens, at, of_text: described.append(tokens[at]) or features(tokens, at, of_text))
    text = "one two three " + made_up(draw, "credential")[0] + " four\nfive, internationalization six"
    field.spans(text)
    assert len(described) == 2 and min(map(len, described)) >= secrets.MIN_TOKEN
    # Made-up lines in which candidates stand alone, side by side and at either end, under weights of any sign and none.
    pieces = ["internationalization", "a1B2c3D4e5F6g7", "word", "=", "é", "x" * 40]
    lines = [" ".join(draw.choices(pieces, k=draw.randint(1, 12))) for _ in range(300)]
    random_weights = secrets.np.random.default_rng(0)
    for scale in (0, 1):
        field.weights, field.steps = (scale * random_weights.normal(size=x.shape) for x in (field.weights, field.steps))
        for chain in (c for line in lines for c in secrets.chains(line)):
            assert field.decode(chain) == field._viterbi(chain)


def test_texts_that_may_hold_findings(spark):
    texts = [*TEXTS, "ToKen:x", "API_KEY=1", "apikey 1", "tokens: 5", "secretK=1", "AKIA", "AKIA" + "B" * 14, "f" * 15, "F" * 16, "Kİpasswd=a"]
    plain = re.compile(f"(?a:(?i:{secrets.ASSIGN.pattern}))|{secrets.ACCESS.pattern}|{secrets.HEX.pattern}")
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts) if t is not None], "i int, text string")
    found = {r.i: r.found for r in table.select("i", secrets.may_hold_findings("text").alias("found")).collect()}
    assert found == {i: bool(plain.search(t)) for i, t in enumerate(texts) if t is not None}
