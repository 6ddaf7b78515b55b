"""Secret scan: fixed patterns, and a conditional random field for the rest.

Three patterns always count as secrets: a value assigned to a name such as
``password`` or ``api_key``, access key ids, and long hexadecimal strings.
A linear-chain conditional random field adds secrets that no pattern describes.
It tags each token of a line as the begin of a secret, inside one, or outside,
from the token's shape, its neighbours' words and features of the whole text,
and is decoded with the Viterbi algorithm.

The field is trained on a bounded sample of texts, with the pattern's findings as
its labels.  It decides on every token of at least MIN_TOKEN characters, the least
that the patterns accept as an assigned value; lines without one are not decoded.

Results for odd rows: a NULL text is empty and has no spans; texts are read whole,
whatever their length; repeated rows come out repeated.  Spans count code points.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm import words
from crashlens.llm.storage import written

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
#: In lower case; a text without any of them holds no assigned value.  Looking for them is much cheaper than the pattern.
ASSIGNED_NAMES = ["password", "passwd", "secret", "token", "apikey", "api_key"]
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ["assign", "access", "hex", "model"]

MIN_TOKEN = 12
#: At most so many texts train the field, and it reads at most so many tokens around a possible secret.
TRAINING_TEXTS = 2_000
CONTEXT = 4
#: A text gives at most so many stretches to the training, spread over its length, each of at most so many characters.
TRAINING_STRETCHES = 50
STRETCH = 1_000
#: The training takes so many chains a text on average.
CHAINS_PER_TEXT = 4
FEATURES = 1 << 12
BEGIN, INSIDE, OUTSIDE = range(3)

TOKEN = re.compile(r"[A-Za-z0-9+/_=-]+|[^\sA-Za-z0-9+/_=-]")
REST = re.compile(r"[A-Za-z0-9+/_=-]*")
CASE_RUNS = re.compile("[0-9]+|[A-Z]+|[^0-9A-Z]+")
LONG = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{MIN_TOKEN},}}")

Span = tuple[int, int, int]  # start, number of the kind, end


def pattern_spans(text: str) -> list[Span]:
    """Findings of the three patterns, by start and then kind."""
    lower, found = text.lower(), []
    if any(name in lower for name in ASSIGNED_NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def may_hold_findings(text: str) -> Column:
    """Whether a text column matches one of the three patterns, whatever the length of an assigned value."""
    named = reduce(or_, [F.lower(text).contains(name) for name in ASSIGNED_NAMES])
    return named & F.col(text).rlike(f"(?i:{ASSIGN.pattern})") | F.col(text).rlike(ACCESS.pattern) | F.col(text).rlike(HEX.pattern)


def _shape(token: str) -> str:
    """Character classes in order of appearance, without repetition: ``aB3xyz`` is ``aA0a``."""
    classes = re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", re.sub("[0-9]+", "0", token)))
    return classes if len(classes) <= 6 else "mixed"


def _features(tokens: list[str], at: int, of_text: list[str]) -> list[int]:
    token = tokens[at]
    changes = len(CASE_RUNS.findall(token)) - 1
    names = [f"shape {_shape(token)}", f"length {min(len(token) // 4, 12)}", f"distinct {min(len(set(token)) // 3, 8)}",
             f"changes {min(changes // 2, 10)}", *of_text]
    for step in (-3, -2, -1, 1):
        if 0 <= at + step < len(tokens):
            near = tokens[at + step]
            names.append(f"near {step} {near.lower() if len(near) < MIN_TOKEN else 'long'}")
    return [crc32(n.encode()) % FEATURES for n in names]


@dataclass
class Chain:
    """Tokens around a possible secret: their spans, which may belong to a secret, and features of the whole text."""

    spans: list[tuple[int, int]]
    tokens: list[str]
    possible: list[bool]
    of_text: list[str]

    def features_at(self, at: int) -> list[int]:
        return _features(self.tokens, at, self.of_text)

    @cached_property
    def features(self) -> list[list[int]]:
        """Of every token; most chains are decoded without them."""
        return [self.features_at(at) for at in range(len(self.tokens))]


def chains(text: str) -> Iterator[Chain]:
    """A chain per stretch of a line that holds candidates for secrets."""
    of_text = [f"symbols {min(sum(map(text.count, '{}=;')) * 200 // (len(text) + 1), 4)}"]
    done = 0
    for match in LONG.finditer(text):
        if match.start() < done:
            continue
        begin = max(text.rfind("\n", 0, match.start()) + 1, match.start() - 80)
        end = text.find("\n", match.end(), match.end() + 80)
        # A token that reaches beyond the window is read to its end: it may be the next secret.
        end = REST.match(text, match.end() + 80 if end < 0 else end).end()
        tokens = list(TOKEN.finditer(text, begin, end))
        here = next(i for i, t in enumerate(tokens) if t.end() >= match.end())
        tokens = tokens[max(here - CONTEXT, 0):here + CONTEXT + 1]
        spans = [t.span() for t in tokens]
        done = spans[-1][1]
        yield Chain(spans, [t[0] for t in tokens], [a >= match.start() and b - a >= MIN_TOKEN for a, b in spans], of_text)


class SecretField:
    """A linear-chain conditional random field over the tags begin, inside and outside."""

    def __init__(self) -> None:
        self.weights = np.zeros((FEATURES, 3))
        self.steps = np.zeros((3, 3))

    def _scores(self, chain: Chain) -> np.ndarray:
        scores = np.array([self.weights[f].sum(axis=0) for f in chain.features])
        scores[np.logical_not(chain.possible), :OUTSIDE] = -1e9
        scores[0, INSIDE] = -1e9
        return scores

    def _transitions(self) -> np.ndarray:
        steps = self.steps.copy()
        steps[OUTSIDE, INSIDE] = -1e9
        return steps

    def decode(self, chain: Chain) -> list[int]:
        """The most probable tags.

        A token that cannot belong to a secret is outside.  So a candidate between two
        such tokens depends on no other candidate, and is decided by its own features.
        """
        if any(a and b for a, b in zip(chain.possible, chain.possible[1:])):
            return self._viterbi(chain)
        return [BEGIN if possible and self._begins_alone(chain, at) else OUTSIDE for at, possible in enumerate(chain.possible)]

    def _begins_alone(self, chain: Chain, at: int) -> bool:
        """Whether a candidate without a candidate beside it is a secret."""
        begin, _, outside = self.weights[chain.features_at(at)].sum(axis=0)
        if at > 0:
            begin, outside = begin + self.steps[OUTSIDE, BEGIN], outside + self.steps[OUTSIDE, OUTSIDE]
        if at + 1 < len(chain.tokens):
            begin, outside = begin + self.steps[BEGIN, OUTSIDE], outside + self.steps[OUTSIDE, OUTSIDE]
        return begin >= outside

    def _viterbi(self, chain: Chain) -> list[int]:
        scores, steps = self._scores(chain), self._transitions()
        best, back = scores[0], []
        for row in scores[1:]:
            total = best[:, None] + steps
            back.append(total.argmax(axis=0))
            best = total.max(axis=0) + row
        tags = [int(best.argmax())]
        for choice in reversed(back):
            tags.append(int(choice[tags[-1]]))
        return tags[::-1]

    def fit(self, examples: list[tuple[Chain, list[int]]], passes: int = 12, rate: float = 0.2, decay: float = 1e-3) -> SecretField:
        """Raise the likelihood of the examples' tags by stochastic gradient steps (forward-backward)."""
        draw = np.random.default_rng(0)
        for _ in range(passes):
            for number in draw.permutation(len(examples)):
                chain, tags = examples[number]
                scores, steps = self._scores(chain), self._transitions()
                n = len(scores)
                forward, backward = scores.copy(), np.zeros((n, 3))
                for i in range(1, n):
                    forward[i] += np.logaddexp.reduce(forward[i - 1][:, None] + steps, axis=0)
                for i in range(n - 2, -1, -1):
                    backward[i] = np.logaddexp.reduce(steps + scores[i + 1] + backward[i + 1], axis=1)
                whole = np.logaddexp.reduce(forward[-1])
                expected = np.exp(forward + backward - whole)
                for i, features in enumerate(chain.features):
                    gradient = -expected[i]
                    gradient[tags[i]] += 1
                    np.add.at(self.weights, features, rate * gradient)
                for i in range(1, n):
                    pairs = np.exp(forward[i - 1][:, None] + steps + scores[i] + backward[i] - whole)
                    self.steps -= rate * pairs
                    self.steps[tags[i - 1], tags[i]] += rate
            self.weights *= 1 - decay
        return self

    def spans(self, text: str) -> list[Span]:
        found = []
        for chain in chains(text):
            start = None
            for (begin, end), tag in zip([*chain.spans, (0, 0)], [*self.decode(chain), OUTSIDE]):
                if tag != INSIDE and start is not None:
                    found.append((start, 3, stop))
                    start = None
                if tag == BEGIN:
                    start = begin
                stop = end
        return found


def looks_random(token: str) -> bool:
    """Whether a token mixes digits with letters, or changes its case more often than joined words do."""
    rises = sum(a.islower() and b.isupper() for a, b in zip(token, token[1:]))
    return rises * 6 >= len(token) or any(c.isdigit() for c in token) and any(c.isalpha() for c in token)


def labelled_chains(text: str) -> Iterator[tuple[Chain, list[int]]]:
    """Chains of a text with the tags that the patterns give them.

    A long token outside every pattern that looks random may be a secret all the
    same; it has no known tag, so its chain is left out.
    """
    secrets = pattern_spans(text)
    for chain in chains(text):
        tags, known = [], True
        for (start, end), possible in zip(chain.spans, chain.possible):
            inside = possible and any(a <= start and end <= b for a, _, b in secrets)
            known &= inside or end - start < MIN_TOKEN or not looks_random(text[start:end])
            tags.append(OUTSIDE if not inside else INSIDE if tags and tags[-1] != OUTSIDE else BEGIN)
        if known:
            yield chain, tags


def _spread(items: list, most: int) -> list:
    """At most so many of the items, evenly spaced."""
    return items[::max(-(-len(items) // most), 1)]


def _stretches(text: str) -> str:
    """The surroundings of a text's findings, or of its long tokens if it has none."""
    places = [start for start, _, _ in pattern_spans(text)] or [m.start() for m in LONG.finditer(text)]
    return "\n\n".join(text[max(at - 200, 0):max(at - 200, 0) + STRETCH] for at in _spread(places, TRAINING_STRETCHES))


def _examples(text: str, most: int) -> list[tuple[Chain, list[int]]]:
    """At most so many labelled chains of a text, up to half of them with secrets."""
    secret, plain = [], []
    for chain, tags in labelled_chains(text):
        (plain if set(tags) == {OUTSIDE} else secret).append((chain, tags))
    secret = _spread(secret, most // 2)
    return secret + _spread(plain, most - len(secret))


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_texts: int = TRAINING_TEXTS) -> SecretField:
    """Fit the field on at most `max_texts` texts, up to half of them with findings of the patterns.

    A hash of id and text draws them from the whole table, and each gives an equal
    share of the CHAINS_PER_TEXT * `max_texts` chains.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("draw"))
    drawn = written(rows.where(F.col("text").rlike(LONG.pattern)).select("draw", may_hold_findings("text").alias("finding")), "training-draws")
    draws = [r.draw for part in ("finding", "not finding") for r in drawn.where(part).orderBy("draw").limit(max_texts // 2).collect()]
    cut = F.pandas_udf(lambda texts: texts.map(_stretches), "string")
    sample = rows.where(F.col("draw").isin(draws)).dropDuplicates(["draw"]).select("draw", cut("text").alias("text")).collect()
    share = CHAINS_PER_TEXT * max_texts // max(len(sample), 1)
    return SecretField().fit([pair for row in sorted(sample) for pair in _examples(row.text, share)])


def merged(base: list[Span], added: Iterable[Span]) -> list[Span]:
    """All base spans, and those added ones that overlap none of them."""
    return sorted([*base, *(s for s in added if all(s[2] <= b[0] or b[2] <= s[0] for b in base))])


def written_spans(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(field: SecretField) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in words.strings(batch.column(1)):
                base = [pattern_spans(text or "") for text in texts]
                found = {f"n_{name}": pa.array([sum(s[1] == kind for s in spans) for spans in base], pa.int64()) for kind, name in enumerate(KINDS[:3])}
                found["base_sha256"] = pa.array([hashlib.sha256(written_spans(spans).encode()).hexdigest() for spans in base])
                found["spans"] = pa.array([written_spans(merged(spans, field.spans(text or ""))) for spans, text in zip(base, texts)])
                yield pa.RecordBatch.from_pydict({"id": batch.column(0).slice(at, len(texts)), **found})
                at += len(texts)

    return run


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: findings per pattern, a digest of them, and ``spans``, all secrets as ``kind:start:end``."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return rows.mapInArrow(_scan(train(rows, "id")), schema).withColumnRenamed("id", id_col)


def redacted(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]", id_col: str = "doc_id") -> DataFrame:
    """The input with every secret in the text replaced by `mark`; other columns stay as they are."""
    field = train(docs, id_col, text_col)

    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        kept, at = [], 0
        for start, _, end in merged(pattern_spans(text), field.spans(text)):
            if start >= at:
                kept += [text[at:start], mark]
            at = max(at, end)
        return "".join([*kept, text[at:]])

    def replaced(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.string()), *(pa.array(map(clean, texts), pa.string()) for texts in words.strings(column))])

    return docs.withColumn(text_col, F.arrow_udf(replaced, "string")(text_col))
