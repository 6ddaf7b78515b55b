"""Rule-based document filter with host-level verdicts.

Every text is measured once: words, symbols, repeated lines, repeated word
sequences.  Two base rules always reject a document: fewer than 50 words, or
more than half of its words in repeated three-word windows.

Three further rules mark a document as suspicious: many symbols, many repeated
lines, an unusual mean word length.  Any good host has a few such pages (tables,
listings), so these alone do not reject.  The failures are aggregated per host,
and each host's failure rate is shrunk towards the rate usual among all hosts
with a beta prior fitted to them; a host with few documents thus keeps the
benefit of the doubt.  On hosts whose rate exceeds `max_failure_rate`, suspicious
documents are rejected too.  Documents that pass every rule are always kept.

Results for odd rows: a NULL text has no words and is rejected; documents whose
host is NULL or empty form one host; repeated rows are judged alike.  Input columns
come back in the struct `document`, so their names cannot clash with results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm import words
from crashlens.llm.storage import written

MIN_WORDS = 50
MAX_REPEATED_PCT = 50
MAX_FAILURE_RATE = 0.05
#: Up to this many hosts are sent to every executor; more are joined by a shuffle.
BROADCAST_HOSTS = 500_000

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur earlier in their text, and which occur there more than once."""
    order = np.lexsort((np.arange(len(hashes)), hashes, owner))
    equal = np.zeros(len(order) + 1, bool)
    equal[1:-1] = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    later, several = np.zeros(len(order), bool), np.zeros(len(order), bool)
    later[order], several[order] = equal[:-1], equal[:-1] | equal[1:]
    return later, several


def counts(texts: words.Texts) -> np.ndarray:
    """One row per text with the measures named in COUNTS."""
    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[texts.offsets])

    n = len(texts)
    filled = ~words.IS_SPACE[texts.data]
    starts, ends, owner = texts.runs(words.IS_SPACE)
    line_starts, line_ends, line_owner = texts.runs(words.IS_NEWLINE)
    so_far = np.append(0, np.cumsum(filled))
    with_word = so_far[line_ends] > so_far[line_starts]
    line_starts, line_ends, line_owner = line_starts[with_word], line_ends[with_word], line_owner[with_word]
    repeated_lines, _ = _repeats(line_owner, texts.hashes(line_starts, line_ends, lower=False))
    windows, first = words.sequence_hashes(texts.hashes(starts, ends, lower=False), owner, 3)
    _, several = _repeats(owner[first], windows)
    covered = np.zeros(len(starts), bool)
    for step in range(3):
        covered[first[several] + step] = True
    return np.stack([np.bincount(owner, minlength=n), per_text(filled & (texts.data & 0xC0 != 0x80)), per_text(IS_SYMBOL[texts.data]),
                     np.bincount(line_owner, minlength=n), np.bincount(line_owner[repeated_lines], minlength=n),
                     np.bincount(owner[covered], minlength=n)], axis=1).astype(np.int64)


def _measure(column: pa.Array) -> pa.Array:
    found = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *(counts(texts) for texts in words.pieces(column))])
    return pa.StructArray.from_arrays([pa.array(c) for c in found.T.copy()], COUNTS)


def measured(docs: DataFrame, text_col: str = "text", returned: list[str] | None = None) -> DataFrame:
    """The rows of `docs` as ``document`` (all columns, or those in `returned`) with their measures and rule results."""
    measure = F.arrow_udf(_measure, ", ".join(f"{c} long" for c in COUNTS))
    failed = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PCT} * n_words"
    suspicious = "10 * n_symbols > word_chars or 10 * n_dup_lines > 3 * n_lines or word_chars < 2 * n_words or word_chars > 15 * n_words"
    return (docs.select(F.struct(*(docs.columns if returned is None else returned)).alias("document"), measure(text_col).alias("measures"))
            .select("document", "measures.*").withColumns({"base_failed": F.expr(failed), "suspicious": F.expr(suspicious)}))


def host_verdicts(rows: DataFrame, host_col: str = "source", max_failure_rate: float = MAX_FAILURE_RATE) -> DataFrame:
    """Per host: its failure rate shrunk by the beta prior of all hosts, and whether it is ``distrusted``."""
    failed = (F.col("base_failed") | F.col("suspicious")).cast("long")
    hosts = (rows.groupBy(F.coalesce(F.col(f"document.{host_col}").cast("string"), F.lit("")).alias("host"))
             .agg(F.count("*").alias("documents"), F.sum(failed).alias("failures")))
    rate = F.col("failures") / F.col("documents")
    # Method of moments: mean m and variance v of a beta distribution give its weight m (1 - m) / v - 1.
    usual = hosts.agg(F.avg(rate).alias("mean"), F.greatest(F.var_pop(rate), F.lit(1e-6)).alias("variance"))
    weight = F.greatest(F.col("mean") * (1 - F.col("mean")) / F.col("variance") - 1, F.lit(0.0))
    shrunk = (F.col("failures") + weight * F.col("mean")) / (F.col("documents") + weight)
    return (hosts.join(F.broadcast(usual)).withColumn("failure_rate", shrunk)
            .select("host", "documents", "failure_rate", (F.col("failure_rate") > max_failure_rate).alias("distrusted")))


def judged(docs: DataFrame, text_col: str = "text", host_col: str = "source", returned: list[str] | None = None,
           max_failure_rate: float = MAX_FAILURE_RATE) -> DataFrame:
    """`measured` rows with ``kept``, the verdict on each document."""
    columns = docs.columns if returned is None else returned
    rows = written(measured(docs, text_col, list(dict.fromkeys([*columns, host_col]))), "measured")
    distrusted = written(host_verdicts(rows, host_col, max_failure_rate), "hosts").where("distrusted").select("host")
    if distrusted.count() <= BROADCAST_HOSTS:
        distrusted = F.broadcast(distrusted)
    host = F.coalesce(F.col(f"document.{host_col}").cast("string"), F.lit(""))
    return (rows.join(distrusted, host == F.col("host"), "left")
            .withColumn("kept", ~F.col("base_failed") & ~(F.col("suspicious") & F.col("host").isNotNull())).drop("host"))
