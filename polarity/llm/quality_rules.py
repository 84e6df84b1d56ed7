"""Quality rules over whole texts, as a cascade that stops at the first rejection.

The rules are SQL expressions.  Their cost and the share of documents they reject are
measured on a sample, and the cascade runs them by rejections per second of cost.  The
order changes how long a verdict takes, never the verdict.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.llm.storage import written

WORD_GAP = r"[\\x20\\x09-\\x0D]+"
WINDOW = 5
SAMPLE_ROWS = 500

#: The text with its words and lines, taken apart once for all measures.
DOCUMENT = f"""named_struct(
    'text', coalesce(text, ''),
    'words', array_remove(split(coalesce(text, ''), '{WORD_GAP}'), ''),
    'lines', filter(split(coalesce(text, ''), '\\n'), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]'))"""

#: Hashes of all runs of WINDOW words.
_WINDOWS = (f"IF(size(d.words) < {WINDOW}, array(), transform(sequence(1, size(d.words) - {WINDOW - 1}),"
            f" i -> xxhash64(slice(d.words, i, {WINDOW}))))")
#: Words covered by the windows in ``s`` (sorted by hash) that have an equal neighbour.
_COVERED = f"""
aggregate(
  array_sort(transform(
    filter(s, (x, i) -> (i > 0 AND s[greatest(i - 1, 0)].h = x.h)
                     OR (i < size(s) - 1 AND s[least(i + 1, size(s) - 1)].h = x.h)),
    x -> x.at)),
  named_struct('n', 0L, 'end', 0),
  (a, at) -> named_struct('n', a.n + at + {WINDOW} - greatest(a.end, at), 'end', at + {WINDOW}),
  a -> a.n)"""

#: Each measure by its name; all are longs and zero for null, empty and blank texts.
MEASURES = {
    "n_words": "cast(size(d.words) AS long)",
    "word_chars": "cast(char_length(array_join(d.words, '')) AS long)",
    "n_symbols": "cast(char_length(d.text) - char_length(translate(d.text, '#*$%&|<>', '')) AS long)",
    "n_dup_lines": "cast(size(d.lines) - size(array_distinct(d.lines)) AS long)",
    "n_repeat_words": f"""transform(array({_WINDOWS}), w ->
        IF(size(array_distinct(w)) = size(w), 0L,
           transform(array(array_sort(transform(w, (h, at) -> named_struct('h', h, 'at', at)))),
                     s -> {_COVERED})[0]))[0]""",
    "n_lines": "cast(size(d.lines) AS long)",
    "n_shouts": "cast(char_length(d.text) - char_length(replace(d.text, '!', '')) AS long)",
}

#: Measures that every document gets.
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: A document is rejected if any of these holds.
BASE_RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
}
RULES = BASE_RULES | {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "shouting": "3 * n_shouts > n_words",
}


def _inlined(rule: str, known: tuple[str, ...] = ()) -> str:
    """The rule with each measure's name replaced by its expression over ``d``.

    Measures that are ``known`` are read from ``m``.
    """
    for name, expression in MEASURES.items():
        rule = re.sub(rf"(?<![\w.]){name}\b", lambda _: f"m.{name}" if name in known else f"({expression})",
                      rule)
    return rule


def _with_document(expression: str) -> str:
    """Evaluate ``expression`` with ``d`` bound to DOCUMENT, which is then built only once."""
    return f"transform(array({DOCUMENT}), d -> {expression})[0]"


def order_rules(docs: DataFrame, rules: dict[str, str] | None = None,
                sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules, most rejected documents per second of cost first.

    The sample is the first ``sample_rows`` rows Spark finds; on an empty table the
    rules keep their order.
    """
    rules = rules or RULES
    sample = written(docs.select("text").limit(sample_rows), "rule-sample")
    gain = {}
    idle = 0.0  # what a job takes that checks nothing
    for name, rule in {"": "false", **rules}.items():
        rejected = sample.agg(F.expr(f"count_if({_with_document(_inlined(rule))})"))
        seconds = []
        for _ in range(2):  # the first run also compiles the expression
            began = time.monotonic()
            n = rejected.first()[0]
            seconds.append(time.monotonic() - began)
        if name:
            gain[name] = n / max(min(seconds) - idle, 1e-3)
        else:
            idle = min(seconds)
    return sorted(rules, key=gain.get, reverse=True)


def measure_documents(docs: DataFrame) -> DataFrame:
    """Every row with the REPORTED measures, ``base_failed`` and the cascade's verdict ``kept``.

    Reads ``doc_id`` and ``text``.  Null, empty and blank texts have no words and fail.  The
    cascade takes reported measures as they are and works out others only for documents that
    passed the rules before.
    """
    verdict = " ".join(f"WHEN {_inlined(RULES[name], REPORTED)} THEN false" for name in order_rules(docs))
    measures = ", ".join(f"'{name}', {MEASURES[name]}" for name in REPORTED)
    judged = (f"transform(array(named_struct({measures})), m -> "
              f"named_struct('m', m, 'kept', CASE {verdict} ELSE true END))[0]")
    return (docs.selectExpr("doc_id", f"{_with_document(judged)} AS judged")
            .select("doc_id", "judged.m.*", "judged.kept")
            .withColumn("base_failed", F.expr(" OR ".join(BASE_RULES.values())))
            .select("doc_id", *REPORTED, "base_failed", "kept"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their columns.

    A rule's measures are only computed for documents that passed the rules before it.
    """
    verdict = " ".join(f"WHEN {_inlined(RULES[name])} THEN false" for name in order_rules(docs))
    return docs.where(_with_document(f"CASE {verdict} ELSE true END"))
