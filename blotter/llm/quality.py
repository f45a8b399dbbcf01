"""Text statistics and quality rules that run as a short-circuit cascade.

A document is rejected by the first rule that it breaks, so the order of the
rules decides how much work is done, not which documents stay. A sample shows
what each rule costs and how much it rejects; rules then run in the order of
rejection per cost.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.tables import WHITESPACE, checkpointed, keeps_columns

# Rows on which rules are tried before they are ordered.
SAMPLE_ROWS = 2_000

# Length of the word windows whose repetition is counted.
WINDOW_WORDS = 3


@keeps_columns("text")
def text_statistics(docs: DataFrame, text: str) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words (all long).

    ``n_lines`` counts the lines that hold a word, ``n_dup_lines`` those of them
    that equal an earlier one. ``n_repeat_words`` counts the words that lie in a
    3-word window found twice or more, the first time included. Null, empty and
    blank texts have 0 everywhere. Earlier columns of these names are replaced. Time grows with a text's length, not its square.
    """
    kept = [f"`{c}`" for c in docs.columns]
    bare = docs.withColumn("_bare", F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r")))
    words = bare.withColumn("_words", F.expr(f"if(_bare = '', array(), split(_bare, r'{WHITESPACE}+'))")).drop("_bare")
    # The low bits of each window's hash hold its place, so sorting brings equal windows together.
    sized = words.withColumn("_place", F.expr("shiftleft(1L, length(bin(size(_words))))"))
    hashed = F.expr(
        f"transform(slice(_words, 1, greatest(size(_words) - {WINDOW_WORDS - 1}, 0)), (w, i) ->"
        " xxhash64(w, get(_words, i + 1), get(_words, i + 2)) & -_place | i)"
    )
    windows = sized.withColumn("_windows", F.sort_array(hashed))
    # Most texts repeat no window, so the first of each run is looked for only where there are others.
    again = F.expr("filter(_windows, (x, i) -> (x ^ get(_windows, i - 1)) & -_place = 0)")
    first = "if(size(_again) = 0, array(), filter(_windows, (x, i) -> (x ^ get(_windows, i + 1)) & -_place = 0))"
    twice = F.expr(f"sort_array(transform(concat(_again, {first}), x -> x & (_place - 1)))")
    lines = F.expr(f"filter(split(coalesce({text}, ''), '\\n', -1), l -> l rlike r'{WHITESPACE.replace('[', '[^')}')")
    found = windows.withColumn("_again", again).withColumn("_twice", twice).withColumn("_lines", lines)
    covered = F.expr(
        f"aggregate(_twice, struct(0L as n, 0L as upto), (a, i) -> struct("
        f"a.n + i + {WINDOW_WORDS} - greatest(i, a.upto) as n, i + {WINDOW_WORDS} as upto), a -> a.n)"
    )
    return found.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")), F.lit(0)).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
    )


def order_rules(docs: DataFrame, text: str, rules: Mapping[str, str]) -> list[str]:
    """Names of ``rules``, those first that reject most for what they cost on a sample of ``docs``.

    Rules are SQL conditions on the columns of ``docs`` and its text statistics.
    """
    share = min(1.0, SAMPLE_ROWS / max(docs.count(), 1))
    # Stored first: a condition that moved below the statistics would compute them again for each use.
    sample = checkpointed(text_statistics(docs.sample(share, seed=1), text))
    gain = {}
    for name, broken in rules.items():
        started = time.perf_counter()
        rejected = sample.agg(F.count_if(F.expr(broken))).first()[0]
        gain[name] = rejected / (time.perf_counter() - started)
    return sorted(rules, key=gain.get, reverse=True)


def passes_rules(order: list[str], rules: Mapping[str, str]):
    """Column that is true where no rule is broken; a rule runs only on rows that passed those before it.

    A rule that gives null isn't broken.
    """
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(F.expr(rules[name]), F.lit(False)).otherwise(verdict)
    return verdict
