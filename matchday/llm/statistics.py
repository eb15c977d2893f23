"""Surface statistics of whole texts, shared by the outlier rules and the quality classifier."""

from __future__ import annotations

from collections import Counter
from string import ascii_uppercase, punctuation

import pyarrow as pa
from pyspark.sql import DataFrame

from matchday.llm.batches import as_bytes, map_batches

# Characters that mark leftovers of markup, tables and templates.
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\r\x0b\x0c"

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_distinct_words", "n_upper", "n_punctuation", "n_lines")


def _left_without(text: bytes, removed: bytes) -> int:
    return len(text.translate(None, removed))


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words lying in a run of ``window`` words that occurs at least twice, the first occurrence included."""
    runs = list(zip(*(words[i:] for i in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    times = Counter(runs)
    covered = last = 0
    for at, run in enumerate(runs):
        if times[run] > 1:
            covered += at + window - max(at, last)
            last = at + window
    return covered


def text_statistics(text: bytes) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for one text. Words are runs of anything but ASCII blanks."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(BLANKS)]
    in_words = text.translate(None, BLANKS)
    return (
        len(words),
        len(in_words.decode("utf-8", "replace")),
        len(text) - _left_without(text, SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(set(words)),
        len(text) - _left_without(text, ascii_uppercase.encode()),
        len(text) - _left_without(text, punctuation.encode()),
        len(lines),
    )


def with_statistics(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns named in ``keep`` and one long per name in ``STATISTICS``.

    Whole texts are read; a NULL text counts as empty. Other columns are ignored.
    """
    kept = ("doc_id", *keep)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = list(zip(*map(text_statistics, as_bytes(batch.column("text"))))) or [()] * len(STATISTICS)
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), *(pa.array(x, pa.int64()) for x in found)], [*kept, *STATISTICS])

    types = dict(docs.dtypes)
    schema = ", ".join([*(f"{c} {types[c]}" for c in kept), *(f"{c} bigint" for c in STATISTICS)])
    return map_batches(docs.select(*kept, "text"), work, schema)
