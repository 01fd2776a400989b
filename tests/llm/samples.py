"""Synthetic test documents and helpers for reading the sample tables as plain rows."""

from __future__ import annotations

import random
import re
from collections import namedtuple

import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
Document = namedtuple("Document", "doc_id text source")


def random_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate text from random words. Texts with different seeds share no word sequences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(2, 9)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def edge_case_documents() -> list[Document]:
    """Return edge cases: nulls in each column, empty and very long texts, unusual whitespace, and duplicates.

    The duplicates cover texts, whole rows and ids.
    """
    passage = random_text(1, 120)
    rows = [
        (-(2**63), random_text(2, 30), "a"),
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r \n\n\n\n\n", ""),
        (4, passage, "b"),
        (5, passage, "B"),
        (6, f"{random_text(3, 24)}\n{passage}\n{random_text(4, 7)}", "é"),
        (7, random_text(5, 60_000), "a"),
        (8, "ha " * 3000, "b"),
        (
            9,
            "İstanbul ÉCOLE a b c d e\x1cf \x00 🙂🙂 é <|endoftext|> #1 & $2\r\n",
            "𝔞",
        ),
        (10, random_text(6, 70), None),
        (10, random_text(6, 70), None),
        (11, f"{passage} {random_text(7, 5)}", "b"),
        (11, random_text(8, 90), "b"),
        (None, f"{random_text(9, 12)}\n{passage}", "a"),
        (None, None, None),
        (2**62, random_text(6, 70), "￮"),
    ]
    return [Document(*row) for row in rows]


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table)))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def id_order(doc_id: int | None) -> float:
    """Return a sort key that orders null ids last."""
    return float("inf") if doc_id is None else doc_id
