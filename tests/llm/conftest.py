from __future__ import annotations

from dataclasses import dataclass

import pytest

from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    Document,
    edge_case_documents,
    random_text,
    read_sample_rows,
)


@dataclass(frozen=True)
class Corpus:
    folder: str

    def rows(self, table: str, *columns: str) -> list[tuple]:
        return read_sample_rows(self.folder, table, *columns)

    @property
    def documents(self) -> list[Document]:
        return [Document(*row) for row in self.rows("documents", *Document._fields)]


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus(request, frame, data_dir, tmp_path_factory):
    """Return a corpus backed by the sample data, synthetic edge cases or empty tables."""
    if request.param == "sample":
        return Corpus(data_dir)
    html = f"<p>{random_text(1, 40_000)}</p>"
    tables = {
        "documents": (DOCUMENTS_SCHEMA, edge_case_documents()),
        "benchmark": (
            "item_id long, text string",
            [
                (10, random_text(1, 30).upper()),
                (9, random_text(1, 14)),
                (9, random_text(1, 14)),
                (3, "HA, ha!"),
                (4, "?!"),
                (5, None),
            ],
        ),
        "labels": (
            "doc_id long, toxic int",
            [(1, 1), (4, 1), (5, None), (6, 0), (7, 0), (10, 1), (99, 1), (None, 0)],
        ),
        "pages": (
            "page_id long, url string, html string",
            [
                (7, "http://a.example/", html),
                (3, None, html),
                (4, "http://a.example/é b\r\nWARC-Type: revisit", None),
                (5, "", ""),
                (6, "http://b.example/", "\r\n\r\nWARC/1.1\r\n\r\n🙂"),
                (6, "http://b.example/", "\r\n\r\nWARC/1.1\r\n\r\n🙂"),
                (None, "http://c.example/", html),
                (0, "http://d.example/", "x" * 65536),
            ],
        ),
    }
    folder = tmp_path_factory.mktemp(request.param)
    for name, (schema, rows) in tables.items():
        frame(schema, rows if request.param == "odd" else []).repartition(
            3
        ).write.parquet(f"{folder}/{name}.parquet")
    return Corpus(str(folder))
