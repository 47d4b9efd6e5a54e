"""Small test corpora. All texts, addresses and numbers in them are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starsift.llm.tables import SCHEMAS
from starsift.sources.tables import table_path
from tests.support import create_arrow_table, create_df, collect_sorted_rows

TEXTS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ka lo mi ne ru sa ti vo".split()
LEXICON = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in ("", *SYLLABLES)]
FOOTER = "All rights reserved by nobody"
CONFLICTING_COLUMN_NAMES = (
    "_document _finding _KEPT _n_words _terms a.b block component_id contaminated count document "
    "fingerprint hash keep kept leader line N_WORDS n_hit n_lines n_tokens pii_spans position row "
    "shard size token_ids training trusted verdict words"
).split()


def prose(seed: int, n_words: int = 60) -> str:
    """Generate text with Zipf-like word frequencies, twenty words per line."""
    weights = [1 / (rank + 5) for rank in range(len(LEXICON))]
    words = random.Random(seed).choices(LEXICON, weights, k=n_words)
    return "\n".join(" ".join(words[i : i + 20]) for i in range(0, n_words, 20))


def spam(seed: int, n_words: int = 60) -> str:
    """Generate low-quality text by uppercasing each word and appending symbols."""
    return " ".join(f"{word.upper()}$$$" for word in prose(seed, n_words).split())


EDGE_CASE_BENCHMARK = [
    (1, prose(900, 30)),
    (1, prose(900, 30)),
    (10, prose(900, 14)),
    (2, "Who wrote, É?"),
    (3, "zebra"),
    (None, prose(901, 13)),
    (4, None),
    (5, " ?! "),
]
EDGE_CASE_DOCUMENTS = [
    (0, None),
    (1, ""),
    (2, " \t\r\n\x0b\x0c\n"),
    (3, "One"),
    (4, "ÉCOLE İstanbul ǅ Σ K 😀 é\x00x \x1c \u0085 　 K"),
    (5, "it's <|endoftext|> they'LL  we'll\n\n'd <|endoftext|><|endoftext|>  "),
    (6, "a b c d e a b c d e f\nsame long line\nsame long line\n \n \nSAME LONG LINE"),
    (
        7,
        "😀 a@b.example_c@d.example 192.0.2.1.5 999.1.1.1 4111-1111-1111-1111 +1 (202) 555-0100",
    ),
    (8, f"who WROTE É. {prose(900, 30).upper()}! Zebra, zebras {prose(901, 13)}"),
    (9, prose(1, 20_000)),
    (10, "x" * 3000 + " " + "1" * 3000),
    (-(2**63), f"{prose(2)}\n  {FOOTER}\r\n{FOOTER}"),
    (2**63 - 1, prose(2)),
    (None, None),
    (None, prose(3)),
    (None, f"{prose(3)}\n{FOOTER}"),
    (11, prose(4)),
    (11, prose(4)),
    (11, f"{prose(5)}\n{prose(4, 20)}"),
    (12, prose(6, 900)),
    (13, f"{prose(6, 900)} extra".replace("\n", " ")),
    *((20 + i, f"{prose(20 + i)}\n{FOOTER.upper()}") for i in range(12)),
    *((40 + i, spam(40 + i)) for i in range(4)),
    *((50 + i, prose(50)) for i in range(20)),
]
EDGE_CASE_LABELS = [
    *((20 + i, 1, 0) for i in range(10)),
    *[
        (20, 1, 0),
        (9, 1, None),
        (None, 1, 0),
        (40, 0, 0),
        (41, None, None),
        (999, 1, 0),
    ],
]
EDGE_CASE_PAGES = [
    (0, None),
    (1, ""),
    (2, "example.net/en/no-scheme"),
    (3, "HTTP://WWW.Example.NET/en/Page?x=/de/#top"),
    (4, "http://example.net/EN/"),
    (5, "http://example.net"),
    (6, "http://badexample.com/de/"),
    (7, "http://example.com/de/x?next=http://example.org/fr/"),
    (8, "://org/fr/xxx"),
    (9, "http://É.example.com:8080/de/\nx"),
    (10, "http://example.net#/en/"),
    (10, "http://example.net#/en/"),
    (None, "ftp://casino-win.example.com/"),
]


def documents(spark, rows):
    """Create a DataFrame from (id, text) pairs. Bare texts get their list index as the ID."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    return create_df(spark, TEXTS_SCHEMA, rows_with_ids)


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' output and intermediate columns."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write_corpus(data_dir: Path, docs=(), labels=(), benchmark=(), pages=()) -> str:
    """Write the corpus tables as Parquet, filling in the omitted document and page columns."""
    document_rows = [
        (i, text, None, "web", None if text is None else len(text)) for i, text in docs
    ]
    tables = {
        "documents": document_rows,
        "labels": labels,
        "benchmark": benchmark,
        "pages": [(i, url, None) for i, url in pages],
    }
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(SCHEMAS[name], rows), table_path(str(data_dir), name)
        )
    return str(data_dir)


def read_pairs(data_dir: str, name: str) -> list[tuple]:
    """Read the first two columns of a table as tuples."""
    table = pq.read_table(table_path(data_dir, name))
    return list(zip(table[0].to_pylist(), table[1].to_pylist()))


def read_columns(data_dir: str, name: str, columns) -> list[tuple]:
    """Read the given columns of a table as sorted tuples."""
    return collect_sorted_rows(
        pq.read_table(table_path(data_dir, name)).select(list(columns))
    )
