"""Helpers for building small test corpora. All languages and words are synthetic."""

import random

import pyarrow as pa

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ri", "so", "ke", "ma", "no"],
    "bb": ["sch", "ung", "ber", "ein", "zw", "üch", "pf", "ach", "keit", "tz"],
    "cc": ["eau", "oi", "qué", "ille", "aux", "è", "ç", "eux", "ou", "vy"],
}
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "row",
    "label",
    "draw",
    "salt",
    "blob",
    "fingerprint",
    "leaks",
    "value",
    "doc",
)


def generate_text(seed, num_words, language="aa"):
    """Generate ``num_words`` words in the given language, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_document_rows(texts, first=0, **columns):
    """Build document rows with consecutive IDs starting at ``first``."""
    return [
        {"doc_id": first + n, "text": text, **columns} for n, text in enumerate(texts)
    ]


def make_edge_case_rows():
    """Build rows covering null, empty, blank, unusual and very long text, duplicates and null IDs."""
    texts = [
        None,
        "",
        " \t\n",
        "1234 !!",
        "𝔘ñí 語 ÉA b\x0bc",
        "x" * 5000,
        generate_text("long", 30_000),
    ]
    duplicate_row = {"doc_id": 9100, "text": generate_text("twice", 40)}
    null_id_rows = [
        {"doc_id": None, "text": generate_text(f"nameless {n}", 30)} for n in range(2)
    ]
    return [
        *make_document_rows(texts, first=9000),
        duplicate_row,
        duplicate_row,
        *null_id_rows,
    ]


def documents(spark, rows):
    """Create a documents DataFrame with ``CONFLICTING_COLUMNS`` added. Missing fields are null."""
    table = pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).coalesce(2)
