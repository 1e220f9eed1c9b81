"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from panelcast.session import create_local_table

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "n",
    "size",
    "length",
    "label",
    "score",
    "kept",
    "keep",
    "digest",
    "fingerprint",
    "text_hash",
    "copies",
    "pattern",
    "spans",
    "position",
    "host",
    "path",
    "code",
    "odd.name",
)
_SYLLABLES = ("ta", "re", "mi", "son", "lu", "ke", "dor", "an", "é", "ßo", "vi", "ul")


def generate_text(seed: int, num_words: int = 80) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def perturb_text(text: str, seed: int, changes: int = 1) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_local_table(spark, enumerate(texts), "doc_id long, text string")


def build_edge_case_documents() -> list[tuple]:
    """Return edge-case documents as (doc_id, text, lang, source) tuples."""
    long_text = generate_text(1, 30_000)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "One two",
        "a b c",
        "a  b\nc",
        "abc",
        "A B C",
        "ÉÈ İ ΑΣ e\u0301 \u0301x",
        "no\u00a0break\u2003space\x1c\x85",
        "😀 中文 \x00 nul",
        "it's 'll",
        "x<|endoftext|>y <|ENDOFTEXT|>",
        "x" * 50_000,
        "7" * 6_000,
        long_text,
        perturb_text(long_text, 0),
        "😀 write to ann.lee@mail.example.org or call +1 (202) 555-0142 from 10.0.0.255",
        "card 4111 1111 1111 1111, not 4111 1111 1111 1112; host 999.1.1.1",
        *(generate_text(seed) for seed in range(30)),
        *(perturb_text(generate_text(97, 600), seed, changes=3) for seed in range(12)),
        *("spam " * (40 + i) for i in range(8)),
    ]
    sources = ["hot", "hot", "Zed", None, "é", ""]
    rows = [
        (3 * i - 5, text, [None, "en", "de"][i % 3], sources[i % 6])
        for i, text in enumerate(texts)
    ]
    duplicate_id_row = (rows[21][0], generate_text(99), "en", "hot")
    null_id_rows = [
        (None, generate_text(98), "en", "hot"),
        (None, rows[22][1], None, None),
    ]
    return [*rows, rows[20], rows[20], rows[0], duplicate_id_row, *null_id_rows]


EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://",
    "HTTP://WWW.Example.NET/en/x",
    "ftp://net/",
    "http://net",
    "http://a.net?x=/",
    "http://example.net/EN/",
    "http://badexample.net/en/1",
    "http://a.example.com/de/?q=1#f",
    "http://example.com/de",
    "http://example.com:80/de/",
    "x://É.ORG/fr/é",
    "http://a.org#/fr/",
    "http://a.com/?u=http://b.net/",
    "http://a.net/\nline",
    "http://internet/",
    "http://a.net/" + "z" * 50_000,
    "ftp://net/",
]


def build_edge_case_vectors() -> list[tuple]:
    rng = random.Random(0)
    valid_rows = [(vec_id, [rng.gauss(0, 1) for _ in range(3)]) for vec_id in range(12)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [1.0, float("nan"), 0.0],
        [1.0, 2.0],
    ]
    invalid_vectors.append([float("-inf"), 1.0, 1.0])
    tied_rows = [
        (20, [1.0, 1.0, 1.0]),
        (31, [2.0, 0.0, 0.0]),
        (30, [0.0, 2.0, 0.0]),
        (32, [1e30] * 3),
    ]
    invalid_rows = [(40 + 20 * i, vector) for i, vector in enumerate(invalid_vectors)]
    return [
        *valid_rows,
        valid_rows[0],
        valid_rows[1],
        *tied_rows,
        *invalid_rows,
        (None, [1.0, 1.0, 1.0]),
    ]


def write_edge_case_tables(output_dir: Path, empty: bool = False) -> str:
    docs = build_edge_case_documents()
    spam_flags = [(doc_id, int("spam" in (text or ""))) for doc_id, text, _, _ in docs]
    labels = [(doc_id, 1 - is_spam, is_spam) for doc_id, is_spam in spam_flags]
    int64 = pa.int64()
    string = pa.string()
    int32 = pa.int32()
    tables = {
        "documents": (
            docs,
            {"doc_id": int64, "text": string, "lang": string, "source": string},
        ),
        "labels": (
            [*labels[3:], (1, None, None), (10**9, 1, 7)],
            {"doc_id": int64, "quality": int32, "toxic": int32},
        ),
        "pages": (
            [*enumerate(EDGE_CASE_URLS), (None, None)],
            {"page_id": int64, "url": string},
        ),
        "embeddings": (
            build_edge_case_vectors(),
            {"vec_id": int64, "embedding": pa.list_(pa.float32())},
        ),
    }
    for name, (rows, column_types) in tables.items():
        table = pa.table(list(map(list, zip(*rows))), schema=pa.schema(column_types))
        for column in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(column, pa.array(["extra"] * len(rows)))
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            part_table = (
                table[:0] if empty else table.take(list(range(part, len(rows), 3)))
            )
            pq.write_table(
                part_table, output_dir / f"{name}.parquet" / f"{part}.parquet"
            )
    return str(output_dir)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def count_sql_rows(data_dir: str, table: str, statement: str) -> Counter:
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return Counter(connection.sql(statement).fetchall())


def count_rows(table: DataFrame) -> Counter:
    return Counter(map(tuple, table.collect()))
