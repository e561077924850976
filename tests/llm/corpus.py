"""Small corpora for the tests. All text here is synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing tion wh ly".split(),
    "de": "sch ein ung keit ver ge pf tz ä ö ü ß lich ach".split(),
    "es": "ción ado ñ que ll rr os as í ó mente ez ue ja".split(),
}

# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMN_NAMES = "doc id key size name value position word chunk salt copy verdict carried_0 a.b c`d".split()


def generate_text(seed: int, n_words: int, language: str = "en") -> str:
    """Generate deterministic sentences of synthetic words from the language's syllables."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "a",
    "Two Words",
    "two words",
    "12 345 $%&",
    "ÉCOLE école École",
    "nul\x00inside and no break\x85or\x1cseparator",
    "日本語のテキスト、空白なし。" * 9,
    "🙂 👩‍👩‍👧 emoji " * 12,
    "ab" * 3_000,
    generate_text(1, 40_000),
    generate_text(2, 60),
    generate_text(2, 60),
]


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows of edge-case texts, plus a duplicate row, a duplicate id, a null id and extreme ids."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    return [
        *rows,
        rows[-1],
        (3, generate_text(3, 30)),
        (None, generate_text(4, 30)),
        (2**63 - 1, generate_text(4, 30)),
        (-(2**62), "a"),
    ]


def create_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from the rows, adding columns whose names could collide with an operator's."""
    extra_columns = [
        f"'extra' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMN_NAMES
    ]
    return (
        spark.createDataFrame(_to_arrow_table(rows, schema))
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted so that Spark's row order does not matter."""
    return sort_rows(tuple(row.values()) for row in collect_dicts(df.select(*columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their repr, since they may contain nulls."""
    return sorted(rows, key=repr)


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read a table from the sample dataset without Spark."""
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def write_documents(data_dir: Path, rows: Sequence[dict]) -> str:
    """Write the rows to documents.parquet and return the directory path."""
    pq.write_table(
        pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA),
        data_dir / "documents.parquet",
    )
    return str(data_dir)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content: str | bytes) -> str:
    """Return the SHA-256 hex digest of bytes or of a UTF-8 encoded string."""
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def _to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_types = {"long": pa.int64(), "string": pa.string()}
    fields = {
        name: arrow_types[type_name]
        for name, type_name in map(str.split, schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
