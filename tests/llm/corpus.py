"""Synthetic documents and the edge-case rows that every operator must handle."""

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support.rows import make_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at".split(),
    "de": "sch ung keit ge ver ü ß ein ach ie".split(),
    "ru": "ра по ст но ко ли ть же ва ни".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row kept label score count key shard block steps stratum col hash document words ids "
    "n_words digest summary component_id first group contaminated token host path rule verdict id"
).split()


def prose(seed: object, words: int = 120, language: str = "en") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = Random(str(seed))
    syllables = SYLLABLES[language]
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "".join(
        token + rng.choice([" "] * 14 + [". ", ".\n"]) for token in tokens
    ).strip()


def mutate_text(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    rng, words = Random(str(seed)), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.getrandbits(32)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (ID, text) rows with nulls, blanks, a very long text, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\r\n",
        "\x00",
        "...",
        "12 34",
        "İ\u00a0É😀 中文",
        "x" * 30_000,
    ]
    return [
        *enumerate(texts, -100),
        (-50, prose("long", 40_000)),
        *[(-40, prose("repeated"))] * 2,
        (-30, prose("one")),
        (-30, prose("other")),
        (None, prose("no id")),
        (None, None),
    ]


def make_docs(rows: Iterable[tuple], schema_suffix: str = "") -> DataFrame:
    """Build documents with ID, text and ``schema_suffix`` columns, plus ``CONFLICTING_COLUMNS``."""
    docs = make_df("doc_id bigint, text string" + schema_suffix, rows).coalesce(2)
    return docs.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in docs.columns}
    )


def make_labels(rows: Iterable[tuple]) -> DataFrame:
    """Build a labels DataFrame from (ID, label) rows."""
    return make_df("doc_id bigint, label int", rows).coalesce(2)


def read_column(data_dir: str, table: str, column: str) -> dict:
    """Read one column of a table in ``data_dir`` into a dict keyed by ``doc_id``."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=["doc_id", column]
    )
    return dict(zip(*arrow_table.to_pydict().values()))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the corpus tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()
