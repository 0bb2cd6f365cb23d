"""Synthetic documents and helpers for the corpus tests."""

import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ren", "sa"],
    "bb": ["zh", "vo", "ick", "pr", "eu", "dy"],
    "cc": ["ño", "qué", "ía", "gü", "bö", "ch"],
}
# Names that the operators use for output or temporary columns.
CLASHING_NAMES = (
    "score n_words n_hit kept_text fingerprint component_id first node blob rules start end label "
    "rank copy checksum position payload shard key cell lives _salt _rank a.b"
).split()

Document = tuple[int | None, str | None]


def generate_text(seed: int, words: int = 80, language: str = "aa") -> str:
    """Generate sentences in a synthetic language."""
    rng = random.Random(seed)
    vocabulary = [
        "".join(p) for n in (1, 2, 3) for p in product(SYLLABLES[language], repeat=n)
    ]
    weights = [1 / (rank + 5) for rank in range(len(vocabulary))]
    tokens = rng.choices(vocabulary, weights, k=words)
    sentences = [
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, words, 9)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).rstrip()


def edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, long text, unusual Unicode and duplicate rows and ids."""
    return [
        (-5, None),
        (0, ""),
        (1, " \t\r\n\v\f"),
        (2, "Word"),
        (3, "two\twords"),
        (
            4,
            "ÉCOLE İstanbul ΟΔΟΣ e\u0301 \u0301x a\u00a0b \x1c\x85 😀😀 \x00 12.5% it's ~ a~b",
        ),
        (5, generate_text(1)),
        (5, generate_text(1)),
        (5, generate_text(2)),
        (6, generate_text(1).upper()),
        (7, generate_text(3, words=400_000)),
        (8, "echo " * 3000),
        (None, generate_text(1)),
        (None, generate_text(4)),
        (
            2**62,
            f"{generate_text(5)} <|endoftext|> {generate_text(2)} echo {'echo ' * 40}",
        ),
    ]


def make_documents_df(spark: SparkSession, rows: list[Document]) -> DataFrame:
    """Build a DataFrame with ``doc_id`` and ``text`` columns."""
    return spark.createDataFrame(make_documents_table(rows))


def make_documents_table(rows: list[Document]) -> pa.Table:
    """Build an Arrow table with ``doc_id`` and ``text`` columns."""
    doc_ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    return pa.table(
        {"doc_id": doc_ids, "text": pa.array([t for _, t in rows], pa.string())}
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with colliding names and a map column, all of which operators must ignore."""
    extra = {name: lit("mine") for name in CLASHING_NAMES if name not in df.columns}
    return df.withColumns(extra | {"tags": create_map(lit("k"), lit(1))})


def read_stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in ``data_dir`` as tuples, without Spark."""
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) into a multiset of rows. Arrays become tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, df.select(*columns or "*").collect()))


def component_representatives(
    sort_keys: list, edges: list[tuple[int, int]]
) -> list[int]:
    """For each node, return the index with the smallest sort key in its connected component."""
    components = [{node} for node in range(len(sort_keys))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[a]:
                components[node] = components[a]
    return [min(component, key=sort_keys.__getitem__) for component in components]
