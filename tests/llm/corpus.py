"""Synthetic test documents and pure-Python reference implementations of shared operator logic."""

import hashlib
import re
from collections.abc import Callable, Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyward.llm.frames import TABLE_SCHEMAS
from tallyward.sources.tables import get_table_path
from tests import support

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "no\u00a0break\u2003or\x1cnull\x00 splits a word",
    "Été İstanbul ΣΑΣ 漢字 🙂 e\u0301 \u0301",
    "x" * 30_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_words(seed: int, length: int) -> list[str]:
    """Generate random words, about a quarter of which are stop words."""
    rng = Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
    return [
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.25
            else "".join(rng.choices(syllables, k=rng.randint(2, 5)))
        )
        for _ in range(length)
    ]


def generate_text(seed: int, length: int) -> str:
    return " ".join(generate_words(seed, length))


def apply_random_edits(words: Sequence[str], num_edits: int, rng: Random) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    result = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(result))
        replacement = [f"edit{rng.randrange(4)}"][: rng.randint(0, 2)]
        result[index : index + rng.randint(0, 1)] = replacement
    return result


def table(spark: SparkSession, schema_ddl: str, rows: Iterable) -> DataFrame:
    return support.make_df(spark, DataType.fromDDL(schema_ddl), rows)


def make_documents_df(spark: SparkSession, rows: Iterable) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns whose value is the column name."""
    return df.withColumns({name: F.lit(name) for name in names})


def write_corpus_table(data_dir, name: str, rows: Iterable) -> str:
    """Write one corpus table and return its data directory. Omitted columns are null."""
    support.write_parquet(
        get_table_path(str(data_dir), name), DataType.fromDDL(TABLE_SCHEMAS[name]), rows
    )
    return str(data_dir)


def brute_force_components(
    ids: Sequence, has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return (degree, minimum ID in the connected component) per row by comparing all pairs."""
    nodes = range(len(ids))
    neighbors = [[b for b in nodes if a != b and has_edge(a, b)] for a in nodes]
    result = []
    for node in nodes:
        visited, frontier = {node}, {node}
        while frontier:
            frontier = {b for a in frontier for b in neighbors[a]} - visited
            visited |= frontier
        non_null_ids = [ids[i] for i in visited if ids[i] is not None]
        result.append((len(neighbors[node]), min(non_null_ids, default=None)))
    return result
