"""Helpers for building small test corpora. All prose is synthetic, made of random syllables."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

SYLLABLES = {
    "en": "th er on an ing wh sh ed ly st ea tion".split(),
    "de": "sch ung ein ü ä keit ber ge pf tz ß lich".split(),
    "ru": "ов ск ни ра то ль ще ду бы жи ка ем".split(),
}

# Null and duplicate IDs, duplicate rows, and texts that are null, blank or contain no words.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t\n"),
    (903, "?! … 😀"),
    (None, "a document that has no id at all"),
    (None, None),
    (904, "one id stands for this text"),
    (904, "and also for quite another one"),
    (905, "this row was delivered twice\nwith both of its lines"),
    (905, "this row was delivered twice\nwith both of its lines"),
    (-7, "漢字とかな, zero\0byte and\r\ncarriage returns\r\n"),
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "text_hash",
    "line",
    "lines",
    "removed",
    "count",
    "score",
    "ids",
    "a.b",
)


def words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(rng: random.Random, num_sentences: int, lang: str = "en") -> str:
    return " ".join(
        " ".join(words(rng, rng.randint(4, 14), lang)).capitalize() + "."
        for _ in range(num_sentences)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_replacements):
        (tokens[index],) = words(rng, 1, "de")
    return " ".join(tokens)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[぀-鿿]|[^\W_぀-鿿]+", (text or "").lower())


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with extra columns to test name conflicts."""
    df = frame(spark, "doc_id long, text string", *rows).repartition(3)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def write_corpus(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def jaccard(first: set, second: set) -> float:
    return len(first & second) / len(first | second) if first and second else 0.0


def find_connected_components(
    nodes: Sequence[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the first node, in input order, of its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component, key=nodes.index) for node, component in components.items()
    }
