"""Builders for small test corpora. All texts, languages and addresses are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po".split(),
    "bb": "str ung sch ei ach tz ver üb".split(),
    "cc": "oi eau qué ré ç ille on è".split(),
    "dd": "жи ва то ск ый пр ен ия".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 + 34",
    "no\u00a0break\u2003space",
    "\x00 İ 😀",
]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate a text of random words with three or four syllables each."""
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(3, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[Mapping | tuple]) -> DataFrame:
    """Build a documents DataFrame from mappings or tuples, spread across several partitions."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(DOCUMENTS_SCHEMA.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).repartition(3)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's internal columns, plus one with a dotted name."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*column_names, "odd.name"))
    )
