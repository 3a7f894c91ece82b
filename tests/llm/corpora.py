"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterproof.frames import create_small_df
from meterproof.llm import sql
from tests.support import get_physical_plan, collect_sorted_rows

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
_DEFAULT_SYLLABLES = "ba ko ri lu men sa ti vo ra del".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, n_words: int = 80, syllables: Sequence[str] = _DEFAULT_SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source[, lang]])`` rows."""

    def build_row(doc_id, text, source="web", lang="en") -> tuple:
        return doc_id, text, lang, source, None if text is None else len(text)

    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return create_small_df(
        spark, (build_row(*row) for row in rows), schema
    ).repartition(3)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns."""
    return df.withColumns({name: F.lit("extra") for name in column_names.split()})


def read_parquet_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_matches_statement(result: DataFrame, name: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        expected = connection.sql(sql.get_statement(name))
        assert result.columns == expected.columns
        assert collect_sorted_rows(result) == sorted(expected.fetchall())


def assert_runs_in_jvm(result: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_physical_plan(result)
    )
