"""Helpers for building small test corpora. All text is synthetic, including the malformed and toxic samples."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "pages": "page_id long, url string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ou ing".split(),
    "de": "sch ung keit ein ber lich ä ü zu ge ver tz pf ach ie".split(),
    "ru": "ст но то на ен ов ни ра во ко ли ка пр ер ро".split(),
}
INSULTS = ["nitwit", "blockhead", "numbskull", "dimwit"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "1234 5678 !!!",
    "One Two",
    "It's  ΟΔΥΣΣΕΥΣ in İstanbul,\n\n they'LL say: cafe\u0301\u00a0 \u2003no\x1c\x85 \x00 end  ",
    "日本語のテキスト 😀👍🏽 мир",
    "before<|endoftext|> <|startoftext|>after <|ENDOFTEXT|>",
    "same same same same same same same same same same same same same same same same",
]


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate deterministic synthetic text from the given language's syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def generate_toxic_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate synthetic text with three insults inserted at random positions."""
    rng = random.Random(seed)
    words = generate_text(seed, num_words, language).split()
    for insult in rng.sample(INSULTS, 3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name requires quoting."""
    return df.withColumns({name: lit("extra") for name in (*names, "odd.name")})


def write_corpus(
    spark: SparkSession, output_dir: Path, **tables: Sequence[tuple]
) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_df(spark, schema, tables.get(name, [])).toArrow(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_sample_table(
    sample_data: Path, name: str, scale: str = "sf0.01"
) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(sample_data / scale / f"{name}.parquet").to_pylist()


def get_initial_plan(df: DataFrame) -> str:
    """Return the query's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    """Assert that the plan has no Python or RDD operators and no Cartesian or nested loop joins."""
    plan = get_initial_plan(df)
    assert not [
        operator
        for operator in ("Python", "Arrow", "Pandas", "RDD", "Cartesian", "NestedLoop")
        if operator in plan
    ]
