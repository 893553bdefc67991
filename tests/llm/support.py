"""Synthetic documents and pure-Python reference implementations of shared operator logic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.llm.tables import SCHEMAS
from tests.support import table

# Syllables used to generate text in each synthetic language.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne", "sa", "ri", "po"],
    "bb": ["sch", "ung", "ei", "ber", "ü", "ach", "ten", "ge"],
    "cc": ["да", "ни", "ко", "ст", "ов", "ра", "ли", "ме"],
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def generate_text(seed: int, num_words: int = 120, lang: str = "aa") -> str:
    """Generate synthetic text with ``num_words`` words, deterministic for a given seed."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(tokens[k : k + 12]).capitalize() + "." for k in range(0, num_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[k : k + 3]) for k in range(0, len(sentences), 3)
    )


def make_doc(doc_id, text, lang="aa", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark, values) -> DataFrame:
    return table(spark, SCHEMAS["documents"], values).repartition(3)


def texts(spark, values) -> DataFrame:
    """Create a documents DataFrame from texts, assigning sequential IDs from 0."""
    return documents(
        spark, [make_doc(doc_id, text) for doc_id, text in enumerate(values)]
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate columns."""
    names = """
        all block blocked cell center component count cost data distance fingerprint first found
        group host ids key kept label length lines offset part path position prediction queue rank
        row row_hash rule score size start target times turns vector wanted weight words x"""
    return df.withColumns(
        {n: F.lit("extra") for n in names.split() if n not in df.columns}
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow", plan))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  padded\t\tand \r\n broken  ",
    "É İ ß Σ no\u00a0break em\u2003space next\u0085line unit\x1fsep nul\x00byte",
    "😀 👩‍👩‍👧 中文 字 it's we'll 'quoted' 12 3.5",
    "a a a a a a a a a a a a",
    "x y z w v\nx y z w v\n\n \nx y z w v\r\n#*$%&|<>",
]
