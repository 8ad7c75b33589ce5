"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "  ÉCOLE École no break İ 😀\x00\x1c  ",
    "tab\tand\x0bfeed\x0cand\rreturn\r\nend\n",
    "x" * 70_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_key lines dropped position digest count size draw weight copies target block"
    " fingerprint language kept copy keeper bucket key n_words payload odd.name"
).split()

_STOP_WORDS = "the of and to in is it on".split()
_SYLLABLES = "ka lo mi ren sut va dor e pli an".split()
_WORDS = _STOP_WORDS + [
    "".join(_SYLLABLES[int(digit)] for digit in str(number))
    for number in range(10, 6000)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(_WORDS) + 1)))


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate Zipf-distributed words with occasional commas and periods."""
    words = rng.choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words)
    return " ".join(word + rng.choice([""] * 14 + [",", "."]) for word in words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace (pure-Python reference implementation)."""
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and a fixed language and source."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )
