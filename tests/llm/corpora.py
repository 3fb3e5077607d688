"""Small test corpora. All texts, languages and addresses are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.builders import make_arrow_table, make_df

TEXT_SCHEMA = "doc_id long, text string"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"
PAGE_SCHEMA = "page_id long, url string, html string"
SCHEMAS = {
    "documents": f"{TEXT_SCHEMA}, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": EMBEDDING_SCHEMA,
    "pages": PAGE_SCHEMA,
}

SYLLABLES = {
    "aa": "ka lo mi nu ra te so ha wi pe".split(),
    "bb": "sch ung ver ei ü te ach ber ö zu".split(),
    "cc": "eau oi é que ment ra an tre ç è".split(),
    "dd": "да не ко ли ство при ть ов ен я".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two   words\n",
    "no\u00a0break\u00a0  and\u2003 \n em\u3000\u3000 wide\x85  next\x1c \x1f end",
    "NUL\x00 \x00 inside",
    "İstanbul ΟΔΟΣ STRAẞE e\u0301 \u0301 👩‍👩‍👧 日本語 の 文",
    "it's <|endoftext|> we'll<|startoftext|>\n<|endoftext|> 'd 12345 ...",
    "123 456 !!!",
    "x" * 5000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "shard bucket key group tile weight size count digest node component component_id others row rate copies target "
    "score rank host path rule action address class order draw n_words kept block cell dims statistics _source _plan"
).split()


def generate_prose(seed: object, n_words: int, lang: str = "aa") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", "", ",", "."]) for word in words
    )


def generate_low_quality_text(seed: int, n_words: int) -> str:
    """Generate text degraded in one of three ways, selected by the seed."""
    words = generate_prose(seed, n_words).split()
    variants = [
        [f"{word.upper()}!!" for word in words],
        [f"{word}$$$" for word in words],
        words[:1] * n_words,
    ]
    return " ".join(variants[seed % 3])


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"new{rng.randrange(1000)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def assign_doc_ids(texts: Iterable[str | None]) -> list[tuple[int, str | None]]:
    """Pair the texts with shuffled ids, including negative and very large ones."""
    texts = list(texts)
    ids = [(index - 3) * 1_000_000_000_007 for index in range(len(texts))]
    random.Random(0).shuffle(ids)
    return list(zip(ids, texts))


def make_df_with_conflicting_columns(
    schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' internal columns."""
    return make_df(schema, rows).withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMN_NAMES}
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given rows as Parquet tables in `folder`, leaving all other tables empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
