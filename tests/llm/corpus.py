"""Small test corpora. All words, pages and addresses are synthetic."""

import os
import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int"
PAGES_SCHEMA = "page_id bigint, url string, html string"

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po".split(),
    "bb": "ér zü qua ght ço wy fja öd".split(),
}
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """row key ids digest packed shared fingerprint component component_id count size slot block
    label content metadata quality kept host template payload original node copies first held_out symbols
    word score n_tokens rank position offset draw""".split()


def generate_prose(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate random sentences from the syllables of `lang`, favouring short words."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def generate_edge_case_documents(seed: int = 1) -> list[tuple]:
    """Generate documents in two languages, with duplicate texts and null, empty, very long or duplicate rows."""
    rng = random.Random(seed)
    langs = [rng.choice(["aa", "bb"]) for _ in range(60)]
    texts = [generate_prose(rng, rng.randint(1, 300), lang) for lang in langs]
    passage = generate_prose(rng, 120)
    base_text = generate_prose(rng, 900)
    sources = ["web", "web", "books", "wire"]
    rows = [document(n, text, langs[n], sources[n % 4]) for n, text in enumerate(texts)]
    rows += [document(100 + n, texts[0]) for n in range(12)]
    rows += [document(200 + n, f"{base_text} extra{n}") for n in range(12)]
    rows += [
        document(300 + n, f"{texts[n]}\n{passage} {texts[n + 1]}") for n in range(5)
    ]
    return rows + [
        document(400, None, None, None),
        document(401, ""),
        document(402, " \t\r\n\x0b\x0c "),
        document(
            403,
            "Two\N{NO-BREAK SPACE}words  ÀB İstanbul ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} 你好 🙂 it's",
        ),
        document(404, generate_prose(rng, 40_000)),
        document(405, "".join(rng.choices("abcdefgh", k=20_000))),
        document(406, "again and " * 500),
        document(None, texts[1]),
        document(None, generate_prose(rng, 50)),
        document(-100, generate_prose(rng, 30)),
        document(7, generate_prose(rng, 40)),
        rows[5],
    ]


def create_df_with_conflicting_columns(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    df = create_df(spark, schema, rows)
    extra_columns = {
        name: lit("clash") for name in _CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns).repartition(3)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component using naive set merging."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def min_non_null(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
