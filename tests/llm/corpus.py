"""Helpers for building small test corpora. All text is generated from random syllables."""

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or".split(),
    "fr": "é è eau oi ment que ier ou aux tre le ç".split(),
    "de": "sch ung ein ver ge ich ä ü keit zu pf ß".split(),
    "ru": "по ст на ко ни ра то ов ли да".split(),
}


def words(n_words: int, seed: int, lang: str = "en") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int, lang: str = "en") -> str:
    return " ".join(words(n_words, seed, lang))


def replace_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace `n_replacements` randomly chosen words in the text."""
    rng, tokens = random.Random(seed), text.split()
    for position in rng.sample(range(len(tokens)), n_replacements):
        tokens[position] = f"x{seed}y{position}"
    return " ".join(tokens)


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect `columns` into a dict keyed by the DataFrame's first column, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def brute_force_components(ids: list[int], has_edge) -> dict[int, tuple[int, int]]:
    """Return each node's degree and its connected component's minimum ID by checking all pairs."""
    neighbours = {a: [b for b in ids if b != a and has_edge(a, b)] for a in ids}
    component_ids = {}
    for start in sorted(ids):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return {node: (len(neighbours[node]), component_ids[node]) for node in ids}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "one",
    "  two   blanks  \n\n\nand lines\r\n",
    "it's we'll I'd, no.'s a!? x:y",
    "<s>a</s> <unk> <|endoftext|>b <|endoftext|> <0x41>",
    "no\u00a0break \u2003 em\u0085 next é é\n",
    "日本語のテキスト 😀😀 \U0010fffd\x00\x01 ▁▁ İΣς",
    "12345 3.14 1,000",
    "a" * 5000,
    " " * 300 + "end",
]
