"""Builders for small test corpora. All texts are synthetic."""

import random

from ledgerlens.functions.columns import create_small_dataframe

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = """
    key row label sketch score tile block chunk leaf prediction verdict findings winnowed hit count
    kept n_tokens token_ids component_id digest vector point host site rule bad place turn
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "1234 ?!",
    "x",
    "Ünï Çödé 😀 中文\x00\u00a0a\u0301",
    "same",
    "same",
]
SYLLABLES = {
    "north": ["sk", "ör", "vin", "hal", "grå", "ste"],
    "south": ["la", "ción", "que", "mi", "ña", "do"],
    "east": ["жи", "ко", "ста", "ров", "не", "ль"],
}


def documents(spark, rows):
    """Create a ``doc_id``/``text`` DataFrame with extra columns that collide with internal names."""
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string")
    )


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_NAMES))


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows covering each edge-case text, a duplicate row, a conflicting ID and a null ID."""
    rows = list(enumerate(EDGE_CASE_TEXTS, start=first_id))
    return [*rows, rows[-1], (first_id, "a second text"), (None, "no id")]


def generate_words(
    rng: random.Random, num_words: int, language: str = "south"
) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def sort_rows(rows) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connected_components(edges) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
