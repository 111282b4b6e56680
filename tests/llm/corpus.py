"""Small synthetic corpora for tests."""

import random
from collections import Counter
from itertools import product

from navflow.sources.small_tables import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for their internal and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row row_key size salt place content group copies score kept tie slice start shard "
    "token_ids n_lines component receiver n_links position odd.name"
).split()

SYLLABLES = {
    "en": ["th", "ing", "er", "on", "sh", "ea", "wh", "ly"],
    "de": ["sch", "ung", "ei", "ö", "keit", "pf", "ß", "ge"],
    "ru": ["ст", "ов", "ни", "я", "ко", "пр", "ы", "же"],
}
VOCABULARIES = {
    lang: [
        "".join(parts) for n in (1, 2, 3, 4) for parts in product(syllables, repeat=n)
    ]
    for lang, syllables in SYLLABLES.items()
}


def words(rng, n, lang="en"):
    return rng.choices(VOCABULARIES[lang], k=n)


def random_text(rng, n, lang="en"):
    return " ".join(words(rng, n, lang))


def apply_random_edits(rng, text, n_edits):
    """Return ``text`` with random word substitutions, deletions and insertions."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        idx = rng.randrange(len(tokens))
        tokens[idx : idx + rng.randrange(2)] = words(rng, rng.randrange(2))
    return " ".join(tokens)


def make_edge_case_texts(first_id=10_000):
    """Return (id, text) edge cases: nulls, empty strings, duplicates, unusual bytes, long texts."""
    rng = random.Random(first_id)
    duplicate = random_text(rng, 30)
    shared = random_text(rng, 30)
    long = random_text(rng, 30_000)
    texts = [
        None,
        None,
        "",
        "",
        " \t\n\r\x0b\x0c",
        "\n\n",
        "12 34 !?",
        "one",
        "ONE",
        "one\ttwo",
    ]
    texts += [
        "É",
        "é",
        "É A",
        "É a",
        "a b",
        "a b",
        "nul\x00",
        "nul",
        "😀 𝒳 漢字",
        "a" * 5000,
    ]
    texts += [long, apply_random_edits(rng, long, 5), "a" * 4000 + "b", shared]
    return [
        *enumerate(texts, first_id),
        *[(first_id - 1, duplicate)] * 2,
        (first_id - 2, random_text(rng, 30)),
        (first_id - 2, random_text(rng, 30)),
        (None, shared),
        (None, random_text(rng, 30)),
        (None, None),
        (-(2**63), random_text(rng, 30)),
    ]


def documents(spark, records):
    """Build a three-partition DataFrame of documents, adding conflicting column names.

    Each record is (doc_id, text[, lang[, source]]).
    """
    padded = [(*record, None, None)[:4] for record in records]
    return with_conflicting_columns(
        create_small_dataframe(spark, padded, DOCUMENTS_SCHEMA)
    ).coalesce(3)


def with_conflicting_columns(df):
    extra_cols = [
        f"'extra' AS `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.selectExpr("*", *extra_cols, "map('a', 1) AS tags")


def row_multiset(df, *columns):
    """Collect the given columns into a Counter of row tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))


def split_words(text):
    return (text or "").encode().lower().split()


def connected_components(n_nodes, edges):
    """Return the smallest node in each node's connected component, using union-find."""
    parents = list(range(n_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def min_component_ids(ids, roots):
    """Return the smallest non-null ID in each row's component."""
    pairs = [
        (doc_id, root)
        for doc_id, root in zip(ids, roots, strict=True)
        if doc_id is not None
    ]
    min_id_by_root = {root: doc_id for doc_id, root in sorted(pairs, reverse=True)}
    return [min_id_by_root.get(root) for root in roots]
