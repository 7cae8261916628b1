"""Synthetic documents for tests."""

import random
import re
import string

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row node group size score count draw id_hash text_hash term position copies source_key _salt".split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def spaced_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def alphanumeric_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def generate_text(seed, words, syllables="ka lo mi ne su ta ri po ve du"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(words)
    )


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) tuples, optionally followed by lang and source."""
    full_rows = [
        (*row, *("xx", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS],
        "map(1, 2) AS `odd.name`",
    )


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


def least_reachable(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
