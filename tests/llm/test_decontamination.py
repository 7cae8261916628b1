import random
from collections import Counter

import pytest

from candlewick.llm.decontamination import contamination, drop_contaminated
from candlewick.llm.frames import ROW_KEY
from candlewick.llm.inverted_index import build_index
from candlewick.operators import lookup
from tests.llm.corpus import (
    alphanumeric_words,
    documents,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force_contamination(doc_id, text, items, size):
    words = alphanumeric_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = alphanumeric_words(item_text)
        ngram_size = min(size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions |= set(range(start, start + ngram_size))
                matched_item_ids |= {item_id} - {None}
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(matched_item_ids),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_contamination_matches_brute_force_on_dense_overlaps_and_edge_cases(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(2)

    def sample_text(num_words):
        return " ".join(rng.choices(["a", "B,", "b", "É", "é", "c-d"], k=num_words))

    items = [
        *((n, sample_text(rng.randint(3, 12))) for n in range(8)),
        (20, None),
        (21, "?!"),
        (None, "x y"),
        (22, "solo"),
    ]
    items += [items[0], (23, items[1][1]), (24, "a unseen")]
    rows = [(n, sample_text(rng.randint(0, 80))) for n in range(25)]
    rows += [
        rows[3],
        (3, "Solo"),
        (None, "x y z"),
        (None, "x z y"),
        (40, None),
        (41, ""),
        (42, "a " * 50),
    ]
    actual = contamination(
        with_conflicting_columns(documents(spark, rows)),
        spark.createDataFrame(items, ITEM_SCHEMA),
        4,
    )
    assert collect_sorted_tuples(actual) == sorted(
        (brute_force_contamination(*row, items, 4) for row in rows), key=repr
    )


def test_drops_document_when_trailing_13_gram_reaches_threshold(spark):
    item_text = " ".join(f"q{i}" for i in range(20))
    thirteen_gram, twelve_gram = (
        " ".join(item_text.split()[3:end]) for end in (16, 15)
    )
    rows = [
        (1, f"{generate_text(1, 247)} {thirteen_gram}"),
        (2, f"{generate_text(2, 248)} {thirteen_gram}"),
        (3, twelve_gram),
        (1, "same id, clean"),
    ]
    rows += [
        (4, f"{generate_text(3, 50_000)} " + f"{item_text} " * 200),
        (5, None),
        (5, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    clean_docs = drop_contaminated(
        docs, spark.createDataFrame([(1, item_text)], ITEM_SCHEMA)
    )
    assert clean_docs.columns == docs.columns
    assert collect_sorted_tuples(clean_docs.select("doc_id", "text")) == sorted(
        [*rows[1:4], *rows[5:]], key=repr
    )


def test_contamination_handles_empty_inputs(spark):
    docs = documents(spark, [(1, "some words")])
    items = spark.createDataFrame([(1, "some words")], ITEM_SCHEMA)
    assert contamination(docs.limit(0), items).isEmpty()
    assert collect_sorted_tuples(contamination(docs, items.limit(0))) == [
        (1, 2, 0, [], False)
    ]


def test_proximity_search_on_full_index_matches_brute_force(spark, tmp_path):
    rng = random.Random(4)
    texts = [rng.choices("abcdefg", range(1, 8), k=60) for _ in range(8)]
    phrases = [list("abc"), list("gfed"), list("ga"), list("b")]
    term_counts = Counter(word for words in texts for word in words)
    expected = []
    for phrase_id, terms in enumerate(phrases):
        rarest_offset = terms.index(min(terms, key=term_counts.get))
        for doc_id, words in enumerate(texts):
            for start in (
                position - rarest_offset
                for position, word in enumerate(words)
                if word == terms[rarest_offset]
            ):
                if all(
                    term in words[max(i - 1, 0) : max(i + 2, 0)]
                    for i, term in enumerate(terms, start)
                ):
                    expected.append((phrase_id, doc_id, start))
    index = build_index(
        documents(spark, enumerate(map(" ".join, texts))), path=str(tmp_path / "index")
    )
    matches = index.search(
        spark.createDataFrame(
            enumerate(phrases), "phrase_id long, terms array<string>"
        ),
        slop=1,
    )
    assert collect_sorted_tuples(
        matches.join(index.documents(), ROW_KEY).select("phrase_id", "doc_id", "start")
    ) == sorted(expected, key=repr)
