import random

import pytest
from pyspark.sql import functions as F

from candlewick.llm.license_templates import Template, phrase_template
from candlewick.llm.licenses import index_templates
from candlewick.llm.text import ALPHANUMERIC_TOKEN_PATTERN, split_words
from tests.llm.corpus import (
    alphanumeric_words,
    documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force_license_matches(text, templates):
    words, matches = alphanumeric_words(text), []
    for template_index, template in enumerate(templates):
        template_words = alphanumeric_words(template.text)
        stride = max(1 << (len(template_words) - 1).bit_length(), 4)
        for start in range(0, len(words), 1 if template.is_phrase else stride):
            block = words[
                start : start
                + (len(template_words) if template.is_phrase else 2 * stride)
            ]
            overlap = len(set(block) & set(template_words))
            if (
                block == template_words
                if template.is_phrase
                else 100 * overlap >= template.min_percent * len(set(template_words))
            ):
                matches.append(
                    (
                        template_index,
                        template.label,
                        start,
                        start + len(block),
                        overlap / len(set(template_words)),
                    )
                )
    return len(words), sorted(matches, key=lambda match: (match[2], match[0]))


def scan(spark, texts, *templates):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    return [
        row[0]
        for row in docs_df.select(
            index_templates(docs_df, *templates).scan(F.col("text"))
        ).collect()
    ]


def test_indexed_scan_matches_brute_force(spark):
    rng = random.Random(3)

    def generate_words(count):
        return " ".join(rng.choices("abcdefghijklmnopqrst", range(1, 21), k=count))

    templates = [
        Template(
            f"t{n}", generate_words(rng.randint(1, 20)), rng.choice([1, 50, 80, 100])
        )
        for n in range(12)
    ]
    templates += [
        phrase_template("pair", "t t"),
        phrase_template("triple", "s t r"),
        phrase_template("same", "t t"),
    ]
    texts = [
        None,
        "",
        "t",
        "T, t; t",
        *[generate_words(rng.randint(0, 120)) for _ in range(60)],
    ]
    actual = [
        (row.n_words, list(map(tuple, row.matches)))
        for row in scan(spark, texts, templates)
    ]
    assert actual == [brute_force_license_matches(text, templates) for text in texts]


def test_detects_license_names_and_reworded_notices_at_any_position(spark):
    reworded = "REDISTRIBUTION and use, in binary or source form, with or without modification, are permitted provided "
    labels_by_text = {
        f"{generate_text(1, 200_000)} released under the MIT\n  License.": {"mit"},
        f"{generate_text(2, 37)} {reworded} that these conditions are met {generate_text(3, 9)}": {
            "bsd"
        },
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc"},
        "GNU Lesser General Public License": {"gpl", "lgpl"},
        "a license mit nothing; admit license; all reserved rights": set(),
    }
    assert [
        {match.label for match in row.matches} for row in scan(spark, labels_by_text)
    ] == list(labels_by_text.values())


def test_tokens_are_ordered_by_corpus_frequency(spark):
    index = index_templates(
        documents(spark, [(1, "b b b a"), (2, "c c b")]), [Template("t", "a b c d")]
    )
    assert (
        index.tokens.tolist()
        == split_words([b"d a c b"], ALPHANUMERIC_TOKEN_PATTERN).hashes.tolist()
    )


def test_accepts_empty_input_and_rejects_empty_template(spark):
    assert scan(spark, []) == []
    with pytest.raises(ValueError):
        scan(spark, ["text"], [Template("none", "...")])
