import html
import re

import duckdb
import pytest

import corpus_pipeline
from candlewick.llm import queries, sql
from tests.llm.corpus import (
    alphanumeric_words,
    documents,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def tables(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "embeddings", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def held_out_accuracy(connection, predictions_df, is_correct_expr, ground_truth_table):
    connection.register("found", predictions_df.toArrow())
    statement = f"SELECT avg(({is_correct_expr})::INT) FROM found JOIN {ground_truth_table} USING (doc_id) WHERE held_out"
    return connection.sql(statement).fetchall()[0][0]


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_documents, sql.NEAR_DUPLICATE_DOCUMENTS),
        (queries.near_duplicate_embeddings, sql.NEAR_DUPLICATE_EMBEDDINGS),
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["documents", "embeddings", "contamination"],
)
def test_report_matches_reference_sql(spark, data_dir, tables, query, statement):
    actual_df = query(spark, data_dir)
    expected = tables.sql(statement)
    assert actual_df.columns == expected.columns
    assert collect_sorted_tuples(actual_df) == sorted(expected.fetchall(), key=repr)


@pytest.mark.parametrize(
    "query, is_right, truth, least",
    [
        (queries.document_languages, "lang_pred = lang", "documents", 0.97),
        (queries.document_quality, "predicted = quality", "labels", 0.97),
        (queries.document_toxicity, "predicted = toxic", "labels", 0.95),
        (queries.document_perplexity, "score > base_score", "documents", 0.9),
    ],
)
def test_model_meets_held_out_accuracy_threshold_and_scores_without_a_shuffle(
    spark, data_dir, tables, query, is_right, truth, least
):
    predictions_df = query(spark, data_dir)
    plan = predictions_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert held_out_accuracy(tables, predictions_df, is_right, truth) >= least


def test_page_main_text_matches_article_element(spark, data_dir, tables):
    def extract_article_text(page):
        fragments = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", fragment)).split())
                    for fragment in fragments
                ),
            )
        )

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in tables.sql("SELECT page_id, html FROM pages").fetchall()
    }
    actual = queries.page_main_text(spark, data_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)


def test_reports_license_name_counts_and_positions(spark, data_dir, tables):
    label_by_phrase = {
        ("mit", "license"): "mit",
        ("apache", "license"): "apache",
        ("general", "public", "license"): "gpl",
    }
    actual = {
        row.doc_id: row for row in queries.document_licenses(spark, data_dir).collect()
    }
    for doc_id, text in tables.sql("SELECT doc_id, text FROM documents").fetchall():
        words = alphanumeric_words(text)
        matches = {
            i: label
            for phrase, label in label_by_phrase.items()
            for i in range(len(words))
            if tuple(words[i : i + len(phrase)]) == phrase
        }
        expected = (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            ",".join(sorted(set(matches.values()))),
        )
        assert tuple(actual[doc_id])[1:6] == expected
        assert set(matches.values()) <= set(actual[doc_id].labels.split(","))
    assert any(row.labels == "cc-by-nc" and row.score == 1 for row in actual.values())


def test_source_mix_meets_each_target_within_half_a_document(spark, data_dir):
    mix = queries.source_mix(spark, data_dir).toPandas()
    sources = mix.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum"), longest=("size", "max")
    )
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources.longest / 2).all() and (
        mix.taken <= 2 * mix["size"]
    ).all()


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = generate_text(1000, 30)
    clean = [
        (n, generate_text(n, 80 + n), "xx", f"source{n % 3}") for n in range(90)
    ] + [(None, generate_text(91, 99), None, None)]
    low_quality = [
        (n, generate_text(n, 60).upper().replace(" ", "!! ")) for n in range(100, 130)
    ]
    duplicates = [clean[1], (201, clean[2][1]), (202, f"{clean[3][1]} ka")]
    rows = [
        *clean,
        *low_quality,
        *duplicates,
        (300, f"{generate_text(300, 90)} {benchmark_text}"),
        (400, None),
        (401, ""),
        (402, "12 34 56"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.range(125).selectExpr("id AS doc_id", "int(id < 100) AS quality")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    actual_df = corpus_pipeline.run(spark, str(tmp_path))
    expected_df = corpus_pipeline.mix_sources(
        spark, documents(spark, clean), str(tmp_path)
    )
    assert actual_df.columns == docs_df.columns
    assert collect_sorted_tuples(
        actual_df.select(expected_df.columns)
    ) == collect_sorted_tuples(expected_df)


def test_pipeline_handles_empty_input(spark, data_dir):
    docs_df = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs_df = stage(spark, docs_df, data_dir)
    assert docs_df.isEmpty()
