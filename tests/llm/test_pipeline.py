"""End-to-end tests of the corpus pipeline, and tests of individual jobs on realistic sample data."""

import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from grantlake.crosscheck import build_duckdb_sql
from grantlake.llm import queries
from grantlake.llm.sentence_pieces import PieceTokenizer
from tests.llm.corpus import make_documents, edge_case_rows, prose
from tests.support.tables import (
    assert_matches_sql,
    assert_rows_equal,
    read_rows,
    collect_tuples,
)


def run_pipeline_on_rows(spark, data_dir, rows):
    pq.write_table(
        make_documents(spark, rows).toArrow(), data_dir / "documents.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir))


def test_drops_low_quality_and_duplicates_and_tokenizes_clean_documents(
    spark, tmp_path
):
    clean_texts = {n: prose(n, 200) for n in range(60)}
    bad_texts = {
        100: "too short",
        101: clean_texts[1].replace(" ", "\n"),
        102: f"{clean_texts[2]} x",
        103: None,
    }
    rows = [(n, text, "en", "only") for n, text in (clean_texts | bad_texts).items()]
    encoded_df = run_pipeline_on_rows(spark, tmp_path, rows + rows[:5])
    decoded_df = PieceTokenizer(spark, queries.SENTENCEPIECE_MODEL).decode(encoded_df)
    copy_counts = Counter(collect_tuples(decoded_df.select("doc_id", "text")))
    assert copy_counts.keys() == clean_texts.items()
    assert Counter(copy_counts.values()) == {1: 30, 2: 30}


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_corpora(spark, tmp_path, rows):
    encoded_rows = run_pipeline_on_rows(spark, tmp_path, rows).collect()
    assert bool(encoded_rows) == bool(rows)
    assert all(row.n_tokens == len(row.ids) > 10 for row in encoded_rows)


def test_exact_copies_matches_reference_sql(spark, sample_dir):
    duplicates_df = queries.exact_copies(spark, sample_dir)
    assert_matches_sql(duplicates_df, build_duckdb_sql("exact_copies"), sample_dir)


def test_predicts_languages_of_holdout_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    holdout_rows = (
        queries.predicted_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in holdout_rows)
        > 0.97 * len(holdout_rows)
        > 0
    )


@pytest.mark.parametrize(
    ("job", "verdict"),
    [(queries.importance_sample, "selected"), (queries.host_quality_rules, "kept")],
)
def test_filter_predictions_match_quality_labels(spark, sample_dir, job, verdict):
    predictions = dict(collect_tuples(job(spark, sample_dir).select("doc_id", verdict)))
    labels = read_rows(sample_dir, "labels")
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) > 0.95 * len(labels)


def test_main_text_matches_article_element(spark, sample_dir):
    def extract_article_text(page_html):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(f).split()) for f in fragments))
        )

    articles = [
        (r["page_id"], r["url"], extract_article_text(r["html"]))
        for r in read_rows(sample_dir, "pages")
    ]
    assert_rows_equal(
        queries.page_main_texts(spark, sample_dir),
        [(*row, len(row[2])) for row in articles],
    )
