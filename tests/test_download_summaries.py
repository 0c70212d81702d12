"""Tests that download summaries only count records, which is all that planning needs."""

from grantlake.session import stash
from grantlake.sources.downloads import summarize_downloads
from tests.support.tables import assert_rows_equal, make_df, make_timestamp


def test_json_records_are_counted_without_being_flattened(spark, capsys):
    # All payloads are synthetic, including the truncated one.
    expected_counts = {
        b'[{"a": {"b": 1}}, 2, null]': 3,
        b"{}": 1,
        b"[]": 0,
        b"7": None,
        b"[1,": None,
    }
    payloads = [
        (n, "a.json", make_timestamp(), 200, None, None, text)
        for n, text in enumerate(expected_counts)
    ]
    summaries_df = summarize_downloads(stash(make_df(spark, "file_payloads", payloads)))
    assert_rows_equal(
        summaries_df.select("payload_id", "file_records"),
        enumerate(expected_counts.values()),
    )
    summaries_df.explain()
    assert "_flat_records" not in capsys.readouterr().out
