"""Tests for reading award rows from landed files."""

from grantlake.models.bronze import read_award_rows
from grantlake.session import stash
from grantlake.sources.tables import AWARD_COLUMNS
from tests.support.tables import assert_rows_equal, make_df


def test_drops_records_with_extra_fields_without_per_row_regex_compilation(
    spark, capsys
):
    header = ",".join(AWARD_COLUMNS)
    records = '\n"1,,"' + "," * 8 + "\n2" + "," * 9
    files_df = make_df(
        spark, "content string", [(header + records,), (f"{header},extra{records}",)]
    )
    awards_df = read_award_rows(stash(files_df.coalesce(1)))
    assert_rows_equal(awards_df.select("_id"), [("1,,",), ("1,,",), ("2",)])
    awards_df.explain()
    assert "regexp_like" not in capsys.readouterr().out.lower()
