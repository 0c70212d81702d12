"""Tests that the bronze layer validates each cell's format only once, during type inference."""

from datetime import date, datetime

from pyspark.sql.functions import lit

from grantlake.functions.text import is_missing
from grantlake.models import bronze
from grantlake.session import stash
from tests.support import plain_files
from tests.support.tables import assert_rows_equal, make_df


def test_convert_rows_does_not_revalidate_cell_formats(spark, capsys):
    lines = [
        "i,n,d,t,b,x",
        " 7 ,1.50,2024-02-29,2024-01-05T10:00:00,TRUE,nil",
        "null,, ,NULL",
    ]
    files_df = make_df(
        spark, "slug string, file_id int, content string", [("s", 1, "\n".join(lines))]
    )
    chunks_df = stash(bronze.profile_chunks(files_df))
    loads_df = bronze.merge_chunk_profiles(chunks_df, "file_id").withColumns(
        {"columns": bronze.infer_columns(), "created_by": lit(1), "rows_before": lit(0)}
    )
    converted_df = bronze.convert_rows(chunks_df, stash(loads_df))
    converted_df.explain()
    assert "[0-9]" not in capsys.readouterr().out

    populated_cells, missing_cells = (
        [
            {dtype: value for dtype, value in cell.items() if value is not None}
            for cell in cells
        ]
        for cells in converted_df.orderBy("row_no").toArrow()["cells"].to_pylist()
    )
    assert missing_cells == [{}] * 6
    assert populated_cells == [
        {"integer": 7},
        {"number": 1.5, "text": "1.50"},
        {"date": date(2024, 2, 29)},
        {"timestamp": datetime(2024, 1, 5, 10)},
        {"boolean": True},
        {"text": "nil"},
    ]


def test_is_missing_matches_reference_for_any_leading_ascii_character(spark):
    cells = [
        None,
        *(chr(code) + suffix for code in range(128) for suffix in ("", "uLL", "null ")),
        "",
    ]
    flagged_df = make_df(spark, "cell string", zip(cells)).select(
        "cell", is_missing("cell")
    )
    assert_rows_equal(
        flagged_df, [(cell, plain_files.is_missing(cell)) for cell in cells]
    )
