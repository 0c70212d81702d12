"""End-to-end CLI tests, from a synthetic CSV file to a validated star schema."""

from grantlake.cli import main
from grantlake.plans.build import FACT, SILVER
from tests.support.tables import assert_rows_equal, write_tables

HEADER = (
    "_id;ano;instituicaoexecutora_sigla;instituicaoexecutora_nome;programa;idbolsa;bolsista;"
    "valortotalprevisto;datadisponibilizacao;obs. 1\n"
)
VALID_ROW = "1;2020;UFX;X;P;7;Ana;10;2020-01-01;\n"
INVALID_ROW = "2;2020;UFX;X;P;7;Ana;1,5;2020-01-02;\n"


def test_layers_are_built_tested_and_queried(spark, tmp_path):
    def run_cli(*args):
        return main([*args, "--warehouse", str(tmp_path / "warehouse")])

    def load_awards(filename, csv_rows):
        (tmp_path / filename).write_text(HEADER + csv_rows)
        assert run_cli("load-awards", str(tmp_path / filename), "--delimiter", ";") == 0

    def get_row_counts():
        return [spark.table(name).count() for name in (SILVER, FACT)]

    assert run_cli("build") == 1
    load_awards("first.csv", VALID_ROW)
    assert (run_cli("build"), run_cli("test"), get_row_counts()) == (0, 0, [1, 1])

    load_awards("second.csv", VALID_ROW + VALID_ROW + INVALID_ROW)
    assert (run_cli("build", "--strict"), get_row_counts()) == (1, [1, 1])
    assert (run_cli("build", "--select", "silver"), get_row_counts()) == (0, [2, 1])
    assert (run_cli("build", "--select", "gold"), get_row_counts()) == (0, [2, 2])
    assert run_cli("test") == 1

    assert (
        run_cli(
            "sql", "SELECT * FROM gold.bolsistas", "--output", str(tmp_path / "result")
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "result")), [("7", "Ana")])


def test_runs_job_by_name(spark, tmp_path, capsys):
    input_dir = write_tables(tmp_path, award_records=[("1", "twenty")])
    assert main(["run", "cast_rejects", "--data", input_dir]) == 0
    assert "twenty" in capsys.readouterr().out


def test_job_fails_on_unsupported_or_missing_warehouse(spark, tmp_path):
    options = [
        "--data",
        write_tables(tmp_path),
        "--warehouse",
        str(tmp_path / "unbuilt"),
    ]
    assert main(["run", "cast_rejects", *options]) == 1
    assert main(["run", "star_report", *options]) == 1
    assert main(["run", "star_report"]) == 1
