"""Tests for the CLI and analysis runner. All CSV data is synthetic, including its errors."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows, get_physical_plan
from tillmine.analyses.runner import ANALYSES, run_analyses
from tillmine.cli import main
from tillmine.operators.columns import MissingColumnsError
from tillmine.sources.store import Store
from tillmine.sources.tables import read_table

SAMPLE_CSV = """\
Customer Reference ID,Item Purchased,Purchase Amount (USD),Review Rating,Purchase Amount (USD
1,Hat,,4.5,20
1,Scarf,,4,30
2,Hat,,2,900
2,Scarf,,5,1500
3,Belt,,1,40
4,Hat,,good,10
"""


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "inbox" / "export.csv"
    path.parent.mkdir()
    path.write_text(SAMPLE_CSV)
    return path


def test_rerunning_csv_analysis_does_not_duplicate_rows(
    spark, export, tmp_path, capsys
):
    output_dir = tmp_path / "results"
    argv = ["analyse", str(export), str(output_dir), "--only", "basket", "segment"]
    assert main(argv) == 0
    assert "no_rows" in capsys.readouterr().out
    assert Store(spark, output_dir / "basket").read("rules").count() == 2

    assert (
        main(
            [
                *argv,
                "--repair-amounts",
                "--set",
                "basket.top_k=1",
                "--set",
                "segment.k=2",
            ]
        )
        == 0
    )
    assert "no_rows" not in capsys.readouterr().out
    assert Store(spark, output_dir / "basket").read("rules").count() == 1
    assert Store(spark, output_dir / "segment").read("profiles").count() == 2
    assert Store(spark, output_dir / "input").read("rejected").count() == 1

    assert main(["show", str(output_dir / "basket")]) == 0
    assert capsys.readouterr().out.split() == ["overview", "itemsets", "rules"]
    assert main(["show", str(output_dir / "basket"), "rules"]) == 0
    assert "shelve_together" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (["--only", "weather"], "Unknown analysis 'weather'"),
        (["--set", "basket.colour=red"], "no setting colour"),
        (["--only", "basket", "purchase"], "payment_method, will_return"),
    ],
)
def test_invalid_request_fails_before_any_analysis_runs(
    spark, export, tmp_path, capsys, options, complaint
):
    assert main(["analyse", str(export), str(tmp_path / "results"), *options]) == 2
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "results" / "basket").exists()


@pytest.mark.parametrize("name", ANALYSES)
def test_each_analysis_reports_missing_column(spark, awkward_dir, name):
    purchases_df = read_table(spark, awkward_dir, "purchases")
    for column in ANALYSES[name].needs:
        with pytest.raises(MissingColumnsError, match=column):
            ANALYSES[name].run(purchases_df.drop(column))


@pytest.mark.parametrize("name", ANALYSES)
def test_each_analysis_runs_with_only_required_columns(
    spark, awkward_dir, tmp_path, name
):
    purchases_df = read_table(spark, awkward_dir, "purchases").select(
        *ANALYSES[name].needs
    )
    assert run_analyses(purchases_df, str(tmp_path), [name]).first().status == "done"


def test_loaded_files_can_be_analysed(spark, export, tmp_path, capsys):
    store_dir = str(tmp_path / "store")
    output_dir = tmp_path / "results"
    assert main(["load", str(export.parent), store_dir]) == 0
    assert "export.csv" in capsys.readouterr().out
    assert (
        main(
            [
                "analyse",
                store_dir,
                str(output_dir),
                "--format",
                "store",
                "--only",
                "review",
            ]
        )
        == 0
    )
    assert Store(spark, output_dir / "review").read("summary").first().n_reviews == 5


def test_merged_store_can_be_compacted(spark, small_dir, tmp_path):
    assert (
        main(["query", "purchase_feed_merge", small_dir, "--output", str(tmp_path)])
        == 0
    )
    uncompacted_df = Store(spark, tmp_path).read("purchases")
    assert main(["compact", str(tmp_path), "purchases"]) == 0
    compacted_df = Store(spark, tmp_path).read("purchases")
    assert "Join" in get_physical_plan(
        uncompacted_df
    ) and "Join" not in get_physical_plan(compacted_df)
    assert_same_rows(compacted_df, uncompacted_df.collect())


def test_query_and_list_commands(spark, awkward_dir, tmp_path, capsys):
    assert (
        main(["query", "column_profile", awkward_dir, "--output", str(tmp_path)]) == 0
    )
    assert Store(spark, tmp_path).read("column_profile").count() == 8
    assert main(["query", "weather", awkward_dir]) == 2
    assert main(["list"]) == 0
    assert "shelf_groups" in capsys.readouterr().out
