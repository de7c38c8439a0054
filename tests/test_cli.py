"""End-to-end CLI tests, from supplier files to reports."""

import pytest

from reelmart.cli import main
from tests import catalogue


def test_pipeline_runs_from_supplier_files_to_sql_query(spark, tmp_path, capsys):
    delivery_dir = catalogue.write_supplier_files(tmp_path)
    cleaned_dir, star_dir, warehouse_dir = (
        f"{tmp_path}/{name}" for name in ("cleaned", "star", "warehouse")
    )
    main(
        [
            "clean",
            delivery_dir,
            cleaned_dir,
            "--keep-remakes",
            "--min-amount",
            "200000",
            "--quarantine",
        ]
    )
    main(["model", cleaned_dir, star_dir])
    main(["load", star_dir, warehouse_dir])
    capsys.readouterr()
    main(
        [
            "sql",
            warehouse_dir,
            "SELECT sort_array(collect_list(id)) FROM fact_movies JOIN dim_date USING (date_id)",
        ]
    )
    assert "[1, 2, 4]" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command, printed",
    [
        ("export {warehouse} {output}", "br_movie_genres"),
        ("backfill {data}/ratings.parquet {warehouse}", "2024-01-11"),
        ("repair {warehouse} {output}", "wh_movie_companies"),
        (
            "publish {warehouse} {output} jdbc:derby:memory:commands;create=true",
            "No Such Day",
        ),
        ("enrich {data} {output} --layout parquet", "650000.5"),
        ("stream-movies {data}/movies_main.parquet {output}", "Epsilon"),
        ("stream-revenue {data}/wh_movies.parquet {output}", "100.02"),
        ("stream-ratings {data}/ratings.parquet {warehouse}", "2147483648"),
        ("stream-activity {data}/ratings.parquet {warehouse} {output}", "2024-01-10"),
    ],
)
def test_commands_run_on_adopted_warehouse(
    spark, odd_dir, tmp_path, capsys, command, printed
):
    paths = {
        "data": odd_dir,
        "warehouse": f"{tmp_path}/warehouse",
        "output": f"{tmp_path}/output",
    }
    main(["adopt", odd_dir, paths["warehouse"]])
    main([arg.format(**paths) for arg in command.split()])
    assert printed in capsys.readouterr().out


def test_refresh_rejects_path_without_star_tables(spark, tmp_path):
    with pytest.raises(LookupError, match="no star tables"):
        main(["refresh", f"{tmp_path}/stra", f"{tmp_path}/warehouse"])
