"""Tests for the command-line interface."""

from datetime import date

from salesmart.cli import build_parser, find_jobs, main


def test_every_job_has_unique_name_and_docstring():
    jobs = find_jobs()
    assert len({job.__name__ for job in jobs}) == len(jobs) > 80
    assert all(job.__doc__ for job in jobs)


def test_job_parameters_are_parsed_as_typed_options():
    args = build_parser().parse_args(
        ["store_period_revenue", "in", "--last-day", "2025-02-03"]
    )
    assert (args.first_day, args.last_day) == (date(2025, 1, 1), date(2025, 2, 3))


def test_writes_report_to_output_directory(spark, built_dir, tmp_path):
    output_dir = str(tmp_path / "top")
    main(["top_products", built_dir, "--top", "3", "--output", output_dir])
    assert spark.read.parquet(output_dir).count() == 3


def test_sql_command_queries_views_tables_and_logs(built_dir, capsys):
    query = """
        SELECT DISTINCT batch_name
        FROM vw_sales_detail v JOIN fact_sales USING (sales_key)
        JOIN etl_batch ON batch_id = v.dw_batch_id
    """
    main(["sql", built_dir, query])
    assert "incremental_load" in capsys.readouterr().out


def test_ask_command_applies_query_options(built_dir, capsys):
    where = '{"product_id": ["P-D"]}'
    main(
        [
            "ask",
            built_dir,
            "sales",
            "net_sales",
            "--by",
            "category",
            "--where",
            where,
            "--as-is",
        ]
    )
    assert "|Tied    |54.97    |" in capsys.readouterr().out
