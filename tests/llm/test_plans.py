"""Test that plans match their reference SQL and can be run from the command line."""

import duckdb
import pytest

from flagpost.llm import plans
from flagpost.llm.__main__ import main
from tests.support import assert_results_equal, get_reference_sql


@pytest.mark.parametrize("plan", [plans.url_verdicts, plans.nearest_vectors])
def test_plan_matches_reference_sql_on_sample_tables(spark, data_root, plan):
    with duckdb.connect() as connection:
        for table_name in ("pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_root}/sf0.1/{table_name}.parquet'"
            )
        assert_results_equal(
            plan(spark, f"{data_root}/sf0.1"),
            connection.sql(get_reference_sql(plan)).to_arrow_table(),
        )


def test_cli_writes_plan_output(spark, sample_dir, sample_rows, out):
    main(["quality_verdicts", sample_dir, out])
    assert spark.read.parquet(out).count() == len(sample_rows)
