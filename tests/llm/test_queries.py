import pytest

from gradyield.llm import queries, sql
from tests.llm.corpus import connect_duckdb
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.decontamination: sql.CONTAMINATION_SQL,
    queries.url_filter: sql.URL_VERDICTS_SQL,
    queries.top_k_search: sql.BEST_INNER_PRODUCTS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_root, query):
    folder = data_root / "sf0.01"
    expected = connect_duckdb(folder).sql(SQL_BY_QUERY[query])
    result = query(spark, str(folder))
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())
