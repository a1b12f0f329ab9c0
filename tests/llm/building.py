"""Helpers for building small test corpora. All texts, pages and addresses in these tests are synthetic."""

import random
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fundtrail.sources.tables import table_path
from tests.building import make_df
from tests.comparing import assert_rows_equal

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "id row size count digest shingles lines runs removed version words score rule host draw all weight epoch "
    "doc_key component_id n_links kept vector node token_ids licenses family _word _bits a.b"
).split()


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with only `doc_id` and `text` columns."""
    return make_df(spark, "doc_id long, text string", list(rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in `CLASHING_NAMES`."""
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def prose(
    rng: random.Random,
    num_words: int,
    syllables: Sequence[str] = "ba ke mi no ru sa te vo".split(),
) -> str:
    """Generate `num_words` random words of two to four syllables each."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def compute_expected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[Hashable, tuple[int, int]]:
    """Map each node id to its degree and the minimum id in its connected component."""
    adjacency = {node: set() for node in ids}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    component_ids = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack.extend(adjacency[node])
    return {
        node: (len(neighbours), component_ids[node])
        for node, neighbours in adjacency.items()
    }


def assert_matches_statement(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that types and rows match the SQL statement's output, comparing only the columns it returns."""
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        if (path := Path(table_path(data_dir, name))).exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    expected = connection.sql(statement)
    actual = result.select(expected.columns)
    assert [dtype for _, dtype in actual.dtypes] == [
        str(t).lower().replace("varchar", "string") for t in expected.types
    ]
    assert_rows_equal(actual, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
