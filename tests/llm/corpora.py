"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import create_df, sort_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Syllables for five synthetic languages.
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha",
    "bb": "le ou ai eau é è que ment oi eux",
    "cc": "sch ung keit ü ö ein ver ch tz pf",
    "dd": "ción ñ os as rr ll ado ue ja í",
    "ee": "ко на ть ст про ый же ли мы да",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "One",
    "two WORDS",
    "ÄÖÜ İß 𝔘𝔫𝔦 日本語\u00a0joined\u2003still \x00\x1c\x85 end\u2028",
    "a # b * c $ d % e & f | g < h > i\r\nline\nline\r\n\n \n \nline",
    "la " * 400,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    document_key row id key count fingerprint component_id words n_words kept group signal bucket spans cut
    passages block start stop length offset piece slot shard sequence_id score found rank number weight place
    host path rule verdict listed lang_pred held_out draw band a.b
""".split()


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    """Generate text in a synthetic language, with about a dozen words per line."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[lang].split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [10, 1, 1])[0] for word in words
    ).strip()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame of up to three partitions from (id, text) or (id, text, lang, source) rows."""
    rows_with_defaults = [
        (*row, "aa", "web")[:4] if len(row) == 2 else row for row in rows
    ]
    return create_df(
        spark,
        [(*row, row[1] and len(row[1]) or 0) for row in rows_with_defaults],
        DOCUMENTS_SCHEMA,
    ).coalesce(3)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Build rows with edge-case texts, a very long text, a duplicate row, two texts sharing an id, and null ids."""
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 70_000)]
    duplicate_row = (first_id - 1, generate_text("twice", 60))
    same_id_rows = [
        (first_id - 2, generate_text(seed, 50)) for seed in ("one", "other")
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, generate_text("nameless", 45)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each missing column in ``CONFLICTING_COLUMNS`` with the sentinel value 'mine'."""
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def assert_columns_preserved(result: DataFrame, replaced: Iterable[str] = ()) -> None:
    """Assert that column names are unique and that conflicting columns not in ``replaced`` are unchanged."""
    assert len(set(result.columns)) == len(result.columns)
    preserved_columns = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name not in set(replaced)
    ]
    assert {
        value for row in result.select(*preserved_columns).collect() for value in row
    } == {"mine"}


def run_duckdb_query(sql: str, **tables: DataFrame) -> list[tuple]:
    """Run a DuckDB query against the given DataFrames and return the sorted rows."""
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return sort_rows(connection.sql(sql).fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final plan if the query has already run."""
    return df._jdf.queryExecution().executedPlan().toString()
