"""Small test corpora and related helpers. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    " two\v\fwords ",
    "no\xa0break \x00 \x1c",
    "日本語 é 🙂",
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "digest",
    "document",
    "rank",
    "score",
    "size",
    "kept",
    "node",
    "identity",
    "a.b",
]


def make_random_words(seed, count, vocabulary=50_000):
    """Return a list of ``count`` random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text[, source]) rows and add ``CONFLICTING_COLUMNS``."""
    fields = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    df = spark.createDataFrame(table).repartition(partitions)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_tuples(df, *columns):
    return [tuple(row) for row in df.select(*columns).collect()]


def split(text):
    return [word.decode() for word in (text or "").encode().split()]


def by_id(doc_id):
    """Return a sort key that orders nulls last."""
    return doc_id is None, doc_id or 0


def find_connected_components(num_nodes, has_edge):
    """Return each node's connected component in the graph defined by ``has_edge(i, j)``."""
    components = [{i} for i in range(num_nodes)]
    for i in range(num_nodes):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for node in merged:
                    components[node] = merged
    return components


def assert_columns_pass_through(result_df, source_df):
    assert result_df.dtypes == source_df.dtypes
    assert all(
        row[name] == name for row in result_df.collect() for name in CONFLICTING_COLUMNS
    )
