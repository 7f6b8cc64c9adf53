"""Synthetic test documents and reference implementations for checking results."""

from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from credlens.execution.frames import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    block count digest epoch identity key label length lines n_dropped node offset original payload
    piece rank row running_slice score sequence_id shard size stream target tie words
""".split()


def generate_text(seed, n_words, vocabulary=5000):
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_edge_case_documents():
    """Return rows with null, empty, blank, long or non-ASCII text and null, duplicate or extreme ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c\n"),
        (4, "one"),
        (5, "ONE\n"),
        (6, "Émile naïve 日本語 🙂\x00 end"),
        (7, generate_text(7, 30_000)),
        (8, generate_text(8, 40)),
        (8, generate_text(8, 40)),
        (9, generate_text(90, 40)),
        (9, generate_text(91, 40)),
        (None, generate_text(8, 40)),
        (None, generate_text(10, 40)),
        (None, None),
        (-(2**63), generate_text(11, 6)),
        (2**63 - 1, generate_text(11, 6)),
    ]


def table(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    df = create_literal_df(spark, rows, schema).coalesce(2)
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def read_parquet_rows(data_dir, name, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def run_in_duckdb(query, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).fetchall()


def compute_component_min_ids(ids, edges):
    """Return the minimum id in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in nodes if ids[node] is not None), default=None)
        for nodes in components
    ]
