"""Helpers for building small test corpora. All text in this directory is synthetic."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from salescast.sources.workspace import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows with optional ``lang`` and ``source``."""
    return create_local_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    )


def documents_from_texts(spark, texts):
    return documents(spark, enumerate(texts))


def random_words(rng: Random, num_words: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def stored(base_dir, name="documents") -> pa.Table:
    return pq.read_table(Path(base_dir) / f"{name}.parquet")


def query_documents(table: pa.Table, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        return connection.register("documents", table).sql(sql).to_arrow_table()


def reference_connected_components(nodes, edges) -> dict:
    """Compute connected components using naive minimum-label propagation."""
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
