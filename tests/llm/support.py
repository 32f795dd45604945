"""Synthetic text generators and reference implementations shared by the operator tests."""

import random
import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq

from squadworth.runtime import get_session_checkpoint_dir

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_random_words(count, seed, vocabulary=10**6):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_random_words(words, num_edits, seed):
    """Return a copy of `words` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{rng.randrange(10**6)}"
    return words


def write_documents(corpus_dir, rows):
    """Write (doc_id, text, lang, source) rows to documents.parquet and return the corpus directory."""
    records = [
        dict(
            zip(DOCUMENTS_SCHEMA.names, (*row, None if row[1] is None else len(row[1])))
        )
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA),
        corpus_dir / "documents.parquet",
    )
    return str(corpus_dir)


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def brute_force_components(ids, are_linked):
    """Return (id, link count, component ID, kept) for each row by testing every pair of row indices."""
    nodes = range(len(ids))
    adjacency = [[j for j in nodes if j != i and are_linked(i, j)] for i in nodes]
    component_ids = {}
    for i in nodes:
        if i not in component_ids:
            visited, frontier = set(), {i}
            while frontier:
                visited |= frontier
                frontier = {
                    neighbour for node in frontier for neighbour in adjacency[node]
                } - visited
            component_ids |= dict.fromkeys(
                visited, min({ids[node] for node in visited} - {None}, default=None)
            )
    return sort_rows(
        (ids[i], len(adjacency[i]), component_ids[i], ids[i] == component_ids[i])
        for i in nodes
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def list_scratch_files(spark):
    """Return the Parquet part files under the session's checkpoint directory."""
    return set(
        Path(urlparse(get_session_checkpoint_dir(spark)).path).rglob("part-*.parquet")
    )
