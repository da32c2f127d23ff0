"""Synthetic test documents and pure-Python reference implementations."""

import random
import re
from collections import defaultdict

import duckdb
from pyspark.sql.functions import lit

from talentlens.llm import queries
from talentlens.operators.sizing import create_local_dataframe
from tests.support import assert_same_rows, rows

COLLIDING_COLUMNS = (
    "row doc_key key members digest lines dropped size left taken origin piece part first task "
    "kept keeper rank node payload slice before score toxic _lane _hash with.dot"
).split()


def prose(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


LONG_TEXT = prose("long", 60_000)

EDGE_CASE_DOCS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n ", None),
    (4, "one", None),
    (5, "One", "b"),
    (6, "one two", "b"),
    (7, "Menu\nÉcole 中文 😀 x y\n menu \nend\n", "é"),
    (8, "MENU\r\nécole 中文 😀 x y\n\nend", "Z"),
    (9, prose(1, 40), "a"),
    (9, prose(1, 40), "a"),
    (9, prose(2, 30), "a"),
    (10, prose(1, 40), "b"),
    (None, prose(1, 40), "b"),
    (None, prose(3, 25), None),
    (-4, LONG_TEXT, "a"),
    (2**62, LONG_TEXT + " tail", "b"),
    (11, "before <|endoftext|> after \x00", "Z"),
]


def documents(spark, records):
    """Create a DataFrame from ``(doc_id, text, source)`` tuples; ``source`` is optional."""
    padded_records = [(*record, None)[:3] for record in records]
    return create_local_dataframe(
        spark, padded_records, "doc_id bigint, text string, source string"
    )


def with_colliding_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(df):
    assert rows(df.select(*(f"`{name}`" for name in COLLIDING_COLUMNS)).distinct()) == [
        tuple(COLLIDING_COLUMNS)
    ]


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def connected_components(num_nodes, has_edge):
    """Label each node with the minimum index in its component by checking all pairs."""
    labels = list(range(num_nodes))
    for i in range(num_nodes):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


def lowest_id(ids):
    return min((value for value in ids if value is not None), default=None)


def expected_near_duplicates(records, shingle_size, threshold_pct):
    """Yield the expected near-duplicate results using exact all-pairs Jaccard similarity."""
    shingle_sets = []
    for _, text, *_ in records:
        tokens = words(ascii_lower(text))
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )

    def is_similar(i, j):
        left, right = shingle_sets[i], shingle_sets[j]
        return left and 100 * len(left & right) >= threshold_pct * len(left | right)

    labels = connected_components(len(records), is_similar)
    for (doc_id, *_), shingles, label in zip(records, shingle_sets, labels):
        keep_id = lowest_id(
            row[0] for row, row_label in zip(records, labels) if row_label == label
        )
        yield doc_id, len(shingles), keep_id, doc_id == keep_id


def check_sequence_utilization(placements, capacity):
    """Validate (sequence, offset, length) rows and return the fraction of capacity used."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return sum(sequence_lengths.values()) / (len(sequence_lengths) * capacity)


def assert_matches_sql(query, spark, data_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(queries.read_reference_sql(query.__name__))
        result = query(spark, data_dir)
        assert result.columns == list(expected.columns)
        assert_same_rows(rows(result), expected.fetchall())
