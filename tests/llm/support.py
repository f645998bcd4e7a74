"""Small synthetic corpora and shared test helpers."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row count size kept words spans findings start end segment slot cell rate copies topic n_tokens "
    "score content payload first component_id a.b"
).split()


def generate_prose(n_words, seed=0):
    """Generate text that passes the quality rules and shares no passages with text from other seeds."""
    rng = random.Random(seed)
    stopwords = "the of and to in is that for".split()
    words = (
        (
            rng.choice(stopwords)
            if i % 4 == 0
            else "".join(rng.choices("aeioulmnrstv", k=rng.randint(3, 8)))
        )
        for i in range(n_words)
    )
    return " ".join(words)


def edge_case_documents(first_id=9000):
    """Return rows covering null, empty, blank, non-ASCII and very long text, null IDs, and duplicate IDs and rows."""
    duplicate_text = generate_prose(90, "twice")
    texts = [
        None,
        "",
        " \t\r\n",
        "?!",
        "Ünï 😀\0 İKK x y z",
        "one",
        "two words",
        generate_prose(30_000, "long"),
    ]
    rows = [(first_id + i, text) for i, text in enumerate(texts)]
    rows += [
        (None, generate_prose(80, "no id")),
        (None, generate_prose(85, "no id either")),
        (None, None),
    ]
    return rows + [
        (first_id + 50, duplicate_text),
        (first_id + 50, duplicate_text),
        (first_id + 50, generate_prose(95, "same id")),
    ]


def arrow_table(name, rows, clashing=True):
    """Build an Arrow table from tuples, padding with nulls. Append ``CONFLICTING_COLUMNS`` if ``clashing`` is set."""
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )
    for column in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(
            column, pa.array([column] * len(table), pa.string())
        )
    return table


def create_df(spark, rows, name="documents"):
    return spark.createDataFrame(arrow_table(name, rows))


def write_corpus(data_dir, **tables):
    """Write each table as two Parquet files under ``data_dir`` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        Path(data_dir, f"{name}.parquet").mkdir(parents=True)
        for part in range(2):
            rows = tables.get(name, [])[part::2]
            pq.write_table(
                arrow_table(name, rows),
                Path(data_dir, f"{name}.parquet", f"{part}.parquet"),
            )
    return str(data_dir)


def read_sample_rows(samples_dir, name="documents", scale="sf0.001"):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{samples_dir}/{scale}/{name}.parquet").to_pylist()
    ]


def assert_same_rows(df, expected):
    """Assert that the leading columns of ``df`` match ``expected``, ignoring row order but counting duplicates."""
    expected = Counter(expected)
    n_columns = len(next(iter(expected), ()))
    actual = Counter(tuple(row)[:n_columns] for row in df.collect())
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:3]}; missing: {list(expected - actual)[:3]}"[
        :2000
    ]


def assert_native_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [
        operator
        for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
        if operator in plan
    ]
