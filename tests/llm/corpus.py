"""Small test corpora. All text, addresses, numbers and credentials in these tests are synthetic."""

import random
import re
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import plans_of_writes

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' intermediate columns.
CLASHING_COLUMNS = "row found kept size copies rank origin identity id shard host rule count a.b".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ÉTÉ İstanbul ẞ Two",
    "no\u00a0break \u2003 em\u0085next\x1fline \x00 nul",
    "漢字だけの文。\n\n次の段落 🙂👍🏽",
    "a  <|endoftext|> b<|endoftext|>  c \n d \u2581 e\u2581 f ",
    " leading and trailing \n",
    "it's  they 'll\r\n 12 345 e\u0301 \u0301e",
]


def random_words(seed, n, vocabulary=5000, stem="w"):
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubdkst")
    return [
        f"{stem}{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n)
    ]


def prose(seed, n, **options):
    return " ".join(random_words(seed, n, **options)) + "."


def make_document_table(texts, ids=None, sources=None):
    texts = list(texts)
    return pa.table(
        {
            "doc_id": range(len(texts)) if ids is None else ids,
            "text": texts,
            "lang": [None] * len(texts),
            "source": sources or ["web"] * len(texts),
            "n_chars": [None if text is None else len(text) for text in texts],
        },
        DOCUMENT_SCHEMA,
    )


def make_documents_df(spark, texts, ids=None, sources=None):
    return spark.createDataFrame(make_document_table(texts, ids, sources))


def with_clashing_columns(df):
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


@contextmanager
def staying_in_the_jvm():
    with plans_of_writes() as plans:
        yield plans
    assert plans and not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", "".join(plans)
    )


def sample(sample_dir, name):
    return pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
