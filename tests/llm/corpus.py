"""Small test corpora. All texts are synthetic."""

import random
from functools import cache

import pyarrow as pa
from pyspark.sql.functions import lit

from tests.support import read_rows

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row digest merit winner entry spans score label lot key hash fingerprint identity ids kind "
    "size position host path rule verdict changed n_words lang_pred ambiguous input_0 a.b"
).split()

SYLLABLES = {
    "en": "th he in er an re ing ed ly wh",
    "de": "sch ein ung keit ber ü ß ge ach tz",
    "fr": "eau é ê oi aux ment ç elle ier è",
    "es": "ción ñ ado os rr ez í ue ja ó",
}


@cache
def prose(seed, words=120, lang="en"):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(words)
    )


def edge_case_rows():
    """Return null, empty, blank and very long texts, null and duplicate ids, and duplicate rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f"),
        (903, prose(903, 150_000)),
        (904, "x" * 100_000),
        (905, "😀 \u00a0 İß\x00 \u2028 é"),
        (906, prose(906)),
        (906, prose(906)),
        (906, prose(907)),
        (None, prose(908)),
        (None, None),
        (-1, prose(906)),
    ]


def documents(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})


def read_sample_texts(data_dir):
    return [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
