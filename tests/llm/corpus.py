"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

from sinkready.bounds import metadata_frame
from tests.helpers import collect_dicts

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba be bo da di ka ko la lé li ma mu na nö ra ri sa su ta te".split()


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").translate(_LOWER))


def make_df(spark, rows, schema, num_partitions=3):
    return metadata_frame(spark, list(rows), schema).repartition(num_partitions)


def documents(spark, texts, num_partitions=3):
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return make_df(
        spark, enumerate(texts), "doc_id BIGINT, text STRING", num_partitions
    )


def index_by_id(df, key="doc_id"):
    rows = collect_dicts(df)
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows), f"{key} repeats"
    return rows_by_id
