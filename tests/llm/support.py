"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import functions as F

from stopwise.sources.tables import from_rows

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "one"),
    (4, "one"),
    (5, "Same id, first text"),
    (5, "same id but another text"),
    (None, "a row that has no id"),
    (None, None),
    (-7, "Ünïcödé 😀 İstanbul straße\x00nul   wide"),
    (2**63 - 2, "x" * 30_000 + " " + "long text " * 20_000),
]
# Column names that operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "row key size shard slot range score spans predicted ids decoded n_words n_hit item_ids "
    "contaminated sanitised found masked term row_key _row_key line n_lines removed_lines block "
    "node prefix fingerprint digest licence terms unit owner toxic text_hash a.b"
).split()

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, rows, n_partitions=3):
    return from_rows(spark, rows, "doc_id long, text string").repartition(n_partitions)


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER_TABLE)


def whitespace_tokenize(text):
    return re.findall(r"[^ \t-\r]+", ascii_lower(text))


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def make_near_duplicates(
    seed, n_groups, copies_range, length_range, vocab_size=400, most_edits=3
):
    """Generate groups of texts that differ by a few words, so many pairs are near a similarity threshold."""
    rng = random.Random(seed)

    def random_word():
        return f"w{int(vocab_size * rng.random() ** 2)}"

    texts = []
    for _ in range(n_groups):
        original = [random_word() for _ in range(rng.randint(*length_range))]
        for _ in range(rng.randint(*copies_range)):
            variant = list(original)
            for _ in range(rng.randint(0, most_edits)):
                pos = rng.randrange(len(variant) + 1)
                variant[pos : pos + rng.randint(0, 1)] = [random_word()] * rng.randint(
                    0, 1
                )
            texts.append(" ".join(variant))
    rng.shuffle(texts)
    return texts


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow", plan)
