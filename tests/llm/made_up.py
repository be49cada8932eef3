"""Helpers for building small test corpora. All languages, texts and pages are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_shuffled_df

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ru", "ta", "ne", "pa"],
    "bb": ["sch", "ung", "ei", "ö", "ber", "tz", "ach"],
    "cc": ["eau", "oi", "é", "que", "on", "ier", "ç"],
    "dd": ["да", "ни", "ро", "ст", "ве", "жи", "лы"],
}

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "id variant document node start stop places cut copy score guess verdict lot".split()

# Inputs that commonly break text processing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "no break here \x00 nul \x1f",
    "İ STRASSE ΟΔΟΣ K 🌿🌿 é",
    "12 345 !!! ...",
    "same\nsame\n\n\nsame \n same",
]

_SCHEMAS = {
    "documents": {
        "doc_id": "i8",
        "text": "str",
        "lang": "str",
        "source": "str",
        "n_chars": "i8",
    },
    "labels": {"doc_id": "i8", "quality": "i4"},
    "benchmark": {"item_id": "i8", "text": "str"},
    "pages": {"page_id": "i8", "url": "str", "html": "str"},
    "conversations": {"conv_id": "i8", "turn": "i8", "role": "str", "text": "str"},
}


class TextGenerator:
    """Seeded generator of synthetic prose and low-quality text."""

    def __init__(self, seed=0):
        self.random = random.Random(seed)

    def words(self, count, lang="aa"):
        choices = self.random.choices
        return [
            "".join(choices(SYLLABLES[lang], k=self.random.randint(1, 4)))
            for _ in range(count)
        ]

    def phrase(self, num_words, lang="aa"):
        return " ".join(self.words(num_words, lang))

    def prose(self, num_lines=4, lang="aa"):
        word_counts = [self.random.randint(15, 40) for _ in range(num_lines)]
        return "\n".join(
            f"{self.phrase(num_words, lang).capitalize()}." for num_words in word_counts
        )

    def junk(self, num_lines=4):
        add_noise = self.random.choice(
            ["{}###".format, "{} |".format, lambda w: f"{w.upper()}!!"]
        )
        return "\n".join(
            " ".join(map(add_noise, self.words(25))) for _ in range(num_lines)
        )

    def edited(self, text, num_edits):
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = self.phrase(1)
        return " ".join(words)

    def patchwork(self, count, vocabulary, separator):
        """Generate texts that share partial, overlapping and periodic repeated substrings."""
        sequences = [self.random.choices(vocabulary, k=60)]
        for _ in range(count):
            tokens = []
            for _ in range(self.random.randint(0, 4)):
                source = self.random.choice(sequences)
                start = self.random.randint(0, len(source))
                span = source[start : start + self.random.randint(1, 150)]
                tokens += self.random.choice(
                    [span, span[:3] * 15, self.random.choices(vocabulary, k=40)]
                )
            sequences.append(tokens)
        return [separator.join(tokens) for tokens in sequences]


def documents(spark, rows, schema="doc_id long, text string"):
    """Build a DataFrame of shuffled rows with extra columns that collide with internal names."""
    extra_fields = ", ".join(f"{name} string" for name in COLLIDING_COLUMN_NAMES)
    return make_shuffled_df(
        spark,
        [(*row, *COLLIDING_COLUMN_NAMES) for row in rows],
        f"{schema}, {extra_fields}",
    )


def write_corpus(folder, **tables):
    """Write each corpus table to Parquet from tuples. Omitted tables are written empty."""
    for name, column_types in _SCHEMAS.items():
        rows = [dict(zip(column_types, row)) for row in tables.get(name, [])]
        schema = pa.schema(
            [
                (column, pa.type_for_alias(dtype))
                for column, dtype in column_types.items()
            ]
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")
    return str(folder)


def run_sql(folder, query):
    """Run a DuckDB query against a corpus and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in _SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()
