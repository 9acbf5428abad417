"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

import io
import random
import re
import string
from contextlib import redirect_stdout

from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "en": "the ing er on an st ou ly".split(),
    "de": "sch ein ung ach ü ß keit ge".split(),
    "ru": "ст но ен ов ра ли ко ть".split(),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key row result spans mentions risks score lang_pred n_words kept size epoch position "
    "fingerprint group item_ids n_hit found weight count word term digest keys log_weight label"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed, n_words=80, lang="en"):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    )
    return " ".join(sentences)


def make_doc(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


EDGE_CASE_ROWS = [
    make_doc(900, None, None, None),
    make_doc(901, ""),
    make_doc(902, " \t\n\r\v\f "),
    make_doc(903, "12 34 — !?"),
    make_doc(904, "One"),
    make_doc(905, "ÉTÉ été 🌿 naïve\x00null 中文。 İß"),
    *[make_doc(906, prose("repeated"))] * 2,
    make_doc(907, prose("one id")),
    make_doc(907, prose("two texts"), None),
    make_doc(None, prose("no id"), source=None),
    make_doc(None, None, None, None),
    make_doc(-5, prose("long", 30_000)),
    make_doc(908, "x" * 200_000),
    make_doc(909, "7" * 100_000),
]


def documents(spark, rows, partitions=3):
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(partitions)


def with_conflicting_columns(docs):
    """Add columns with conflicting names, which operators must tolerate and ignore."""
    return docs.withColumns({name: lit("in the way") for name in CONFLICTING_COLUMNS})


def count_shuffles_with_column(column, df):
    """Count the shuffles in the DataFrame's plan whose input includes the given column."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan.getvalue()))


def lower(text):
    return (text or "").translate(_TO_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
