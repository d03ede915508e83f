"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku mi mo na ne ro ru shi ta to wa ya yo".split(),
    "bb": "bar der ein gen ich lich sch ten ung ver zu üb äl ös".split(),
    "cc": "во да ен жи ли мы не ов по ра ск то че ый".split(),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "doc checksum _result __result _key0 _key _computed _copy count score Fingerprint size "
    "kept_text routes spans origin target copies no_text"
).split()


def generate_text(rng, n_words, lang="aa"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(rng, text, n_edits):
    """Return the text after ``n_edits`` random word substitutions."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1, "bb")
    return " ".join(words)


def make_edge_case_texts(seed=0):
    """Generate ordinary, duplicate, near-duplicate, overlapping, repetitive and minimal texts."""
    rng = random.Random(seed)
    original = generate_text(rng, 300)
    passage = generate_text(rng, 70)
    repeated = generate_text(rng, 55)
    texts = [
        generate_text(rng, rng.randint(1, 150), rng.choice(list(SYLLABLES)))
        for _ in range(40)
    ]
    texts += [original] * 3 + [
        replace_random_words(rng, original, rng.randint(1, 4)) for _ in range(25)
    ]
    texts += [
        f"{generate_text(rng, rng.randint(0, 60))}\n{passage}\t{generate_text(rng, 9)}"
        for _ in range(25)
    ]
    texts += [" ".join(passage.split()[:n_words]) for n_words in (34, 35, 49, 50, 51)]
    texts += [
        f"{repeated} {generate_text(rng, 5)}  {repeated}",
        "la " * 200,
        "tic tac toe " * 40,
        "b " * 35,
    ]
    texts += [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "ÄB Cd",
        "äb cd",
        "a b c\x00d 😀",
        "12 34",
    ]
    texts += [generate_text(rng, 30_000) + " " + passage]
    rng.shuffle(texts)
    return texts


def table(spark, rows, schema_ddl):
    """Create a DataFrame through Arrow so that Spark can read it without a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA)


def make_edge_case_rows():
    """Return rows covering null and duplicate ids, duplicate rows, and a null in every column."""
    rng = random.Random(5)
    text_a, text_b, text_c, text_d = (generate_text(rng, 60) for _ in range(4))
    return [
        (1, text_a, "aa", "web", len(text_a)),
        (1, text_a, "aa", "web", len(text_a)),
        (1, text_b, "aa", None, None),
        (None, text_c, None, "web", len(text_c)),
        (None, None, None, None, None),
        (-7, text_d, "aa", "books", 0),
        (2**63 - 1, "", "aa", "books", 0),
    ]


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*",
        *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS),
        "map(1, 2) AS `a.b`",
    )
