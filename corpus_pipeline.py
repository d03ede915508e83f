"""Pipeline that turns raw documents into a tokenised training mix.

Each stage consumes the full output of the previous one. All but the last return exactly the columns
of ``documents``, with ``n_chars`` kept in sync with the text. Nulls, empty texts and duplicate rows
are handled as documented by the operators in ``fetchframe.llm``, and empty input yields empty
output. Every stage processes texts of any length without truncation and breaks ties by lowest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchframe.llm import bpe
from fetchframe.llm.corpus import WORD_PATTERN
from fetchframe.llm.jobs import RANKS_FILE, SOURCE_WEIGHTS
from fetchframe.llm.language_id import identify_languages, train_language_model
from fetchframe.llm.line_dedup import drop_template_lines
from fetchframe.llm.mixing import assign_cyclic_weights, plan_mix, replicate_documents
from fetchframe.llm.simhash import drop_near_copies
from fetchframe.plans.lineage import release_materialized, materialize
from fetchframe.sources.inputs import read_input

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SHARE = 0.5
# A document counts as copied if line dedup removes at least this fraction and number of its words.
COPIED_SHARE, COPIED_WORDS = 0.8, 50


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are at least half in one known language, and set ``lang`` to it.

    The model is trained on documents that have a ``lang``. If there are none, languages cannot be
    identified, so only texts without any letters are dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    identified_docs = identify_languages(docs, model).filter(
        F.col("score") >= MIN_LANGUAGE_SHARE
    )
    return identified_docs.withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match recurring templates; null texts stay null.

    When an article has many near-duplicates, its lines recur and are kept only in the first one.
    The remnants of the others would pass the next stage as unique text, so they are dropped here.
    """
    text = F.when(F.col("text").isNotNull(), F.col("kept_text"))
    n_removed = F.regexp_count(F.array_join("templates", " "), F.lit(WORD_PATTERN))
    n_words = F.regexp_count("text", F.lit(WORD_PATTERN))
    is_copied = (n_removed >= COPIED_WORDS) & (n_removed >= COPIED_SHARE * n_words)
    updates = {"text": text, "n_chars": F.length(text).cast("long")}
    return (
        drop_template_lines(docs)
        .filter(~is_copied)
        .withColumns(updates)
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near-duplicates."""
    return drop_near_copies(docs.select(*COLUMNS), shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times) to match the source weights."""
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_repeats=3
    )
    return replicate_documents(plan).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as packed token ids and flag whether they decode to the original text."""
    encoded = bpe.encode(docs, bpe.read_ranks(RANKS_FILE), round_trip=True)
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        is_lossless.alias("is_lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(previous)
    return docs
