"""Jobs that run the corpus operators on a directory of input tables and return a report.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html). Most reports contain
SHA-256 digests instead of text or token ids; call the operators directly for the full values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchframe.llm import bpe
from fetchframe.llm.cross_entropy import cross_entropy_difference
from fetchframe.llm.hard_negatives import mine_embeddings
from fetchframe.llm.html_extraction import extract_main_text
from fetchframe.llm.language_id import identify_languages, train_language_model
from fetchframe.llm.line_dedup import drop_template_lines
from fetchframe.llm.mixing import assign_cyclic_weights, plan_mix
from fetchframe.llm.phrase_dedup import remove_repeated_phrases
from fetchframe.llm.simhash import group_near_duplicates
from fetchframe.llm.suffix_dedup import remove_repeated_passages
from fetchframe.llm.token_alignment import align_tokens, score_links
from fetchframe.llm.tokenizer_pairs import TokenizerFiles
from fetchframe.llm.top_k import top_k_inner_products
from fetchframe.llm.vectors import quantize
from fetchframe.sources.inputs import repartition_to_cores, read_input

RANKS_FILE = "byte_bpe_50k.tiktoken"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
SOURCE_WEIGHTS = (1, 2, 3)

# Single-node reference implementations of three of the jobs, in DuckDB SQL.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, r.vec_id, list_inner_product(q.vector, r.vector)::BIGINT AS score
    FROM vectors q JOIN vectors r ON q.vec_id <> r.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""

REPEATED_PHRASES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS n_words
    FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS phrase
    FROM words
), starts AS (
    SELECT *, place + 34 <= n_words AND count(*) OVER (PARTITION BY phrase) > 1 AS recurs
    FROM windows
), marked AS (
    SELECT *, bool_or(recurs) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

HARD_NEGATIVES_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector, label
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT a.vec_id AS anchor_id, r.vec_id, a.label = r.label AS is_positive,
           list_inner_product(a.vector, r.vector)::BIGINT AS score
    FROM vectors a JOIN vectors r ON a.vec_id <> r.vec_id
    WHERE a.vec_id % 100 = 0
), positives AS (
    SELECT * FROM scores WHERE is_positive
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
       (row_number() OVER (
           PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INTEGER AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.is_positive AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
QUALIFY rank <= 5
"""


def find_nearest_neighbors(spark: SparkSession, inputs: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for each embedding whose id is divisible by 50."""
    embeddings = read_input(spark, inputs, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_k_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def find_near_duplicate_groups(spark: SparkSession, inputs: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    docs = read_input(spark, inputs, "documents")
    groups = group_near_duplicates(docs, shingle_words=4, max_distance=4)
    return groups.select("doc_id", "fingerprint", "component_id")


def deduplicate_phrases(spark: SparkSession, inputs: str) -> DataFrame:
    """Remove every 35-word sequence that occurs more than once in the corpus."""
    docs = read_input(spark, inputs, "documents")
    cleaned = remove_repeated_phrases(docs, window=35, separator=" ")
    text_digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", text_digest)


def predict_languages(spark: SparkSession, inputs: str) -> DataFrame:
    """Predict each document's languages, excluding the 25% ``held_out`` split from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = read_input(spark, inputs, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~F.col("held_out")))
    )
    n_languages = F.size("languages").alias("n_languages")
    return predictions.select("doc_id", "held_out", "lang_pred", "score", n_languages)


def compute_quality_scores(spark: SparkSession, inputs: str) -> DataFrame:
    """Score documents against those labelled high quality and not toxic; lower is more similar."""
    docs = read_input(spark, inputs, "documents")
    labels = read_input(spark, inputs, "labels")
    target_ids = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")
    # Force a sort-merge join: the labels grow with the corpus, so they should never be broadcast.
    scored = cross_entropy_difference(
        docs, docs.join(target_ids.hint("merge"), "doc_id", "left_semi")
    )
    return scored.select(
        "doc_id", "n_tokens", "target_bits", "background_bits", "score"
    )


def compute_source_mix(spark: SparkSession, inputs: str) -> DataFrame:
    """Compute how many words to sample per document, with source weights cycling over 1, 2, 3."""
    docs = read_input(spark, inputs, "documents")
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_repeats=3
    )
    n_sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies", "source"
    )


def deduplicate_template_lines(spark: SparkSession, inputs: str) -> DataFrame:
    """Remove lines whose templates recur across documents."""
    cleaned = drop_template_lines(read_input(spark, inputs, "documents"))
    first_template = F.get("templates", 0).alias("first_template")
    text_digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", first_template, text_digest)


def round_trip_tokens(
    spark: SparkSession, inputs: str, tokenizers: str = ""
) -> DataFrame:
    """Encode and decode each document using the BPE ranks in ``tokenizers`` or TOKENIZER_DIR."""
    ranks = bpe.read_ranks(RANKS_FILE, tokenizers)
    encoded = bpe.encode(read_input(spark, inputs, "documents"), ranks, round_trip=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicate_passages(spark: SparkSession, inputs: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, and report repeated and removed word counts."""
    cleaned = remove_repeated_passages(
        read_input(spark, inputs, "documents"), min_words=50
    )
    n_passages = F.size("repeats").alias("n_passages")
    text_digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select(
        "doc_id", "n_words", "n_repeated", n_passages, "n_removed", text_digest
    )


def extract_article_texts(spark: SparkSession, inputs: str) -> DataFrame:
    """Extract the main text of each page, removing its host's template boilerplate."""
    extracted = extract_main_text(read_input(spark, inputs, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def find_hard_negatives(spark: SparkSession, inputs: str) -> DataFrame:
    """Mine up to 5 negatives per top-5 positive for each anchor whose id is divisible by 100."""
    return mine_embeddings(
        read_input(spark, inputs, "embeddings"), F.col("vec_id") % 100 == 0
    )


def compute_token_alignments(
    spark: SparkSession, inputs: str, tokenizers: str = ""
) -> DataFrame:
    """Align two tokenizations of each document and score the links by corpus frequency."""
    tokenizer_files = TokenizerFiles.read(*ALIGNED_TOKENIZERS, tokenizers)
    aligned = align_tokens(
        repartition_to_cores(read_input(spark, inputs, "documents")), tokenizer_files
    )
    digest = (
        F.when(F.col("n_a") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    summary_cols = ("doc_id", "n_a", "n_b", "n_groups", "n_links")
    scored = score_links(
        aligned.select(*summary_cols, digest, "n_overlaps", "id_pairs", "pair_links")
    )
    return scored.select(
        *summary_cols, "n_best", "count_sum", "groups_sha256", "n_overlaps"
    )
