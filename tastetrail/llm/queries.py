"""Predefined corpus queries, each a function of ``(spark, data_dir)`` using project defaults."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.llm import (
    language,
    licenses,
    mixing,
    packing,
    quality,
    simhash,
    top_k,
    urls,
)
from tastetrail.llm.pitman_yor import PitmanYor
from tastetrail.llm.tables import read_corpus_table
from tastetrail.llm.text import compute_in_small_batches
from tastetrail.llm.tokenizing import resolve_tokenizer_path

FOLDS = 5
LANGUAGE_TEST_FOLD = 0
PERPLEXITY_TEST_FOLD = 1
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 2}
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048
URL_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)

# DuckDB SQL equivalent of :func:`nearest_embeddings`.
NEAREST_EMBEDDINGS_SQL = (
    resources.files(__package__) / "nearest_embeddings.sql"
).read_text()


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return F.expr(f"crc32(string(doc_id)) % {FOLDS} <=> {fold}")


def train_default_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train a language identification model on the labelled documents outside the test fold."""
    return language.train_language_model(docs.filter(~in_fold(LANGUAGE_TEST_FOLD)))


def build_default_mix(docs: DataFrame) -> mixing.MixResult:
    """Mix sources with cyclic weights 1, 2, 3, a corpus-sized word budget and at most 3 epochs."""
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    return mixing.mix_sources(docs, weights, budget_share=1.0, max_epochs=3)


def build_default_packing_layout(docs: DataFrame, **options) -> DataFrame:
    """Build the sequence packing layout, replacing each chunk's token ids with a checksum."""
    chunks = _pack_with_defaults(docs, **options)
    checksum = F.crc32("ids").alias("ids_crc32")
    placement_cols = "sequence_id", "offset", "cost", "row_id"
    layout = chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *placement_cols
    )
    return compute_in_small_batches(layout)


def build_default_sequences(docs: DataFrame, **options) -> DataFrame:
    """Build the training sequences, padded with the end-of-document token."""
    chunks = _pack_with_defaults(docs, **options)
    sequences = packing.assemble_sequences(chunks, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return compute_in_small_batches(sequences)


def _pack_with_defaults(docs: DataFrame, **options) -> DataFrame:
    tokenizer_path = resolve_tokenizer_path(TOKENIZER)
    return packing.pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS, **options
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document statistics and flag outliers within each language and source."""
    decisions = quality.judge_quality(read_corpus_table(spark, data_dir, "documents"))
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return decisions.select("doc_id", *stat_cols, "base_failed", "kept", "distance")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages by URL rule, falling back to a tree model trained on rule-matched pages."""
    return urls.classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. ``held_out`` marks rows excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = language.identify_languages(docs, train_default_language_model(docs))
    held_out = in_fold(LANGUAGE_TEST_FOLD).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_default_packing_layout(read_corpus_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences and licence notices in each document."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(docs, **SIMHASH_PARAMS)
    hex_fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", hex_fingerprint, "component_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding by quantised inner product."""
    vectors = top_k.quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=64)
    return top_k.top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity. ``held_out`` marks rows excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(PERPLEXITY_TEST_FOLD)
    model = PitmanYor().fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.grid.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the word count sampled from each document, with its source's size and target."""
    return (
        build_default_mix(read_corpus_table(spark, data_dir, "documents"))
        .report()
        .drop("row_hash")
    )
