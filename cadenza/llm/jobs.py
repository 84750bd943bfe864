"""Entry points: each reads its tables from a folder and applies one operator with production settings.

The folder holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id, toxic),
``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text) as Parquet.  Tokenizer files come from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.llm import (
    chunk_reuse,
    context_tree,
    decontamination,
    dual_tree,
    merge_replay,
    metric_search,
    near_duplicates,
    page_text,
    repeated_lines,
    source_divergence,
    token_counts,
    toxicity,
    web_archives,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.token_counts(_table(spark, folder, "documents"), token_counts.read_tokenizer())


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by byte-level BPE, decode it again, and digest both results."""
    return merge_replay.encoding_digests(_table(spark, folder, "documents"), merge_replay.read_ranks())


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a context tree learnt from six sevenths of the corpus."""
    return context_tree.text_scores(_table(spark, folder, "documents"))


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near-duplicates."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, exactly or edited."""
    return decontamination.contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors, by integer inner product."""
    vectors = metric_search.as_integers(_table(spark, folder, "embeddings"))
    return metric_search.top_matches(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and list the records read back from them."""
    return web_archives.archive_and_read_back(_table(spark, folder, "pages"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.page_texts(_table(spark, folder, "pages"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a network trained on labelled ones."""
    docs = _table(spark, folder, "documents")
    return toxicity.toxicity_scores(docs, toxicity.fit(docs, _table(spark, folder, "labels")))


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat those of other documents."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return repeated_lines.drop_repeated_lines(documents)


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return dual_tree.ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=20)


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's vocabulary departs from the others of its language, and by which terms."""
    return source_divergence.source_divergence(_table(spark, folder, "documents"))


def encode_and_decode_by_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by the lower-case word vocabulary, decode it again, and digest both results."""
    return chunk_reuse.encoding_digests(_table(spark, folder, "documents"), chunk_reuse.read_tokenizer())
