"""Ready-to-run corpus jobs over a folder of Parquet tables (``<dir>/<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and whether they exceed a context of 4,096."""
    from segmint.llm.token_counts import count_tokens

    return count_tokens(_table(spark, data_dir, "documents"), limit=4096)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents on two-word shingles."""
    from segmint.llm.near_dedup import near_duplicate_components

    return near_duplicate_components(_table(spark, data_dir, "documents"), words=2, percent=80)


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without repeated strings of 200 bytes."""
    from segmint.llm.suffix_dedup import remove_repeated_bytes

    return remove_repeated_bytes(_table(spark, data_dir, "documents"), length=200, figures_only=True)


def repeated_word_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without repeated sequences of 35 words."""
    from segmint.llm.substring_dedup import remove_repeated_words

    return remove_repeated_words(_table(spark, data_dir, "documents"), length=35, figures_only=True)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding restores its text."""
    from segmint.llm.piece_transducer import encode_and_check

    return encode_and_check(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    from segmint.llm.toxicity import fit_from_tables, score_toxicity, training_row

    documents = _table(spark, data_dir, "documents")
    model = fit_from_tables(documents, _table(spark, data_dir, "labels"))
    scored = score_toxicity(documents, model, threshold=0.3)
    return scored.select("doc_id", (~training_row(F.col("doc_id"))).alias("held_out"), "score", "predicted", "spans")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat benchmark items."""
    from segmint.llm.decontamination import benchmark_overlap

    found = benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    from segmint.llm.neighbours import nearest_neighbours

    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, count=10)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, normalise these and read them back."""
    from segmint.llm.warc import mark_revisits, normalise_archives, read_pages, write_archives
    from segmint.session import stable

    archives = write_archives(mark_revisits(_table(spark, data_dir, "pages")))
    return read_pages(stable(normalise_archives(archives)))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for the case of A-Z."""
    from segmint.llm.exact_dedup import exact_duplicates

    return exact_duplicates(_table(spark, data_dir, "documents"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a piece model meet in every document."""
    from segmint.llm.token_alignment import align_tokenizers

    return align_tokenizers(_table(spark, data_dir, "documents"))
