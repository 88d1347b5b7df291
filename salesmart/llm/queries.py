"""The text operators applied to the tables of a folder, with production settings.

Each function takes a session and a folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import collocations, mixing, neighbours, page_text, pieces, quality_model, quality_rules, \
    token_alignment, warc
from salesmart.llm.common import words
from salesmart.llm.near_groups import near_groups
from salesmart.llm.substring_dedup import remove_repeated_passages
from salesmart.llm.suffix_dedup import remove_repeated_bytes
from salesmart.llm.url_filter import filter_urls
from salesmart.session import scratch_path

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def source_weights():
    """Sources weigh 5, 2, 1, 5, 2, 1, ... in the order of their names."""
    return F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.col("position") - 1) % 3 + 1)


def held_out(id_col: str = "doc_id"):
    """A fifth of all documents, chosen by id, that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vocabulary(model_path: str | None = None) -> pieces.Vocabulary:
    """The SentencePiece vocabulary at a path, by default the one in ``TOKENIZER_DIR``."""
    return pieces.Vocabulary.load(model_path or _tokenizer_file("piece_bpe_32k.model"))


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occur elsewhere."""
    out = remove_repeated_bytes(_table(spark, sf_dir, "documents"))
    return out.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page may stay, by the rule that fits its URL."""
    return filter_urls(_table(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_groups(_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document as piece ids, and whether they decode to the same text."""
    words = vocabulary()
    docs = pieces.encode(_table(spark, sf_dir, "documents").select("doc_id", "text"), words)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return pieces.decode(docs, words).select("doc_id", F.size("tokens").alias("n_tokens"), "tokens", same.alias("restored"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier documents.

    The hash is that of the remaining words joined by one space.
    """
    out = remove_repeated_passages(_table(spark, sf_dir, "documents"))
    return out.withColumn("kept_sha256", F.sha2(F.array_join(words(F.col("kept")), " "), 256)).drop("kept")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as it comes back from the archives it was written to."""
    files = warc.write_warc(_table(spark, sf_dir, "pages"), scratch_path(spark, "warc"))
    return warc.read_warc(files).where("problem IS NULL").select(
        warc.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_of("refers_to").alias("refers_to"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for each document, learned from the labels that are not held out."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    model = quality_model.train(docs, _table(spark, sf_dir, "labels").where(~held_out()))
    return quality_model.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= quality_model.CUT).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mix(_table(spark, sf_dir, "documents"), source_weights()).drop("source")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of each document and whether it passes the quality rules."""
    measured = quality_rules.text_measures(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return quality_rules.judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page, without what its host prints around articles."""
    pages = _table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return page_text.extract(pages, to="text").select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return (collocations.collocations(_table(spark, sf_dir, "documents"))
            .withColumnRenamed("language", "lang").withColumn("rank", F.col("rank").cast("long")))


def token_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary match in each document."""
    return token_alignment.align_tokens(
        _table(spark, sf_dir, "documents"), token_alignment.byte_level_tokens(_tokenizer_file("byte_bpe_50k.json")),
        token_alignment.piece_tokens(_tokenizer_file("piece_bpe_32k.model")))
