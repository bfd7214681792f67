"""The operators of this package over a folder of tables, each with a digest of its texts.

Every function takes a session and the folder and returns one row for each row of its table.  Texts
and token ids are returned as SHA-256 digests, which are quick to compare between two runs.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.config import stored
from clickwatch.llm import (
    byte_bpe,
    decontaminate,
    filter_audit,
    languages,
    licenses,
    main_text,
    repeats,
    simhash,
    toxicity,
    url_rules,
    vector_codes,
    vectors,
)
from clickwatch.llm.url_rules import ALLOW, BLOCK, UrlRule


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left in each document once passages of 50 words seen in earlier documents are cut."""
    cut = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near duplicates that it belongs to."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of each document and the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = byte_bpe.encode(_table(spark, tables_dir, "documents"), ranks, decode=True)
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in each document, where the first and last name stand, and the surest match."""
    found = licenses.find_licenses(_table(spark, tables_dir, "documents"))
    base = F.filter("found", lambda x: x.base)
    starts = F.transform(base, lambda x: x.start)
    labels = lambda xs: F.array_join(F.array_sort(F.array_distinct(F.transform(xs, lambda x: x.label))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x.score)), F.lit(0.0)).alias("score"),
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies inside passages of benchmark items, and which items."""
    found = decontaminate.find_benchmark_words(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings of the same label."""
    return vectors.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of each document, and whether that makes it toxic.

    The labels say only whether a text is toxic.  Grade 2 therefore stands for toxic texts with more signs of
    toxicity than half of them, not for a judgement by people.
    """
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.learn_toxicity(docs, _table(spark, tables_dir, "labels"))
    return toxicity.judge_toxicity(docs.select("doc_id", "text"), model).select("doc.doc_id", "severity", "grade", "toxic")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = _table(spark, tables_dir, "pages")
    found = main_text.extract_main_text(pages, main_text.learn_weights(pages))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, by models learned from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    models = languages.learn_languages(docs.where(~held_out))
    found = languages.identify_languages(docs, models)
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "rejected")


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove in every order, for each language.

    A: few words, B: few different words, C: many capitals, D: symbols, E: copy of an earlier document.
    """
    counted = filter_audit.count_failures(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    letters = dict(zip(filter_audit.TEXT_FILTERS, "ABCDE", strict=True))
    audit = filter_audit.audit_filters(counted.withColumnsRenamed(letters), list("ABCDE"), kinds=("good", "bad"))
    lost = [F.col("lost")[0].alias("good_lost"), F.col("lost")[1].alias("toxic_lost")]
    order = F.array_join("filters", "").alias("filter_order")
    return audit.select("part", order, "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley")


def vector_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of 16 bytes for each embedding, and what the codes lose by vector and by label."""
    embeddings = _table(spark, tables_dir, "embeddings")
    quantiser = vector_codes.learn_codebooks(embeddings)
    numbers = ",".join(map(str, quantiser.entries.ravel().tolist())) if quantiser else ""
    codes = stored(vector_codes.encode_vectors(embeddings, quantiser), "vector-codes")
    # Stored, so that Spark knows how many labels there are and whether they fit a broadcast.
    by_label = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )


#: Sites and parts of sites that are always taken or always left out.
SITE_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each web page may be taken, by the rule for its site or else by common rules."""
    judged = url_rules.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), SITE_RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "common_rule")
