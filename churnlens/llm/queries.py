"""Predefined ``query(spark, data_dir)`` functions that run each operator on a full export with standard settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import bpe
from churnlens.llm.context_mixing import fit_mixing_model
from churnlens.llm.corpus import BENCHMARK, LABELS, PAGES, in_fold, read_documents
from churnlens.llm.decontamination import flag_leaks
from churnlens.llm.kneser_ney import (
    fit_kneser_ney,
    evaluate_perplexity,
    select_trusted_texts,
)
from churnlens.llm.language_scores import count_tokens, score_language
from churnlens.llm.line_crf import LineCrf
from churnlens.llm.near_duplicates import MinHash, group_near_duplicates
from churnlens.llm.quality_rules import fit_line_model, evaluate_quality
from churnlens.llm.repeated_passages import remove_repeated_passages
from churnlens.llm.secret_scan import find_secrets
from churnlens.llm.toxicity import fit_toxicity, score_toxicity
from churnlens.llm.url_filter import UrlRule, build_domain_blocklist, evaluate_urls
from churnlens.sources.files import read_table

TOXICITY_THRESHOLD = 0.3
SHARED_PASSAGE_WORDS = 51
VOCABULARY_FILE = "byte_bpe_50k.json"

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# Words that put a domain on the blocklist: gambling, adult content, drug spam and advertising.
BLOCKED_DOMAIN_WORDS = (
    *("bet", "bets", "betting", "casino", "poker", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "viagra", "spam", "ads", "adserver"),
)


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one label column of an export as ``(doc_id, label)``."""
    return read_table(spark, data_dir, LABELS).select(
        "doc_id", F.col(label_col).alias("label")
    )


def read_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an export's benchmark items, splitting each text into a question and an answer (its last sentence)."""
    question = F.regexp_extract("text", r"(?s)\A(.*[.?!]\s+(?=\S)|.*)", 1)
    answer = F.substr(F.col("text"), F.length(question) + 1)
    return read_table(spark, data_dir, BENCHMARK).select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def train_line_model(spark: SparkSession, data_dir: str) -> LineCrf:
    """Train the line classifier on an export's quality labels."""
    return fit_line_model(
        read_documents(spark, data_dir), read_labels(spark, data_dir, "quality")
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50,000-token byte-level vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained with a quarter of the labels held out."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    model = fit_toxicity(docs, read_labels(spark, data_dir, "toxic").filter(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of those that match a known pattern."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_kinds = ("assign", "access", "hex")
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on six sevenths of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    train_docs = docs.filter(~held_out)
    scores = score_language(
        docs, fit_mixing_model(train_docs), count_tokens(train_docs)
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, content share and ``kept`` flag."""
    return evaluate_quality(
        read_documents(spark, data_dir), train_line_model(spark, data_dir)
    ).drop("boilerplate_lines")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page against `URL_RULES` and a blocklist of domains containing any of `BLOCKED_DOMAIN_WORDS`."""
    pages = read_table(spark, data_dir, PAGES)
    return evaluate_urls(
        pages, build_domain_blocklist(pages, BLOCKED_DOMAIN_WORDS), URL_RULES
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and whether it is low for its language, training on documents labelled good."""
    docs = read_documents(spark, data_dir)
    return evaluate_perplexity(
        docs,
        fit_kneser_ney(
            select_trusted_texts(docs, read_labels(spark, data_dir, "quality"))
        ),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_documents(spark, data_dir),
        load_default_vocabulary(tokenizer_dir),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and ``kept`` flag, using two-word shingles."""
    return group_near_duplicates(
        read_documents(spark, data_dir), MinHash(shingle_words=2)
    )


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte passages and return each document's removal counts and a digest of the remaining text.

    ``shares_passage`` is true if another document shares over 50 consecutive words, even if they span under 400 bytes.
    """
    return remove_repeated_passages(
        read_documents(spark, data_dir), shared_words=SHARED_PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "shares_passage",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, and report its overlap with the question and answer."""
    return flag_leaks(read_documents(spark, data_dir), read_test_items(spark, data_dir))
