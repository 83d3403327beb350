"""Jobs that apply the operators of this package to a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import contamination, exact_duplicates, html_text, language, mixing, near_duplicates, personal_data, resampling, secret_scan, toxicity, warc
from .frames import shared_folder


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def extract_page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return html_text.page_texts(_table(spark, base_dir, "pages"))


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    return mixing.mix_sources(_table(spark, base_dir, "documents"))


def report_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which benchmark passages every document holds, and whether they spoil it."""
    return contamination.contamination_report(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of nearly equal documents that every document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, base_dir, "documents"))


def group_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal documents that every document belongs to, and which of them stays."""
    return exact_duplicates.exact_duplicates(_table(spark, base_dir, "documents"))


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    return language.language_report(_table(spark, base_dir, "documents"))


def find_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses, card and phone numbers in every document."""
    return personal_data.personal_data_report(_table(spark, base_dir, "documents"))


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the crawled pages to WARC archives in the shared folder and list the records read back."""
    pages = _table(spark, base_dir, "pages")
    return warc.archive_report(pages, shared_folder(pages, "warc"))


def scan_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return secret_scan.secret_report(_table(spark, base_dir, "documents"))


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labelled ones that are not held out."""
    return toxicity.toxicity_report(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def draw_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """A draw of the documents whose words are most like those of the benchmark texts."""
    return resampling.resample(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
