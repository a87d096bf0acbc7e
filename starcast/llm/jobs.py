"""Jobs that run each corpus operator with production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm import decontamination, line_dedup, simhash, suffix_dedup, url_filter
from starcast.llm.corpus import held_out, read_corpus_table
from starcast.llm.html_extraction import extract_main_text
from starcast.llm.language_id import LanguageProfiles
from starcast.llm.mixing import Mixture, cyclic_weights
from starcast.llm.search import SearchIndex
from starcast.llm.toxicity import ToxicityModel

MIXTURE = Mixture(cyclic_weights([1, 2, 3]))
URL_RULES = {
    "com/": url_filter.ALLOW,
    "example.com/en/": url_filter.BLOCK,
    "www.example.com/en/": url_filter.ALLOW,
    "net/es/": url_filter.BLOCK,
    "net/fr/": url_filter.BLOCK,
}
QUERY_SAMPLE_INTERVAL = 50


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line runs, keeping the first, and report removal counts for each document."""
    deduped_df = line_dedup.dedup_lines(read_corpus_table(spark, data_dir, "documents"))
    n_runs = F.size("removed_runs").cast("long").alias("n_runs")
    return deduped_df.select("doc_id", "text", "n_lines", "n_removed", n_runs)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. No table has URL labels, so the model trains on weak labels."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    classifier = url_filter.UrlClassifier.fit(url_filter.build_weak_labels(pages))
    classified_df = url_filter.classify_urls(pages, URL_RULES, classifier)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on labels outside the holdout set."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = ToxicityModel.fit(docs, labels.filter(~held_out())).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out().alias("held_out"), "score", predicted)


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches, using the full text of every 50th ``doc_id`` as a query."""
    docs = read_corpus_table(spark, data_dir, "documents")
    queries_df = docs.filter(F.col("doc_id") % QUERY_SAMPLE_INTERVAL == 0)
    return SearchIndex.build(docs).search(
        queries_df.select(F.col("doc_id").alias("query_id"), "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mixture of the same total size."""
    plan_df = MIXTURE.plan(read_corpus_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in 200-byte duplicate substrings, and a hash of the rest."""
    return suffix_dedup.remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_runs").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and a hash of the matched benchmark IDs."""
    docs, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, using profiles fitted outside the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    identified_df = LanguageProfiles.fit(docs.filter(~held_out())).identify(docs)
    return identified_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest ID in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


JOBS = (
    deduplicated_lines,
    url_verdicts,
    page_texts,
    toxicity_scores,
    best_matches,
    source_mix,
    repeated_passages,
    benchmark_leaks,
    document_languages,
    near_duplicates,
)
