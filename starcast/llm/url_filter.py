"""URL filtering with allow/block rules, falling back to boosted trees when no rule matches.

Parsing, features, rules and trees are all SQL expressions; no Python runs on an executor.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.boosting import BoostingSettings, TreeEnsemble, bounded_sample
from starcast.llm.corpus import temp_column_name, text_or_empty
from starcast.llm.urls import extract_host, lexical_features, extract_path, url_suffixes
from starcast.operators.skew import lookup_join
from starcast.sources.filesystem import Location
from starcast.sources.outputs import publish
from starcast.sources.scratch import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
)

ALLOW, BLOCK = "allow", "block"
# URL keywords that indicate pornography, gambling, drug spam, advertising or malware.
BLOCKLIST_WORDS = """
    adult escort porn xxx  bets betting casino poker  pills spam viagra  ads adserver
    keygen malware phishing warez
""".split()

_N_FOLDS = 5
_PRIOR_URL_COUNT = 10


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and its ``verdict`` to every row.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, with
    ties broken by the longer host. If no rule matches, ``rule`` and ``verdict`` are null. A null
    URL, or one without ``://``, has an empty host and path.
    """
    url = text_or_empty("url")
    parsed = pages.withColumns({"host": extract_host(url), "path": extract_path(url)})

    def when_matches(rule: str, value: str) -> Column:
        host, slash, path = rule.partition("/")
        host_matches = F.concat(F.lit("."), "host").endswith(f".{host}")
        return F.when(host_matches & F.col("path").startswith(slash + path), value)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    )
    no_match = F.lit(None).cast("string")
    return parsed.withColumns(
        {
            "rule": F.coalesce(
                *(when_matches(rule, rule) for rule in sorted_rules), no_match
            ),
            "verdict": F.coalesce(
                *(when_matches(rule, rules[rule]) for rule in sorted_rules), no_match
            ),
        }
    )


def build_weak_labels(
    pages: DataFrame, words: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Return ``url, blocked`` for an unlabelled crawl, blocking URLs with a token in ``words``.

    Tokens are not used as features, so the trees learn what such URLs look like rather than
    memorizing the list.
    """
    url_tokens = F.split(F.lower("url"), "[^a-z]+")
    return pages.select(
        "url", F.arrays_overlap(url_tokens, F.lit(list(words))).alias("blocked")
    )


@dataclass(frozen=True)
class SuffixStatistics:
    """Out-of-fold counts of labelled and blocked URLs per suffix, for target encoding.

    Each URL uses counts that exclude its own fold, so its label never leaks into its features.
    """

    table: DataFrame
    blocked_share: float

    @classmethod
    def count(cls, labelled: DataFrame, blocked_share: float) -> "SuffixStatistics":
        """Compute the statistics from distinct ``url, label`` rows."""
        url = F.col("url")
        suffixes = labelled.select(
            F.explode(F.array(*_suffix_keys(url))).alias("suffix"),
            _assign_fold(url).alias("fold"),
            (F.col("label") == 1).alias("bad"),
        )
        out_of_fold_filters = [F.col("fold") != fold for fold in range(_N_FOLDS)]
        counts = [
            F.struct(
                F.count_if(cond).alias("n"),
                F.count_if(cond & F.col("bad")).alias("bad"),
            )
            for cond in out_of_fold_filters
        ]
        table = suffixes.groupBy("suffix").agg(F.array(*counts).alias("counts"))
        return cls(materialize(table, "suffix_statistics"), blocked_share)

    def with_features(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``, an array of the lexical features and suffix statistics of ``url``."""
        url, temp_cols = text_or_empty("url"), []
        features = list(
            lexical_features(url, extract_host(url), extract_path(url)).values()
        )
        for suffix in _suffix_keys(url):
            key_col, counts_col = temp_column_name(), temp_column_name()
            table = self.table.toDF(key_col, counts_col)
            df = lookup_join(
                df.withColumn(key_col, suffix),
                table,
                [key_col],
                "left",
                salt_by=["url"],
            )
            n_urls, n_blocked = (
                F.zeroifnull(F.col(counts_col)[_assign_fold(url)][field])
                for field in ("n", "bad")
            )
            smoothed_rate = (n_blocked + _PRIOR_URL_COUNT * self.blocked_share) / (
                n_urls + _PRIOR_URL_COUNT
            )
            features += [n_urls, smoothed_rate]
            temp_cols += [key_col, counts_col]
        return df.withColumn(output_col, F.array(*features).cast("array<double>")).drop(
            *temp_cols
        )


@dataclass(frozen=True)
class UrlClassifier:
    """Gradient-boosted trees over a URL's lexical features and target-encoded suffixes."""

    statistics: SuffixStatistics
    forest: TreeEnsemble

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_rows: int = 200_000,
        boosting: BoostingSettings = BoostingSettings(),
    ) -> "UrlClassifier":
        """Train on ``url`` and the boolean ``blocked``, dropping rows where either is null.

        The statistics cover all distinct URLs, while the trees use a sample of at most
        ``max_rows``. A URL with conflicting labels counts as blocked. Without labels, every URL is
        allowed.
        """
        valid_labels = labelled.select("url", "blocked").dropna()
        url_labels = valid_labels.groupBy("url").agg(
            F.max(F.col("blocked").cast("int")).alias("label")
        )
        url_labels, metrics = materialize_with_metrics(
            url_labels, "labelled_urls", share=F.avg("label")
        )
        statistics = SuffixStatistics.count(url_labels, metrics["share"] or 0.0)
        sample = bounded_sample(url_labels, max_rows)
        examples = materialize(
            statistics.with_features(sample, "features"), "url_examples"
        )
        ensemble = boosting.fit(examples)
        drop_materialized(url_labels, sample, examples)
        return cls(statistics, ensemble)

    def save(self, spark: SparkSession, path: str) -> str:
        """Publish the trees and statistics so that later crawls are scored consistently."""
        payload = {
            "forest": self.forest.sql,
            "blocked_share": self.statistics.blocked_share,
        }

        def write_model(output_dir: str) -> None:
            self.statistics.table.write.parquet(f"{output_dir}/model.tables")
            Location(spark, f"{output_dir}/model.json").create_json(payload)

        return publish(spark, path, write_model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "UrlClassifier":
        """Load a model written by ``save``."""
        payload = Location(spark, f"{path}/model.json").read_json()
        table = spark.read.parquet(f"{path}/model.tables")
        return cls(
            SuffixStatistics(table, payload["blocked_share"]),
            TreeEnsemble(payload["forest"]),
        )

    def score(self, pages: DataFrame) -> DataFrame:
        """Add ``block_score``, from 0 to 1, to every row. A null URL is scored as an empty string."""
        features_col = temp_column_name()
        featurized = self.statistics.with_features(pages, features_col)
        return featurized.withColumn(
            "block_score", self.forest.probability(features_col)
        ).drop(features_col)


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Apply ``rules``, then block unmatched URLs whose ``block_score`` is at least ``threshold``.

    Each row is classified independently, including duplicates.
    """
    model_verdict = F.when(F.col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    scored = apply_rules(classifier.score(pages), rules)
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def _suffix_keys(url: Column) -> list[Column]:
    suffixes = url_suffixes(extract_host(url), extract_path(url))
    return [F.concat(F.lit(f"{kind} "), value) for kind, value in suffixes.items()]


def _assign_fold(url: Column) -> Column:
    return F.pmod(F.hash(url), F.lit(_N_FOLDS))
