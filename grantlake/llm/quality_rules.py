"""Rule-based quality filtering for documents and their hosts.

A host with mostly low-quality documents also publishes some that no rule catches. Rule failures are
therefore counted per domain, and each domain's failure rate is shrunk towards a beta prior fitted
to all domains. If the smoothed rate is too high, all of the domain's documents are rejected.
Shrinkage avoids rejecting a small host based on only a couple of pages.

Only DataFrame functions are used. Text metrics are computed once, and later steps use only counts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    least,
    length,
    lit,
    lower,
    nullif,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_parse_url,
    var_samp,
    when,
    xxhash64,
)

from grantlake.functions.binding import let
from grantlake.llm.documents import (
    WORD_PATTERN,
    document_key,
    text_or_empty,
    exclude_documents,
)
from grantlake.session import get_shuffle_partitions, stash

WINDOW_WORDS = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Lower and upper bounds on the prior's effective sample size, regardless of the fitted moments.
_PRIOR_STRENGTH = (2.0, 1000.0)
_SALTS_PER_PARTITION = 8


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that documents and hosts must meet to pass."""

    min_words: int = 10
    max_repeated_words_percent: int = 20
    max_symbols_per_100_words: int = 20
    max_duplicate_lines_percent: int = 30
    min_mean_word_length: int = 2
    max_mean_word_length: int = 15
    max_host_failure_rate: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on a host's failure rate, expressed as document pseudo-counts."""

    failures: float
    passes: float

    def shrink(self, failures: Column, documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failures + self.failures) / (documents + self.failures + self.passes)


def evaluate_quality(
    docs: DataFrame,
    host: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's quality metrics, ``failed_rules``, host statistics and ``kept`` flag.

    A document is kept if it passes every rule and its host is not rejected. ``base_failed`` flags
    documents that are too short or too repetitive. The ``host`` column holds URLs or plain names.

    Null text is treated as empty and fails as too short. Documents without a host are evaluated on
    their text alone. Duplicate rows are each counted, a null ID is treated like any other, and
    empty input produces empty output.
    """
    results = _apply_quality_rules(docs, host, thresholds)
    return results.select("identity.doc_id", "*").drop("identity")


def drop_low_quality(
    docs: DataFrame,
    host: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as ``kept``, with all their columns."""
    return exclude_documents(
        docs, _apply_quality_rules(docs, host, thresholds).filter(~col("kept")), host
    )


def extract_domain(host: Column) -> Column:
    """Normalize a URL or host name to its lower-case domain without ``www.``, or null if blank."""
    name = trim(host.cast("string"))
    name = lower(coalesce(try_parse_url(name, lit("HOST")), name))
    return nullif(regexp_replace(name, r"^www\.|\.$", ""), lit(""))


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``failures`` and ``documents`` using the method of moments.

    Hosts are weighted equally so that a large one cannot dominate the prior. Sampling variance is
    first subtracted from the variance of the rates. If there are no hosts, the prior is uniform.
    """
    failure_rate = col("failures") / col("documents")
    moments = (avg(failure_rate), var_samp(failure_rate), avg(1 / col("documents")))
    # Round away floating-point differences caused by the order of partial aggregation.
    mean, variance, noise = host_counts.agg(
        *(F.round(moment, 10) for moment in moments)
    ).first()
    if mean is None:
        return BetaPrior(1.0, 1.0)
    min_strength, max_strength = _PRIOR_STRENGTH
    strength = min_strength
    if variance is not None and 0 < mean < 1 and noise < 1:
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        strength = max(min_strength, 1 / max(correlation, 1 / (1 + max_strength)) - 1)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def _apply_quality_rules(
    docs: DataFrame, host: str, thresholds: QualityThresholds
) -> DataFrame:
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    # Salt the join key to avoid skew from large hosts. Using a struct also lets null hosts match.
    salted_key = struct(
        "host", pmod(xxhash64("identity"), lit(num_salts)).alias("salt")
    )
    rules = _build_rules(thresholds)
    failed_rules = array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    rule_results = stash(_compute_metrics(docs, host)).withColumns(
        {"failed_rules": failed_rules, "cell": salted_key}
    )

    return rule_results.join(_evaluate_hosts(rule_results, thresholds), "cell").select(
        "identity",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (rules["too_short"] | rules["repeated_words"]).alias("base_failed"),
        ((size("failed_rules") == 0) & ~col("host_rejected")).alias("kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def _evaluate_hosts(
    rule_results: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the host's failure rate and rejection flag for each salted key (``cell``).

    Counts are pre-aggregated, so a task processes at most one row per host and salt.
    """
    partial_counts = stash(
        rule_results.groupBy("cell").agg(
            count("*").alias("documents"),
            count_if(size("failed_rules") > 0).alias("failures"),
        )
    )
    failures = F.sum("failures")
    documents = F.sum("documents")
    prior = fit_prior(
        partial_counts.groupBy("cell.host").agg(
            failures.alias("failures"), documents.alias("documents")
        )
    )
    host_window = Window.partitionBy("cell.host")
    failure_rate = prior.shrink(failures.over(host_window), documents.over(host_window))
    is_rejected = col("cell.host").isNotNull() & (
        failure_rate > thresholds.max_host_failure_rate
    )
    return partial_counts.select(
        "cell",
        failure_rate.alias("host_failure_rate"),
        is_rejected.alias("host_rejected"),
    )


def _build_rules(thresholds: QualityThresholds) -> dict[str, Column]:
    n_words = col("n_words")
    word_chars = col("word_chars")
    n_lines = col("n_lines")
    return {
        "too_short": n_words < thresholds.min_words,
        "repeated_words": 100 * col("n_repeat_words")
        > thresholds.max_repeated_words_percent * n_words,
        "symbols": 100 * col("n_symbols")
        > thresholds.max_symbols_per_100_words * n_words,
        "duplicate_lines": 100 * col("n_dup_lines")
        > thresholds.max_duplicate_lines_percent * n_lines,
        "word_length": ~word_chars.between(
            thresholds.min_mean_word_length * n_words,
            thresholds.max_mean_word_length * n_words,
        ),
    }


def _compute_metrics(docs: DataFrame, host: str) -> DataFrame:
    text = text_or_empty()
    tokenized = docs.select(
        document_key(host),
        extract_domain(col(host)).alias("host"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("symbols"),
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _count_repeated_words),
    }
    return tokenized.select(
        "identity",
        "host",
        *(metric.cast("bigint").alias(name) for name, metric in metrics.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a sliding window (n-gram) that occurs more than once.

    Most texts have no repeats and take a fast path when all window hashes are distinct. Otherwise
    the windows are sorted and compared with their neighbours by text, so hash collisions cannot
    affect the result.
    """
    n_windows = size(words) - (WINDOW_WORDS - 1)
    starts = sequence(lit(0), n_windows - 1)

    def get_window_words(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def to_window_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_window_words(start)).alias("text"), start.alias("start")
        )

    hashes = transform(starts, lambda start: xxhash64(*get_window_words(start)))
    repeated_starts = let(
        sort_array(transform(starts, to_window_struct)), _find_repeated_window_starts
    )
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(let(repeated_starts, _count_covered_words))
    )


def _find_repeated_window_starts(windows: Column) -> Column:
    def has_duplicate(window: Column, index: Column) -> Column:
        prev_window = get(windows, index - 1)
        next_window = get(windows, index + 1)
        return (window["text"] == prev_window["text"]) | (
            window["text"] == next_window["text"]
        )

    return sort_array(F.filter(windows, has_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_new_words(start: Column, index: Column) -> Column:
        return least(start - get(starts, index - 1), lit(WINDOW_WORDS))

    return aggregate(transform(starts, count_new_words), lit(0), lambda acc, x: acc + x)
