"""Allow or block URLs using explicit rules, falling back to naive Bayes on URL tokens.

Hostnames often concatenate words, as in ``bestcasinobonus``, so each letter sequence is segmented
with the Viterbi algorithm over a unigram lexicon. The lexicon and classifier weights remain
DataFrames and can be any size: candidate words are found by joining substrings to the lexicon.
Sequences and addresses are deduplicated first, so even a heavily skewed host is segmented once.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.columns import column
from classmill.llm.frames import text_or_empty
from classmill.llm.words import count_words
from classmill.operators.lookups import LookupTable, join_lookup
from classmill.sources.scratch import checkpoint, checkpoint_with_metric

MAX_WORD_CHARS = 20
UNKNOWN_CHAR_SCORE = -math.log(26)
PRIOR_WORDS = 10

# Words in the names of gambling, pharmacy, adult, advertising and spam sites.
SUSPECT_WORDS = tuple("""
    bets betting casino jackpot lottery poker pharma pills viagra adult escort porn xxx
    ads adserver tracker phishing malware spam warez
    """.split())


def parse_urls(pages: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """Return ``page_id``, ASCII-lowercased ``host``, and ``path`` without query or fragment.

    Host and path are empty if the URL is null or does not contain ``://``.
    """
    host, path = (
        F.regexp_extract(text_or_empty(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.select(
        column(key).alias("page_id"), host.alias("host"), path.alias("path")
    )


def build_page_lexicon(pages: DataFrame, html: str = "html") -> DataFrame:
    """Return each alphabetic (a-z) ``word`` and its occurrence count ``n`` across all pages."""
    return (
        count_words(pages, text_or_empty(html))
        .selectExpr(
            r"explode(split(regexp_replace(word, '<[^<>]*>', ' '), '\\P{L}+')) AS word",
            "n",
        )
        .where("word RLIKE '^[a-z]+$'")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    lexicon: DataFrame,
    examples: DataFrame | None = None,
    suspect_words: Sequence[str] = SUSPECT_WORDS,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_log_odds`` per row.

    Args:
        rules: rows of ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its
            host and all subdomains, by path prefix. The longest match takes precedence, with
            ties resolved to block. Rules containing a null are ignored.
        lexicon: rows of ``word`` and its count ``n``.
        examples: training rows with a URL (same column name as in ``pages``) and a ``verdict``.
            If omitted, the model trains on all pages, labeling a page as blocked if any word in
            its host is in ``suspect_words``.

    A null or malformed URL has an empty host and path and gets the majority verdict. Long URLs are
    not truncated. Identical addresses get the same verdict, and zero log odds resolve to allow.
    Other columns are ignored, and empty input gives empty output.
    """
    urls = parse_urls(pages, key, url)
    all_urls = urls.selectExpr("host", "path", "CAST(NULL AS STRING) AS verdict")
    if examples is not None:
        all_urls = all_urls.union(
            parse_urls(examples, "verdict", url).select("host", "path", "page_id")
        )
    addresses = checkpoint(
        all_urls.groupBy("host", "path")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(F.col("verdict") == verdict).alias(verdict)
                for verdict in ("allow", "block")
            ),
        )
        .withColumn("address", F.monotonically_increasing_id())
    )
    tokens = checkpoint(
        _tokenize_addresses(addresses, checkpoint(lexicon), suspect_words)
    )
    labeled = (
        addresses
        if examples is not None
        else _label_by_suspect_words(addresses, tokens, suspect_words)
    )
    verdicts = (
        addresses.join(_block_log_odds(labeled, tokens), "address")
        .join(_match_best_rules(addresses, rules), "address", "left")
        .selectExpr(
            "host",
            "path",
            "rule",
            "coalesce(verdict, if(block_log_odds > 0, 'block', 'allow')) AS verdict",
            "block_log_odds",
        )
    )
    return join_lookup(urls, verdicts, ["host", "path"]).select(
        "page_id", *verdicts.columns
    )


def segment_names(names: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Segment each distinct ``name`` into its most likely ``words``; unknown parts stay unsplit."""
    lexicon, total_count = checkpoint_with_metric(
        lexicon.where("n > 0").groupBy("word").agg(F.sum("n").alias("n")),
        "coalesce(sum(n), 1)",
    )

    @F.arrow_udf("array<string>")
    def segment_udf(name: pa.Array, word_counts: pa.Array) -> pa.Array:
        rows = zip(name.to_pylist(), word_counts.to_pylist())
        return pa.array(
            (viterbi_words(*row, total_count) for row in rows), pa.list_(pa.string())
        )

    names = checkpoint(
        names.distinct().withColumn("number", F.monotonically_increasing_id())
    )
    suffixes_expr = (
        f"explode(regexp_extract_all(name, '(?=(.{{1,{MAX_WORD_CHARS}}}))')) AS rest"
    )
    prefixes_expr = (
        "explode(transform(sequence(1, length(rest)), n -> left(rest, n))) AS word"
    )
    substrings = names.selectExpr("number", suffixes_expr).selectExpr(
        "number", prefixes_expr
    )
    substrings = checkpoint(substrings.distinct())
    matched_lexicon = lexicon.join(substrings.select("word").distinct(), "word")
    candidates = join_lookup(substrings, matched_lexicon, ["word"], "inner").groupBy(
        "number"
    )
    candidates = candidates.agg(
        F.expr("map_from_entries(collect_list(struct(word, double(n)))) AS known")
    )
    return names.join(candidates, "number", "left").select(
        "name", segment_udf("name", "known").alias("words")
    )


def viterbi_words(
    name: str, counts: Sequence[tuple[str, float]] | None, total_count: float
) -> list[str]:
    """Return the segmentation that maximizes the product of word probabilities.

    An unknown word gets the probability of a word seen once, times 1/26 for each character.
    """
    log_counts = {word: math.log(count) for word, count in counts or []}
    word_penalty = -math.log(total_count + 1)
    best_scores, backpointers = [0.0], [0]
    oov_score, oov_start = -math.inf, 0
    for end in range(1, len(name) + 1):
        oov_score, oov_start = max(
            (oov_score, oov_start), (best_scores[-1] + word_penalty, end - 1)
        )
        oov_score += UNKNOWN_CHAR_SCORE
        candidates = [
            (best_scores[start] + log_counts[name[start:end]] + word_penalty, start)
            for start in range(max(end - MAX_WORD_CHARS, 0), end)
            if name[start:end] in log_counts
        ]
        score, start = max([(oov_score, oov_start), *candidates])
        best_scores.append(score)
        backpointers.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]


def _tokenize_addresses(
    addresses: DataFrame, lexicon: DataFrame, suspect_words: Sequence[str]
) -> DataFrame:
    """Return distinct (``address``, ``part``, ``word``) rows, so repeated words add no weight."""
    letter_sequences = addresses.selectExpr(
        "address", "stack(2, 'host', host, 'path', lower(path)) AS (part, text)"
    ).selectExpr(
        "address", "part", "explode(regexp_extract_all(text, '[a-z]+', 0)) AS name"
    )
    # Suspect words are rare in prose. Add a frequency of 1 in 10,000 so segmentation finds them.
    suspect_counts = lexicon.agg(
        F.expr("1 + coalesce(sum(n), 0) DIV 10000 AS n")
    ).select(F.explode(_words_literal(suspect_words)).alias("word"), "n")
    segmented = segment_names(
        letter_sequences.select("name"),
        lexicon.select("word", "n").union(suspect_counts),
    )
    tokenized = join_lookup(letter_sequences, segmented, ["name"])
    return tokenized.selectExpr("address", "part", "explode(words) AS word").distinct()


def _words_literal(words: Sequence[str]) -> Column:
    return F.lit(list(words)).cast("array<string>")


def _label_by_suspect_words(
    addresses: DataFrame, tokens: DataFrame, suspect_words: Sequence[str]
) -> DataFrame:
    is_suspect = F.array_contains(_words_literal(suspect_words), F.col("word"))
    flagged = (
        tokens.where(is_suspect)
        .where("part = 'host'")
        .select("address", "part")
        .distinct()
    )
    return addresses.join(flagged, "address", "left").selectExpr(
        "address", "nvl2(part, 0, n_rows) AS allow", "nvl2(part, n_rows, 0) AS block"
    )


def _block_log_odds(labeled: DataFrame, tokens: DataFrame) -> DataFrame:
    """Fit multinomial naive Bayes on per-address allow/block counts and return block log odds.

    Per-class word probabilities are smoothed toward the overall distribution. Uniform smoothing
    would bias every rare word toward the much smaller block class.
    """
    sums_expr = "coalesce(sum(allow), 0), coalesce(sum(block), 0)"
    labeled, (n_allowed, n_blocked) = checkpoint_with_metric(
        labeled.select("address", "allow", "block"), f"struct({sums_expr})"
    )
    counts, (n_allow_words, n_block_words) = checkpoint_with_metric(
        tokens.join(labeled.where("allow + block > 0"), "address")
        .groupBy("part", "word")
        .agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")),
        f"struct({sums_expr})",
    )

    def log_likelihood(verdict: str, total: int) -> Column:
        overall_prob = F.expr("allow + block") / max(n_allow_words + n_block_words, 1)
        return F.log(
            (F.col(verdict) + PRIOR_WORDS * overall_prob) / (total + PRIOR_WORDS)
        )

    weight = log_likelihood("block", n_block_words) - log_likelihood(
        "allow", n_allow_words
    )
    weights = counts.select("part", "word", weight.alias("weight"))
    prior = F.lit(math.log((n_blocked + 1) / (n_allowed + 1)))
    return (
        join_lookup(tokens, weights, ["part", "word"], "inner")
        .select("address", "weight")
        .union(labeled.select("address", prior))
        .groupBy("address")
        .agg(F.round(F.sum("weight"), 9).alias("block_log_odds"))
    )


def _match_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict``, omitting unmatched addresses."""
    rule_lookup = LookupTable(
        rules.selectExpr("host AS suffix", "path AS prefix", "verdict")
        .dropna()
        .distinct(),
        ["suffix"],
        "coalesce(max(size(split(suffix, '[.]'))), 1)",
    )
    suffixes_expr = f"transform(sequence(1, {rule_lookup.measure}), n -> substring_index(host, '.', -n))"
    return (
        rule_lookup.attach(
            addresses.withColumn(
                "suffix", F.explode(F.array_distinct(F.expr(suffixes_expr)))
            )
        )
        .where("startswith(path, prefix)")
        .withColumn("rule", F.concat("suffix", "prefix"))
        .groupBy("address")
        .agg(F.expr("max(struct(length(rule), verdict, rule)) AS best"))
        .select("address", "best.rule", "best.verdict")
    )
