"""Filter URLs by explicit rules, falling back to naive Bayes over the words in the host and path.

Names such as ``bestcasinobonus`` are segmented by the Viterbi algorithm under a unigram model. The
model, the segmentations and the classifier are all DataFrames, so none has to fit in one process.
Joins with them are salted to handle skew, since names such as ``com`` appear in a large share of URLs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    create_map,
    exp,
    explode,
    flatten,
    left,
    lit,
    log,
    lower,
    map_from_entries,
    md5,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from sinkready.bounds import metadata_frame
from sinkready.llm.batches import iter_chunks, words
from sinkready.llm.frames import unique_column_name
from sinkready.llm.salting import salted_join
from sinkready.storage import staged, stored

# Words in the names of gambling, adult, pharmacy, spam, advertising and piracy sites.
UNWANTED_WORDS = (
    *("bets", "betting", "casino", "gambling", "jackpot", "poker", "roulette"),
    *("adult", "escort", "porn", "porno", "xxx"),
    *("cialis", "pills", "viagra"),
    *("phishing", "scam", "spam"),
    *("ads", "adserver", "clickbait", "popunder"),
    *("keygen", "warez"),
)

_LETTERS_PATTERN = r"\p{L}+"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MAX_WORD_LENGTH = 24
_UNKNOWN_LETTER_COST = math.log(26)
_SMOOTHING = 0.01


class Rule(NamedTuple):
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def filter_urls(
    pages: DataFrame,
    word_counts: DataFrame,
    rules: Sequence[Rule] = (),
    examples: DataFrame | None = None,
    unwanted_words: Sequence[str] = UNWANTED_WORDS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``host_words`` and ``block_probability``.

    The longest matching rule takes precedence, with ties going to the first; ``rule`` holds its host and
    path. If no rule matches, the URL is blocked when ``block_probability`` exceeds 0.5. ``word_counts``
    (word, count) is the unigram model, for example from ``count_page_words``. The classifier is trained
    on all ``examples`` (url, blocked) if given. Otherwise it is trained on all URLs in ``pages``, labelled
    as blocked if the host contains one of the ``unwanted_words``. If the training data has no blocked
    URLs, the classifier blocks nothing.

    Each row is classified solely by its full ``url``, so identical URLs get the same verdict. A null URL,
    or one without ``://``, has an empty host and path and gets the classifier's prior.
    """
    pages = _with_host_and_path(pages)
    urls = pages.select("host", "path", lit(None).cast("boolean").alias("blocked"))
    if examples is not None:
        urls = urls.union(
            _with_host_and_path(examples).select(
                "host", "path", col("blocked").cast("boolean")
            )
        )
    urls = urls.groupBy("host", "path").agg(F.max("blocked").alias("blocked"))

    with staged(urls) as urls, staged(
        _build_lexicon(word_counts, unwanted_words)
    ) as lexicon:
        names = _extract_names(urls)
        with staged(
            segment_names(names.select("name").distinct(), lexicon)
        ) as segmentations:
            segmented = _with_segmented_words(
                urls, salted_join(names, segmentations, "name", "address")
            )
            if examples is None:
                blocklist = lit(list(unwanted_words)).cast("array<string>")
                segmented = segmented.withColumn(
                    "blocked", arrays_overlap("host_words", blocklist)
                )
            with staged(segmented) as segmented:
                scores = stored(_score_naive_bayes(segmented), "url-scores")

    score_column = unique_column_name(pages)
    score = col(score_column)
    rule = _match_longest_rule(rules)
    join_condition = (col("host") == score["host"]) & (col("path") == score["path"])
    columns = {
        "rule": rule["name"],
        "verdict": coalesce(
            rule["verdict"],
            when(score["block_probability"] > 0.5, "block").otherwise("allow"),
        ),
        "host_words": score["host_words"],
        "block_probability": score["block_probability"],
    }
    return (
        pages.join(
            scores.select(struct("*").alias(score_column)), join_condition, "left"
        )
        .withColumns(columns)
        .drop(score_column)
    )


def count_page_words(pages: DataFrame) -> DataFrame:
    """Return (word, count) for the lowercased letter sequences in ``html``, with tags stripped."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, html in iter_chunks(batch["html"], 2**23):
                tokens, _ = words(pc.replace_substring_regex(html, "<[^<>]*>", " "))
                distinct_tokens, counts = tokens.value_counts().flatten()
                yield pa.record_batch(
                    {"token": distinct_tokens.dictionary_decode(), "n": counts}
                )

    partial_counts = pages.select("html").mapInArrow(
        count_tokens, "token STRING, n BIGINT"
    )
    token_counts = partial_counts.groupBy("token").agg(F.sum("n").alias("n"))
    word_counts = token_counts.select(
        explode(_extract_letter_runs("token")).alias("word"), "n"
    )
    return word_counts.groupBy("word").agg(F.sum("n").alias("count"))


def segment_names(names: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(name, words) for distinct names: the likeliest sequence of words under ``lexicon`` (word, count).

    Spark looks up every substring of every name, and Viterbi finds the best path through those found.
    A stretch that no word covers stays in one piece.
    """
    total = lexicon.select(F.sum("count")).first()[0] or 1

    @arrow_udf("array<string>")
    def find_best_paths(texts: pa.Array, lattices: pa.Array) -> pa.Array:
        paths = [
            viterbi(text, dict(word_counts), total)
            for text, word_counts in zip(texts.to_pylist(), lattices.to_pylist())
        ]
        return pa.array(paths, pa.list_(pa.string()))

    sliding_windows = regexp_extract_all(
        "name", lit(f"(?s)(?=(.{{1,{_MAX_WORD_LENGTH}}}))")
    )
    prefixes = transform(
        sequence(lit(1), F.length("head")), lambda length: left("head", length)
    )
    # Names may be long, so key the substring rows by a hash of the name.
    digest = unhex(md5("name")).alias("digest")
    exploded_windows = names.select(digest, "name").select(
        "digest", explode(sliding_windows).alias("head")
    )
    matches = exploded_windows.select("digest", explode(prefixes).alias("word")).join(
        lexicon, "word"
    )
    lattices = matches.groupBy("digest").agg(
        map_from_entries(collect_set(struct("word", "count"))).alias("known")
    )
    word_counts = coalesce("known", create_map().cast("map<string, bigint>"))
    joined = names.select("name", digest).join(lattices, "digest", "left")
    return joined.select("name", find_best_paths("name", word_counts).alias("words"))


def viterbi(name: str, counts: dict[str, int], total: int) -> list[str]:
    """Return the minimum-cost segmentation of ``name``, where a word costs -log(count / total).

    An out-of-vocabulary span costs the same as a word with count 1, plus a per-letter penalty.
    """
    singleton_cost = math.log(total + 1)
    best, best_unknown = [(0.0, 0)], (math.inf, 0)
    for stop in range(1, len(name) + 1):
        cost, start = min(best_unknown, (best[-1][0] + singleton_cost, stop - 1))
        best_unknown = (cost + _UNKNOWN_LETTER_COST, start)
        known_candidates = (
            (best[start][0] + singleton_cost - math.log(count), start)
            for start in range(max(stop - _MAX_WORD_LENGTH, 0), stop)
            if (count := counts.get(name[start:stop]))
        )
        best.append(min([best_unknown, *known_candidates]))
    segments, stop = [], len(name)
    while stop:
        segments.append(name[best[stop][1] : stop])
        stop = best[stop][1]
    return segments[::-1]


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return df.withColumns(
        {"host": translate(host, _UPPER, _UPPER.lower()), "path": path}
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    branches = [lit(None).cast("struct<name: string, verdict: string>")]
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block: {rule}")
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        outcome = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        branches.append(when(is_match, outcome))
    return coalesce(*branches)


def _build_lexicon(word_counts: DataFrame, unwanted_words: Sequence[str]) -> DataFrame:
    """Filter to valid word counts and add 1 per unwanted word, so it is recognized even if no page contains it."""
    seed_rows = [(word, 1) for word in unwanted_words]
    seed_counts = metadata_frame(
        word_counts.sparkSession, seed_rows, "word STRING, count BIGINT"
    )
    valid_counts = word_counts.select("word", "count").filter(
        (F.length("word") <= _MAX_WORD_LENGTH) & (col("count") > 0)
    )
    return (
        valid_counts.union(seed_counts)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _extract_letter_runs(column: str) -> Column:
    return regexp_extract_all(lower(column), lit(_LETTERS_PATTERN), 0)


def _extract_names(urls: DataFrame) -> DataFrame:
    """Return (address, in_host, place, name) for each letter sequence in a host or path."""
    letter_runs = urls.select(
        _address_id(),
        _extract_letter_runs("host").alias("hosts"),
        _extract_letter_runs("path").alias("paths"),
    )
    exploded_names = posexplode(concat("hosts", "paths")).alias("place", "name")
    names = letter_runs.select("address", size("hosts").alias("n"), exploded_names)
    return names.select(
        "address", (col("place") < col("n")).alias("in_host"), "place", "name"
    )


def _address_id() -> Column:
    return unhex(md5(concat("host", "path"))).alias("address")


def _with_segmented_words(urls: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``host_words`` and ``path_words`` to ``urls``, preserving word order."""

    def collect_ordered_words(condition: Column) -> Column:
        return flatten(
            array_sort(collect_list(when(condition, struct("place", "words"))))["words"]
        )

    words_by_url = names.groupBy("address").agg(
        collect_ordered_words(col("in_host")).alias("host_words"),
        collect_ordered_words(~col("in_host")).alias("path_words"),
    )
    joined = urls.select("*", _address_id()).join(words_by_url, "address", "left")
    return joined.withColumns(
        {name: coalesce(name, array()) for name in ("host_words", "path_words")}
    )


def _score_naive_bayes(urls: DataFrame) -> DataFrame:
    """Compute each URL's posterior probability of ``blocked``, treating host and path words as separate tokens.

    Tokens are deduplicated per URL, so keyword stuffing by repeating a benign word has no effect.
    """
    tokens = concat(
        "host_words", transform("path_words", lambda word: concat(lit("/"), word))
    )
    url_tokens = urls.select(
        "address", "blocked", explode(array_distinct(tokens)).alias("token")
    )
    class_counts = count_if("blocked").alias("bad"), count_if(~col("blocked")).alias(
        "good"
    )
    token_counts = (
        url_tokens.filter("blocked IS NOT NULL").groupBy("token").agg(*class_counts)
    )
    vocabulary_size, n_blocked_tokens, n_allowed_tokens = token_counts.select(
        F.count("*"), F.sum("bad"), F.sum("good")
    ).first()
    n_blocked, n_allowed = urls.select(*class_counts).first()
    if not n_blocked:
        return urls.select(
            "host", "path", "host_words", lit(0.0).alias("block_probability")
        )

    def log_likelihood(count_column: str, total: int | None) -> Column:
        return log(
            (col(count_column) + _SMOOTHING)
            / ((total or 0) + _SMOOTHING * (vocabulary_size + 1))
        )

    weight = log_likelihood("bad", n_blocked_tokens) - log_likelihood(
        "good", n_allowed_tokens
    )
    weights = token_counts.select("token", weight.alias("weight"))
    weighted_tokens = salted_join(
        url_tokens.drop("blocked"), weights, "token", "address"
    )
    evidence = weighted_tokens.groupBy("address").agg(F.sum("weight").alias("evidence"))
    log_odds = coalesce("evidence", lit(0.0)) + math.log(n_blocked / (n_allowed + 1))
    return urls.join(evidence, "address", "left").select(
        "host",
        "path",
        "host_words",
        (1 / (1 + exp(-log_odds))).alias("block_probability"),
    )
