"""Quality rules for documents and for the hosts (sources) they come from, as Spark expressions.

Each document gets rule counts and a base verdict. The failures are then summed by host, and each
host's failure rate is shrunk towards the corpus with a beta prior fitted to all hosts, so that a
host with few documents is not condemned by them. Documents of a host whose shrunk rate is above the
limit are rejected with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.storage import stored

_SPACE = "\\x20\\x09-\\x0D"
_SYMBOLS = "#*$%&|<>"
RULE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _window_hashes(words: Column) -> Column:
    """Hash of every three-word window."""
    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )


def _words_in_repeated_windows(ordered: Column) -> Column:
    """Words covered by the windows whose hash equals a neighbour's in the sorted (hash, place) list."""
    twice = F.filter(ordered, lambda w, k: (w.h == F.get(ordered, k - 1).h) | (w.h == F.get(ordered, k + 1).h))
    places = F.sort_array(F.transform(twice, lambda w: w.i))
    return F.aggregate(
        places,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda s, i: F.struct((s.n + F.least(i - s.last, F.lit(3))).alias("n"), i.alias("last")),
        lambda s: s.n,
    )


def _repeated_window_words(windows: Column) -> Column:
    """Words that lie in a three-word window found at least twice, from the windows' hashes.

    Most texts repeat no window; those are told by a hash set, and only the others are sorted.
    """
    placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    covered = _bound(F.sort_array(placed), _words_in_repeated_windows)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered).otherwise(F.lit(0).cast("long"))


def with_rule_counts(docs: DataFrame) -> DataFrame:
    """Add the rule counts and ``base_failed`` to every document; a null text has no words.

    ``n_words`` words (runs without white space), ``word_chars`` their code points, ``n_symbols``
    characters of ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier line,
    ``n_repeat_words`` words in three-word windows found at least twice. A document fails the base
    rules with under 50 words or with over half of its words in repeated windows.
    """
    text = F.coalesce("text", F.lit(""))
    plain = text
    for symbol in _SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{_SPACE}]"))
    return (
        docs.drop(*RULE_COUNTS, "base_failed")
        .withColumn("_words", F.array_remove(F.split(text, f"[{_SPACE}]+", -1), ""))
        .withColumn("_windows", _window_hashes(F.col("_words")))
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": (F.length(text) - F.length(plain)).cast("long"),
                "n_dup_lines": _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                "n_repeat_words": _repeated_window_words(F.col("_windows")),
            }
        )
        .drop("_words", "_windows")
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    )


def host_failure_rates(judged: DataFrame, host: str = "source") -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by an empirical beta prior.

    The prior has the mean and the variance of the hosts' own rates (method of moments, at least one
    document's weight). Null is a host of its own.
    """
    hosts = judged.groupBy(host).agg(
        F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("var")
    ).withColumn(
        "weight",
        F.least(
            F.greatest(F.col("mean") * (1 - F.col("mean")) / F.greatest("var", F.lit(1e-9)) - 1, F.lit(1.0)),
            F.lit(1000.0),
        ),
    )
    shrunk = (F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))
    return hosts.join(F.broadcast(prior)).select(host, "n_docs", "n_failed", shrunk.alias("failure_rate"))


def judge_documents(
    docs: DataFrame, keep: list[str] | None = None, host: str = "source", max_failure_rate: float = 0.8
) -> DataFrame:
    """Rule counts, ``base_failed``, the host's ``host_failure_rate`` and ``kept`` for every document.

    ``keep`` names the columns of ``docs`` to carry (all by default); those with names of result columns
    are replaced. A document is kept when it
    passes the base rules and its host's shrunk failure rate is at most ``max_failure_rate``.
    """
    keep = docs.columns if keep is None else keep
    counts = with_rule_counts(docs)
    carried = [c for c in keep if c not in (*RULE_COUNTS, "base_failed", "host_failure_rate", "kept")]
    rows = stored(
        counts.select(*carried, *RULE_COUNTS, "base_failed", F.col(host).alias("_host")), "rule-counts"
    )
    rates = host_failure_rates(rows, "_host").select(
        F.col("_host").alias("_rated"), F.col("failure_rate").alias("host_failure_rate")
    )
    return (
        rows.join(rates, F.col("_host").eqNullSafe(F.col("_rated")), "left")
        .withColumn("kept", ~F.col("base_failed") & (F.col("host_failure_rate") <= max_failure_rate))
        .drop("_host", "_rated")
    )
