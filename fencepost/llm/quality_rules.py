"""Quality rules for documents, judged together with the host they come from.

Each document is measured (words, symbols, repeated lines, repeated word
windows, capitals) and tested against fixed limits.  Failures are added up by
host; a host's failure rate is shrunk towards the rate of all hosts with a beta
prior fitted to the hosts themselves, so that a host with a few documents is
not condemned by chance.  A host whose shrunk rate passes ``HOST_LIMIT`` loses
all its documents; elsewhere a document goes only for its own failures.

Everything is built from SQL functions and runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.llm.texts import written
from fencepost.sources.tables import table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
WINDOW = 8
#: Share of a host's documents that may fail before the host as a whole is rejected.
HOST_LIMIT = 0.5


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body``, also inside array functions."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column, width: int = WINDOW) -> Column:
    """Number of words covered by a ``width``-word window that occurs twice or more in ``words``.

    Windows are compared by a chained 64-bit hash of their words.
    """

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - width)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))

    def covered(found: Column) -> Column:
        ranked = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(r: Column) -> Column:
            same = lambda x, j: (F.get(r, j)["h"] == x["h"])
            twice = F.filter(r, lambda x, j: F.coalesce(same(x, j + 1), F.lit(False)) | ((j > 0) & F.coalesce(same(x, F.greatest(j - 1, F.lit(0))), F.lit(False))))
            return F.array_sort(F.transform(twice, lambda x: x["i"]))

        zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        step = lambda a, i: F.struct((a["n"] + i + width - F.greatest(a["end"], i)).alias("n"), (i + width).alias("end"))
        return _let(ranked, lambda r: F.aggregate(starts(r), zero, step)["n"])

    counted = _let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda hashes: _let(windows(hashes), lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found))),
    )
    return F.when(F.size(words) <= width, 0).otherwise(counted)


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the struct ``_quality`` with each document's measures; a null text has no words and no lines."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    solid = _without(text, SPACES)
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(F.translate(line, SPACES, " ")) != "")
    of_words = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_window_words(w).cast("long").alias("n_repeat_words"), F.size(F.array_distinct(w)).cast("long").alias("n_distinct")))
    of_lines = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    of_characters = _let(
        solid,
        lambda s: F.struct(
            F.length(s).cast("long").alias("word_chars"),
            (F.length(s) - F.length(_without(s, SYMBOLS))).cast("long").alias("n_symbols"),
            (F.length(s) - F.length(_without(s, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))).cast("long").alias("n_capitals"),
        ),
    )
    return docs.withColumn("_quality", F.struct(of_words.alias("w"), of_lines.alias("l"), of_characters.alias("c")))


def base_failed() -> Column:
    """Under 20 words, or over 30 % of the words in repeated windows."""
    w = F.col("_quality.w")
    return (w["n_words"] < 20) | (100 * w["n_repeat_words"] > 30 * w["n_words"])


def rule_failed() -> Column:
    """Any of the rules: the base ones, many symbols, few different words, or mostly capitals."""
    w, c = F.col("_quality.w"), F.col("_quality.c")
    return (
        base_failed()
        | (10 * c["n_symbols"] > w["n_words"])
        | ((w["n_words"] < 2000) & (10 * w["n_distinct"] < 2 * w["n_words"]))
        | (2 * c["n_capitals"] > c["word_chars"])
    )


def host_rates(scored: DataFrame, host_col: str) -> DataFrame:
    """Per host: documents, failures, and the failure rate shrunk by an empirical beta prior.

    The prior's mean is the mean rate of the hosts, its strength follows from
    how much the rates differ beyond chance (method of moments).  Hosts that
    agree give a strong prior, hosts that differ a weak one.
    """
    hosts = scored.groupBy(F.col(host_col).alias("_host")).agg(F.count("*").alias("docs"), F.sum(F.col("failed").cast("long")).alias("failures"))
    hosts = written(hosts, "host-failures")
    rate = F.col("failures") / F.col("docs")
    prior = hosts.agg(
        (F.sum("failures") / F.sum("docs")).alias("mean"),
        F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("spread"),
        F.avg(1 / F.col("docs")).alias("noise"),
    )
    chance = F.col("mean") * (1 - F.col("mean"))
    beyond = F.greatest(F.col("spread") - chance * F.col("noise"), F.lit(1e-4))
    strength = F.least(F.greatest(chance / beyond - 1, F.lit(1.0)), F.lit(1000.0))
    prior = prior.select("mean", strength.alias("strength"))
    # One row of totals beside every host.
    return hosts.join(F.broadcast(prior)).select(
        "_host", "docs", "failures", ((F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("docs") + F.col("strength"))).alias("host_rate")
    )


def judged(
    docs: DataFrame, text_col: str = "text", host_col: str = "source", host_limit: float = HOST_LIMIT, carry: Sequence[str] = ("*",)
) -> DataFrame:
    """Each row of ``docs`` with its measures and verdict.

    Columns: ``row`` (a struct of the columns ``carry``, so that no name can
    clash), ``quality``, ``base_failed``, ``failed``, ``host_rate``, ``kept``.
    Rows are never merged: repeated rows are judged alike.  A null host is a
    host of its own.  An empty table gives an empty table.

    Texts are measured once.  The measures are written to the shared folder,
    from where they are added up by host and joined with the result.
    """
    rows = docs.select(F.struct(*carry).alias("row"), F.col(text_col).alias("_text"), F.col(host_col).alias("host"))
    scored = measured(rows, "_text").select("row", "host", "_quality", base_failed().alias("base_failed"), rule_failed().alias("failed"))
    scored = written(scored.withColumnRenamed("_quality", "quality"), "measured-documents")
    rates = host_rates(scored, "host").select("_host", "host_rate")
    kept = ~F.col("failed") & (F.coalesce(F.col("host_rate"), F.lit(0.0)) <= host_limit)
    return scored.join(rates, F.col("host").eqNullSafe(F.col("_host")), "left").drop("host", "_host").withColumn("kept", kept)


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns and values."""
    return judged(docs, **options).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its measures and whether it is kept."""
    return judged(table(spark, folder, "documents"), carry=["doc_id"]).select(
        "row.doc_id",
        "quality.w.n_words",
        "quality.c.word_chars",
        "quality.c.n_symbols",
        "quality.l.n_dup_lines",
        "quality.w.n_repeat_words",
        "base_failed",
        "kept",
        F.col("host_rate").alias("host_failure_rate"),
    )
