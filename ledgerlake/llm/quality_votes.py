"""Document quality by weak supervision: rules vote or abstain, and their accuracies are learned.

No labels are used. Each rule votes good (1), bad (-1) or abstains (0) on every
document. Expectation-maximisation over the counts of vote patterns estimates
how often each rule casts each vote on good and on bad documents; a document is
judged by the posterior probability of being good. Everything that touches
documents is built from Spark's own column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.storage import stored

WORD_GAP = r"[\x20\x09-\x0D]+"
WINDOW = 5
# Expectation-maximisation stops after so many rounds, or when the share of good documents settles.
ROUNDS = 100
SETTLED = 1e-9
# How often a rule casts each vote, before anything is learned: a good document rarely gets a bad vote.
VOTES_OF_GOOD = {1: 0.79, 0: 0.2, -1: 0.01}
VOTES_OF_BAD = {1: 0.6, 0: 0.2, -1: 0.2}
# Share of documents taken as good before anything is learned, and the weight of these guesses as a share of the corpus.
GUESSED_GOOD = 0.8
GUESS_WEIGHT = 0.02


def _repeated_words(windows: Column) -> Column:
    """Words covered by the windows whose hash occurs twice or more in ``windows``."""
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Neighbours in hash order: a window repeats if the one before or after it has the same hash.
    before = F.concat(F.array(F.lit(None).cast("long")), F.transform(ordered, lambda e: e["h"]))
    after = F.concat(F.slice(F.transform(ordered, lambda e: e["h"]), 2, F.size(ordered)), F.array(F.lit(None).cast("long")))
    marked = F.zip_with(F.arrays_zip(ordered.alias("at"), after.alias("after")), F.slice(before, 1, F.size(ordered)),
                        lambda e, b: F.when(e["at"]["h"].eqNullSafe(b) | e["at"]["h"].eqNullSafe(e["after"]), e["at"]["i"]))
    starts = F.array_sort(F.filter(marked, lambda i: i.isNotNull()))
    # Each repeated window adds the words up to the next repeated window, five at most.
    return F.aggregate(
        starts,
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("words")),
        lambda s, i: F.struct(i.alias("last"), (s["words"] + F.least(i - s["last"], F.lit(WINDOW))).alias("words")),
        lambda s: s["words"],
    )


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts that the rules read, per document: doc_id and one long column per count.

    Words are runs of characters other than ASCII white space; a null text has
    none, and all its counts are 0.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", text.alias("text"), F.filter(F.split(text, WORD_GAP), lambda w: w != "").alias("words"))
    hashed = split.select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"), F.size("words").alias("n"))
    at = lambda i, k: F.get("hashes", i + k)
    windows = F.when(
        F.col("n") >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.greatest(F.col("n") - WINDOW, F.lit(0))), lambda i: F.xxhash64(*[at(i, k) for k in range(WINDOW)])),
    )
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(F.translate(x, "\t\x0b\x0c\r", "    ")) != "")
    counted = hashed.select("*", windows.alias("windows"), lines.alias("lines"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return counted.select(
        "doc_id",
        count(F.col("n")).alias("n_words"),
        count(F.length(F.array_join("words", ""))).alias("word_chars"),
        count(F.regexp_count("text", F.lit("[#*$%&|<>]"))).alias("n_symbols"),
        count(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        count(F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _repeated_words(F.col("windows")))).alias("n_repeat_words"),
        count(F.regexp_count("text", F.lit(r"\p{Lu}"))).alias("n_capitals"),
        count(F.regexp_count("text", F.lit("!"))).alias("n_exclamations"),
        count(F.regexp_count("text", F.lit(r"[^\p{L}\p{M}\s]"))).alias("n_not_letters"),
        count(F.size(F.array_distinct("hashes"))).alias("n_distinct_words"),
        count(F.size("lines")).alias("n_lines"),
    )


def rule_votes() -> dict[str, Column]:
    """The voting rules over ``text_measures``: 1 good, -1 bad, 0 abstains."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    share = lambda name: F.col(name) / words
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    vote = lambda good, bad: F.when(bad, -1).when(good, 1).otherwise(0)
    length = F.col("word_chars") / words
    capitals, variety = F.col("n_capitals") / chars, share("n_distinct_words")
    return {
        "length": vote(F.col("n_words") >= 50, F.col("n_words") < 10),
        "word_length": vote(length.between(3, 10), (length < 2) | (length > 15)),
        "symbols": vote(share("n_symbols") < 0.02, share("n_symbols") > 0.1),
        # A phone number or a link fills much of a short text, so only longer ones are judged by their letters.
        "letters": F.when(F.col("n_words") >= 30, vote(F.col("n_not_letters") / chars < 0.1, F.col("n_not_letters") / chars > 0.2)).otherwise(0),
        "exclamations": vote(share("n_exclamations") < 0.05, share("n_exclamations") > 0.2),
        "capitals": vote(capitals < 0.15, capitals > 0.4),
        "repeated_lines": vote(F.col("n_dup_lines") == 0, F.col("n_dup_lines") > 0.3 * F.col("n_lines")),
        "repeated_words": vote(share("n_repeat_words") < 0.05, share("n_repeat_words") > 0.2),
        # Long texts repeat their common words, so only short ones are judged by variety.
        "variety": F.when(F.col("n_words").between(20, 1000), vote(variety > 0.5, variety < 0.3)).otherwise(0),
    }


def learn_rules(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over vote patterns and their document counts.

    Base failures are left out, since they are decided already. Returns the log odds of a good document before any vote, and per rule the
    log odds that each vote adds. There are at most 3 ** rules patterns, however
    many documents. Without documents no vote adds anything.
    """
    if not patterns:
        return 0.0, []
    rules, total = range(len(patterns[0][0])), sum(n for _, n in patterns)
    guess = GUESS_WEIGHT * total
    good = GUESSED_GOOD * total
    weights = [{v: math.log(VOTES_OF_GOOD[v] / VOTES_OF_BAD[v]) for v in VOTES_OF_GOOD} for _ in rules]
    for _ in range(ROUNDS):
        odds = math.log((good + guess * GUESSED_GOOD) / (total - good + guess * (1 - GUESSED_GOOD)))
        score = [odds + sum(w[v] for w, v in zip(weights, votes)) for votes, _ in patterns]
        belief = [n / (1 + math.exp(-max(-500.0, min(500.0, s)))) for (_, n), s in zip(patterns, score)]
        before, good = good, sum(belief)
        for j in rules:
            for v in VOTES_OF_GOOD:
                of_good = sum(b for (votes, _), b in zip(patterns, belief) if votes[j] == v)
                of_bad = sum(n - b for (votes, n), b in zip(patterns, belief) if votes[j] == v)
                weights[j][v] = math.log((of_good + guess * VOTES_OF_GOOD[v]) / (good + guess)) - math.log(
                    (of_bad + guess * VOTES_OF_BAD[v]) / (total - good + guess)
                )
        if abs(good - before) < SETTLED * total:
            break
    return odds, weights


def quality(docs: DataFrame, *, keep_from: float = 0.5) -> DataFrame:
    """Judge every document: its measures, the posterior probability of being good, and ``kept``.

    ``base_failed`` marks documents under ten words, or with over a fifth of
    their words in repeated five-word windows; these are never kept. The others
    are kept from a posterior of ``keep_from`` on. One row per input row; a
    null text counts as empty, so it fails; other columns are ignored.
    """
    rules = rule_votes()
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measures = stored(text_measures(docs), "text-measures").withColumns({"base_failed": failed, **{f"vote_{k}": v for k, v in rules.items()}})
    votes = [f"vote_{k}" for k in rules]
    patterns = [(tuple(r[:-1]), r[-1]) for r in measures.where(~F.col("base_failed")).groupBy(*votes).count().collect()]
    odds, weights = learn_rules(patterns)
    score = F.lit(odds)
    for name, by_vote in zip(votes, weights):
        score = score + F.when(F.col(name) == 1, by_vote[1]).when(F.col(name) == -1, by_vote[-1]).otherwise(by_vote[0])
    judged = measures.withColumn("p_good", 1 / (1 + F.exp(-score)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= keep_from)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good", *votes
    )
